"""Emissions from electricity use: each load's energy multiplied by its feed's intensity at the time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.analytics.points import half_hour_points, slot_day
from tidewatt.functions.measures import finite_or_null
from tidewatt.functions.times import (
    HALF_HOUR,
    pushdown_filter_before,
    pushdown_filter_since,
    micros_between,
    ceil_period_number,
    period_number,
    period_start,
)
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.skew import MAX_BROADCAST_BYTES, lookup_join
from tidewatt.schemas import ACTUAL, FORECAST, MEASURES
from tidewatt.workspace import materialize

_GRAMS_PER_KG = 1000


def daily_emissions(
    loads: DataFrame, silver: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return total energy, energy with unknown intensity, and known emissions per consumer and UTC day.

    A load consumes ``energy_kwh`` uniformly from ``start_ts`` to ``end_ts`` on the feed ``source``.
    Loads are not deduplicated. Those without a consumer, a positive duration or a finite, positive
    energy are dropped. A slot's intensity is its actual, falling back to its forecast when the
    actual is missing or negative.
    """
    valid_loads = loads.filter(
        (F.col("start_ts") < F.col("end_ts")) & (finite_or_null("energy_kwh") > 0)
    )
    usage = materialize(
        _allocate_energy_to_slots(require_non_null(valid_loads, "user_id"))
    )
    intensities = materialize(
        _build_intensity_lookup(_filter_to_load_range(silver, usage))
    )
    usage_with_intensity = lookup_join(
        usage,
        intensities,
        "point",
        "left",
        spread_by="user_id",
        max_broadcast_bytes=max_broadcast_bytes,
    )
    energy = F.col("energy_kwh")
    intensity = F.col("intensity")
    return usage_with_intensity.groupBy("user_id", slot_day("point.slot")).agg(
        F.sum(energy).alias("energy_kwh"),
        F.zeroifnull(F.sum(F.when(intensity.isNull(), energy))).alias("uncovered_kwh"),
        F.zeroifnull(F.sum(energy * (intensity / _GRAMS_PER_KG))).alias("emissions_kg"),
    )


def _allocate_energy_to_slots(loads: DataFrame) -> DataFrame:
    """Prorate energy per consumer and ``point`` (source and slot), pre-aggregating before the shuffle."""
    slots = F.sequence(
        period_number("start_ts", HALF_HOUR),
        ceil_period_number("end_ts", HALF_HOUR) - 1,
    )
    overlap_start = F.greatest("start_ts", period_start(F.col("slot"), HALF_HOUR))
    overlap_end = F.least("end_ts", period_start(F.col("slot") + 1, HALF_HOUR))
    overlap_fraction = micros_between(overlap_start, overlap_end) / micros_between(
        "start_ts", "end_ts"
    )
    return (
        loads.withColumn("slot", F.explode(slots))
        .groupBy("user_id", "source", "slot")
        .agg(F.sum(F.col("energy_kwh") * overlap_fraction).alias("energy_kwh"))
        .select("user_id", F.struct("source", "slot").alias("point"), "energy_kwh")
    )


def _filter_to_load_range(silver: DataFrame, usage: DataFrame) -> DataFrame:
    """Apply a pushdown filter so the Silver scan skips days outside the time range of ``usage``."""
    start_slot, end_slot = usage.agg(
        F.min("point.slot"), F.max("point.slot") + 1
    ).first()
    if start_slot is None:
        return silver.limit(0)
    start, end = (
        datetime.fromtimestamp(0, UTC) + slot * HALF_HOUR
        for slot in (start_slot, end_slot)
    )
    return silver.filter(
        pushdown_filter_since("from_ts", start) & pushdown_filter_before("from_ts", end)
    )


def _build_intensity_lookup(silver: DataFrame) -> DataFrame:
    intensity = F.coalesce(
        *(F.when(F.col(name) >= 0, F.col(name)) for name in (ACTUAL, FORECAST))
    )
    points = half_hour_points(silver, *MEASURES)
    return points.select(
        F.struct("source", "slot").alias("point"), intensity.alias("intensity")
    )
