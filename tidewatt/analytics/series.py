"""Downsampling, gap filling, rolling statistics and smoothing for each feed's half-hourly series."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatt.analytics.points import half_hour_points, measured_points, slot_start
from tidewatt.functions.times import (
    HALF_HOUR,
    SLOTS_PER_DAY,
    floor_div,
    period_number,
    period_start,
)
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.sequences import (
    BLOCK_SLOTS,
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    apply_bounded_window,
    slot_block,
)
from tidewatt.schemas import ACTUAL, FORECAST, MEASURES
from tidewatt.workspace import materialize

# Weights within a smoothing block differ by a factor of at most two to this power, which fits in a double.
_MAX_HALF_LIVES_PER_BLOCK = 256

# After this many half-lives a double-precision weight underflows to zero.
_HALF_LIVES_TO_ZERO = 1_075


def downsample(silver: DataFrame, bucket: timedelta = timedelta(hours=6)) -> DataFrame:
    """Keep the first, last, minimum and maximum actual per bucket (M4 downsampling) to preserve chart peaks."""
    slot, actual = F.col("slot"), F.col(ACTUAL)
    point = F.struct(slot, actual)
    sampled_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(actual, slot)),
        F.min_by(point, F.struct(-actual, slot)),
    )
    bucket_ts = period_start(period_number(slot_start(), bucket), bucket)
    return (
        measured_points(silver)
        .groupBy(bucket_ts.alias("bucket_ts"), "source")
        .agg(F.array_distinct(sampled_points).alias("kept"))
        .select("source", "bucket_ts", F.inline("kept"))
        .select("source", slot_start(), "bucket_ts", ACTUAL)
    )


def rolling_24h_stats(silver: DataFrame) -> DataFrame:
    """Compute per-feed statistics over each point's trailing 24-hour window, inclusive of both ends."""
    metrics = {
        "actual_points": F.count(ACTUAL),
        "mean_actual": F.avg(ACTUAL),
        "min_actual": F.min(ACTUAL),
        "max_actual": F.max(ACTUAL),
        "mae": F.avg(F.abs(F.col(ACTUAL) - F.col(FORECAST))),
    }

    def with_metrics(points: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rangeBetween(-SLOTS_PER_DAY, 0)
        return points.withColumns(
            {name: expr.over(trailing_window) for name, expr in metrics.items()}
        )

    points = half_hour_points(silver, *MEASURES)
    rolling_stats = apply_bounded_window(points, with_metrics, before=SLOTS_PER_DAY)
    return rolling_stats.select("source", slot_start(), *metrics)


def fill_gaps(silver: DataFrame, max_span: timedelta = timedelta(hours=3)) -> DataFrame:
    """Return every slot from a feed's first point to its last, with an ``intensity`` and its origin.

    A missing actual is linearly interpolated if the surrounding actuals are at most ``max_span``
    apart. Otherwise it falls back to the forecast, if available.
    """
    max_slots = max_span // HALF_HOUR
    slot = F.col("slot")
    before = F.col("before")
    after = F.col("after")

    def with_nearest_actuals(grid: DataFrame, window: WindowSpec) -> DataFrame:
        measured_point = F.when(F.isnotnull(ACTUAL), F.struct(slot, ACTUAL))
        return grid.withColumns(
            {
                "before": F.last(measured_point, ignorenulls=True).over(
                    window.rowsBetween(*PRECEDING_ROWS)
                ),
                "after": F.first(measured_point, ignorenulls=True).over(
                    window.rowsBetween(0, max_slots)
                ),
            }
        )

    grid = _add_missing_slots(materialize(half_hour_points(silver, *MEASURES)))
    span = after["slot"] - before["slot"]
    interpolated = (
        before[ACTUAL]
        + (after[ACTUAL] - before[ACTUAL]) * (slot - before["slot"]) / span
    )
    origin = (
        F.when(F.isnotnull(ACTUAL), "actual")
        .when(span <= max_slots, "interpolated")
        .when(F.isnotnull(FORECAST), "forecast")
        .otherwise("missing")
    )
    return apply_bounded_window(
        grid, with_nearest_actuals, before=max_slots, after=max_slots
    ).select(
        "source",
        slot_start(),
        F.coalesce(ACTUAL, F.when(span <= max_slots, interpolated), FORECAST).alias(
            "intensity"
        ),
        origin.alias("origin"),
    )


def smooth(silver: DataFrame, half_life: timedelta = timedelta(hours=3)) -> DataFrame:
    """Exponentially smooth the actuals, decaying weights by elapsed time rather than by row count.

    The recurrence is linear, so each time block is smoothed independently using a running sum.
    The contribution of earlier blocks decays at the same rate. It is computed from one summary
    row per block and added afterwards.
    """
    slots_per_half_life = half_life / HALF_HOUR
    block_size = max(
        1, min(BLOCK_SLOTS, int(slots_per_half_life * _MAX_HALF_LIVES_PER_BLOCK))
    )
    slot, actual = F.col("slot"), F.col(ACTUAL)

    def decay(elapsed_slots: Column) -> Column:
        return F.pow(0.5, elapsed_slots / slots_per_half_life)

    # The smoothed value is the actual minus the decayed sum of its first differences.
    block_window = Window.partitionBy("source", "block").orderBy(slot)
    block_end = (F.col("block") + 1) * block_size
    weighted_diff = (actual - F.lag(actual).over(block_window)) * decay(
        block_end - F.lag(slot).over(block_window)
    )
    residual = F.sum("step").over(block_window.rowsBetween(*CUMULATIVE_ROWS)) / decay(
        block_end - slot
    )
    locally_smoothed = (
        require_non_null(
            measured_points(silver).withColumn("block", floor_div(slot, block_size)),
            "block",
        )
        .withColumn("step", F.coalesce(weighted_diff, F.lit(0.0)))
        .withColumn("local", actual - residual)
    )

    def apply_prior_state(
        value: Column, at_slot: Column, first_actual: Column, state: Column
    ) -> Column:
        return value + F.coalesce(
            (state["value"] - first_actual) * decay(at_slot - state["slot"]), F.lit(0)
        )

    def update_state(state: Column, block: Column) -> Column:
        value = apply_prior_state(
            block["last_local"], block["last_slot"], block["first_actual"], state
        )
        return F.struct(block["last_slot"].alias("slot"), value.alias("value"))

    block_summaries = locally_smoothed.groupBy("source", "block").agg(
        F.min_by(actual, slot).alias("first_actual"),
        F.max(slot).alias("last_slot"),
        F.max_by("local", slot).alias("last_local"),
    )
    lookback_blocks = (
        math.ceil(_HALF_LIVES_TO_ZERO * slots_per_half_life / block_size) + 1
    )
    preceding_blocks = F.collect_list(
        F.struct("first_actual", "last_slot", "last_local")
    ).over(
        Window.partitionBy("source").orderBy("block").rowsBetween(-lookback_blocks, -1)
    )
    initial_state = F.lit(None).cast("struct<slot: bigint, value: double>")
    prior_states = block_summaries.withColumn("earlier", preceding_blocks).select(
        "source",
        "block",
        "first_actual",
        F.aggregate("earlier", initial_state, update_state).alias("state"),
    )
    smoothed = apply_prior_state(
        F.col("local"), slot, F.col("first_actual"), F.col("state")
    )
    return locally_smoothed.join(prior_states, ["source", "block"]).select(
        "source", slot_start(), ACTUAL, smoothed.alias("smoothed")
    )


def _add_missing_slots(points: DataFrame) -> DataFrame:
    """Add a row with null values for each missing slot between a feed's first and last point."""
    first_slot = F.col("first")
    last_slot = F.col("last")
    block = F.col("block")
    # Each of the few block rows explodes into up to BLOCK_SLOTS rows, so AQE must not coalesce their partitions.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = F.sequence(
        F.greatest(first_slot, block * BLOCK_SLOTS),
        F.least(last_slot, (block + 1) * BLOCK_SLOTS - 1),
    )
    grid = (
        points.groupBy("source")
        .agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
        .withColumn(
            "block",
            F.explode(F.sequence(slot_block(first_slot), slot_block(last_slot))),
        )
        .repartition(num_partitions, "source", "block")
        .select("source", F.explode(slots).alias("slot"))
    )
    return grid.join(points, ["source", "slot"], "left")
