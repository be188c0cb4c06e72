"""Fallback day-ahead forecast from a feed's own history, for when published forecasts are unavailable."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.analytics.points import (
    ceil_to_slot,
    measured_points,
    slot_of_day,
    slot_start,
)
from tidewatt.functions.times import SLOTS_PER_DAY
from tidewatt.schemas import ACTUAL
from tidewatt.workspace import materialize

# Exponential decay half-lives, in slots, for the daily profile weights and the current anomaly.
_PROFILE_HALF_LIFE = 28 * SLOTS_PER_DAY
_ANOMALY_HALF_LIFE = 16

# The current anomaly is the median deviation from the profile over this many of the latest points.
_ANOMALY_POINTS = 5


def day_ahead_forecast(
    silver: DataFrame, day_start: datetime, min_points: int = 96
) -> DataFrame:
    """Forecast 48 half hours from ``day_start`` for each feed with at least ``min_points`` earlier actuals.

    Each prediction is the feed's baseline for that half hour plus its recent deviation from the baseline,
    which decays over the day. The observed actual is included where Silver has one.
    """
    points = materialize(measured_points(silver))
    slot = F.col("slot")
    first_slot = ceil_to_slot(day_start)
    profiles = _compute_profiles(
        points.filter(slot < first_slot), age=first_slot - slot
    )

    deviation = F.struct(
        "latest.slot", (F.col("latest.value") - F.col("usual")).alias("by")
    )
    latest_deviations = F.slice(
        F.sort_array(F.collect_list(deviation), asc=False), 1, _ANOMALY_POINTS
    )
    feeds = profiles.groupBy("source").agg(
        F.sum("points").alias("points"),
        F.median("usual").alias("typical"),
        F.map_from_entries(F.collect_list(F.struct("half_hour", "usual"))).alias(
            "profile"
        ),
        F.max("latest.slot").alias("last_slot"),
        F.sort_array(latest_deviations["by"]).alias("departures"),
    )

    anomaly = F.get("departures", F.floor(F.size("departures") / 2).cast("int"))
    baseline = F.coalesce(F.try_element_at("profile", slot_of_day()), "typical")
    predicted = baseline + anomaly * F.pow(
        0.5, (slot - F.col("last_slot")) / _ANOMALY_HALF_LIFE
    )
    last_slot = first_slot + SLOTS_PER_DAY - 1
    return (
        feeds.filter(F.col("points") >= min_points)
        .withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .select("source", "slot", F.round(predicted, 6).alias("predicted_actual"))
        .join(
            points.filter(slot.between(first_slot, last_slot)),
            ["source", "slot"],
            "left",
        )
        .select("source", slot_start(), "predicted_actual", ACTUAL)
    )


def _compute_profiles(history: DataFrame, age: Column) -> DataFrame:
    """Compute an exponentially weighted mean per feed and half hour, trimming the minimum and maximum."""
    # The lower bound prevents the weights from underflowing for feeds that have been inactive for years.
    weight = F.greatest(F.pow(0.5, age / _PROFILE_HALF_LIFE), F.lit(1e-6))
    point = F.struct(F.col(ACTUAL).alias("value"), weight.alias("weight"), "slot")
    stats = history.groupBy("source", slot_of_day()).agg(
        F.count("*").alias("points"),
        F.sum(weight).alias("weights"),
        F.sum(weight * F.col(ACTUAL)).alias("total"),
        F.min(point).alias("low"),
        F.max(point).alias("high"),
        F.max_by(point, "slot").alias("latest"),
    )
    low, high, weighted_sum, total_weight = map(
        F.col, ("low", "high", "total", "weights")
    )
    trimmed_sum = (
        weighted_sum - low["weight"] * low["value"] - high["weight"] * high["value"]
    )
    trimmed_weight = total_weight - low["weight"] - high["weight"]
    mean = F.when(F.col("points") > 2, trimmed_sum / trimmed_weight).otherwise(
        weighted_sum / total_weight
    )
    return stats.withColumn("usual", mean)
