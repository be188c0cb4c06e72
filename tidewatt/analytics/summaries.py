"""Gold layer: intensity aggregated by day, area and time of day."""

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.analytics.points import (
    half_hour_points,
    measured_points,
    slot_day,
    slot_of_day,
    slot_start,
)
from tidewatt.functions.times import (
    HALF_HOUR,
    local_day,
    local_midnight,
    ceil_period_number,
)
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.ranks import nearest_rank
from tidewatt.operators.sequences import ALL_ROWS
from tidewatt.operators.skew import lookup_join
from tidewatt.schemas import ACTUAL, FORECAST, READING_FIELDS
from tidewatt.sources.parquet import stage_partitioned


def daily_summary(silver: DataFrame) -> DataFrame:
    """Aggregate points per feed and UTC day. Ties for ``top_index`` go to the label that sorts first."""
    return (
        half_hour_points(silver, *READING_FIELDS)
        .groupBy("source", slot_day())
        .agg(
            F.count("*").alias("points"),
            F.count(ACTUAL).alias("actual_points"),
            F.avg(FORECAST).alias("mean_forecast"),
            F.avg(ACTUAL).alias("mean_actual"),
            F.min(ACTUAL).alias("min_actual"),
            F.max(ACTUAL).alias("max_actual"),
            F.avg(F.col(ACTUAL) - F.col(FORECAST)).alias("mean_delta"),
            F.mode("index", deterministic=True).alias("top_index"),
        )
    )


def write_gold(silver: DataFrame, path: str) -> DataFrame:
    """Write the ``daily_summary`` as a new Parquet table partitioned by month, and return it."""
    return stage_partitioned(
        daily_summary(silver), path, month=F.trunc("utc_day", "month")
    )


def area_rollup(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Aggregate actuals by area and UTC day, by area, by day and overall, weighting all points equally."""
    daily_stats = (
        measured_points(silver)
        .groupBy("source", slot_day())
        .agg(
            F.count("*").alias("points"),
            F.sum(ACTUAL).alias("total"),
            F.min(ACTUAL).alias("lowest"),
            F.max(ACTUAL).alias("highest"),
        )
    )
    level = F.lit(["area_day", "area", "day", "total"])[F.grouping_id()]
    cube = (
        daily_stats.join(
            require_non_null(feeds, "area").select("source", "area"), "source"
        )
        .cube("area", "utc_day")
        .agg(
            F.count_distinct("source").alias("feed_count"),
            F.sum("points").alias("points"),
            (F.sum("total") / F.sum("points")).alias("mean_actual"),
            F.min("lowest").alias("min_actual"),
            F.max("highest").alias("max_actual"),
            level.alias("level"),
        )
    )
    return cube.select("level", *cube.columns[:-1])


def local_day_completeness(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compare point counts per feed and local day with the expected 46, 48 or 50, depending on DST.

    Days with no points between a feed's first and last day are included.
    """
    zone, day = F.col("zone"), F.col("local_day")
    time_zones = feeds.select("source", _zone_or_utc(F.col("time_zone")).alias("zone"))
    daily_stats = (
        lookup_join(
            half_hour_points(silver, ACTUAL), time_zones, "source", spread_by="slot"
        )
        .groupBy("source", "zone", local_day(slot_start(), zone).alias("observed_day"))
        .agg(
            F.count("*").alias("points"),
            F.count(ACTUAL).alias("actual_points"),
            F.avg(ACTUAL).alias("mean_actual"),
        )
    )
    next_observed_day = F.lead("observed_day").over(
        Window.partitionBy("source").orderBy("observed_day")
    )
    date_spine = (
        daily_stats.withColumn(
            "days", F.coalesce(F.datediff(next_observed_day, "observed_day"), F.lit(1))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .withColumn("local_day", F.date_add("observed_day", "offset"))
    )

    def get_first_slot(local_date: Column) -> Column:
        return ceil_period_number(local_midnight(local_date, zone), HALF_HOUR)

    has_points = F.col("offset") == 0
    return date_spine.select(
        "source",
        day,
        (get_first_slot(F.date_add(day, 1)) - get_first_slot(day)).alias(
            "expected_points"
        ),
        F.when(has_points, F.col("points")).otherwise(0).alias("points"),
        F.when(has_points, F.col("actual_points")).otherwise(0).alias("actual_points"),
        F.when(has_points, F.col("mean_actual")).alias("mean_actual"),
    ).withColumn("complete", F.col("actual_points") == F.col("expected_points"))


def half_hour_profile(silver: DataFrame) -> DataFrame:
    """Compute each feed's mean and exact 10th, 50th and 90th percentiles per half hour of the UTC day.

    Each feed is split into 48 window partitions, each with at most one value per calendar day.
    """
    rank_window = Window.partitionBy("source", "half_hour").orderBy(ACTUAL)
    ranked = (
        measured_points(silver)
        .select("source", slot_of_day(), ACTUAL)
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "points": F.count("*").over(rank_window.rowsBetween(*ALL_ROWS)),
            }
        )
    )

    def percentile(percent: int) -> Column:
        is_target_rank = F.col("place") == nearest_rank(percent)(F.col("points"))
        return F.min(F.when(is_target_rank, F.col(ACTUAL))).alias(f"p{percent}_actual")

    return ranked.groupBy("source", "half_hour", "points").agg(
        F.avg(ACTUAL).alias("mean_actual"),
        percentile(10),
        percentile(50),
        percentile(90),
    )


def _zone_or_utc(name: Column) -> Column:
    """Return ``name`` if it is an IANA time zone that the JVM supports, otherwise UTC.

    The JVM check alone is not enough because it also accepts offsets and abbreviations.
    """
    iana_names = F.split(F.lit(",".join(sorted(available_timezones()))), ",")
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return F.when(F.array_contains(iana_names, name) & is_supported, name).otherwise(
        "UTC"
    )
