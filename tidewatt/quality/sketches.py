"""Approximate statistics for table sizing and monitoring. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.measures import finite_or_null
from tidewatt.functions.times import utc_day
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.schemas import ACTUAL

ALL_DAYS = "all"

# 2 ** 14 hashes per sketch give a standard error of 0.8%, and exact counts below that many keys.
_DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Tracking this many values limits the error of each estimated count to 0.025% of the total row count.
_TRACKED_VALUES = 10_000

# Per-task sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def distinct_keys(bronze: DataFrame) -> DataFrame:
    """Count rows with non-null keys and estimate distinct keys, per UTC ingestion day and overall.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    partial_df = (
        require_non_null(bronze, "event_id")
        .select("event_id", utc_day("ingested_at").alias("day"), _merge_group())
        .groupBy("day", "group")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("event_id"), _DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    merged_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    agg_exprs = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.theta_sketch_estimate(merged_sketch).alias("distinct_keys"),
    ]
    daily_df = partial_df.groupBy(_period_label(F.col("day"))).agg(*agg_exprs)
    return daily_df.unionByName(
        partial_df.agg(F.lit(ALL_DAYS).alias("period"), *agg_exprs)
    )


def estimate_intensity_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of actual intensity across all feeds, per UTC start day and overall."""
    actuals_df = require_non_null(
        silver.withColumn(ACTUAL, finite_or_null(ACTUAL)), ACTUAL
    )
    estimates = F.percentile_approx(
        ACTUAL, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        parse_required_timestamps(actuals_df, start_ts="from_ts")
        .withColumn("day", utc_day("start_ts"))
        .rollup("day")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            _period_label(F.col("day")),
            "row_count",
            F.explode(percentile_map).alias("percentile", ACTUAL),
        )
        .select("period", "percentile", "row_count", ACTUAL)
    )


def find_heavy_hitters(
    bronze: DataFrame,
    fields: Sequence[str] = ("event_id", "source"),
    min_share: float = 0.0015,
) -> DataFrame:
    """Return the values of ``fields`` estimated to occur in at least ``min_share`` of all rows."""
    top_k = int(1 / min_share) + 1
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {_TRACKED_VALUES})").alias(name)
        for name in fields
    ]
    return (
        bronze.select(*fields, _merge_group())
        .groupBy("group")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(fields), "field", "sketch")
        .groupBy("field")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})").alias("sketch"),
        )
        .select(
            "field", "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.isnotnull("item") & (F.col("count") >= min_share * F.col("rows")))
        .select(
            "field",
            F.col("item").alias("field_value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("group")


def _period_label(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(ALL_DAYS)).alias("period")
