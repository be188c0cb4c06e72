"""Metrics for daily Bronze-to-Silver upserts, and reconciliation of the two tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.functions.times import utc_day
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.latest import (
    get_latest_revisions,
    parse_fetch_time,
    revision_struct,
)
from tidewatt.operators.skew import aggregate_by_key, repartition_for_sort
from tidewatt.schemas import ACTUAL, READING_FIELDS


def batch_metrics(bronze: DataFrame) -> DataFrame:
    """Count inserts, updates, stale updates and nulled actuals per daily batch into an empty Silver.

    No merge is needed, because the existing row for a key comes from that key's previous batch.
    Both window functions run on rows that are already aggregated by day.
    """
    daily_df = aggregate_by_key(
        parse_fetch_time(bronze).withColumn("batch_day", utc_day("ingested_at")),
        ["event_id", "batch_day"],
        F.count("*").alias("rows"),
        F.max(revision_struct()).alias("newest"),
    ).select(
        "event_id", "batch_day", "rows", "newest.fetched_at_ts", f"newest.{ACTUAL}"
    )
    key_window = Window.partitionBy("event_id").orderBy("batch_day")
    has_key = F.isnotnull("event_id")
    stored_row = F.col("stored")
    metrics_df = (
        daily_df.withColumn(
            "stored",
            F.when(has_key, F.lag(F.struct("fetched_at_ts", ACTUAL)).over(key_window)),
        )
        .groupBy("batch_day")
        .agg(
            F.sum("rows").alias("input_rows"),
            F.sum(F.when(has_key, 0).otherwise(F.col("rows"))).alias("keyless_rows"),
            F.count_if(has_key & stored_row.isNull()).alias("inserted"),
            F.count(stored_row).alias("updated"),
            F.count_if(F.col("fetched_at_ts") < stored_row["fetched_at_ts"]).alias(
                "stale_updates"
            ),
            F.count_if(F.isnull(ACTUAL) & stored_row[ACTUAL].isNotNull()).alias(
                "erased_actuals"
            ),
        )
    )
    return metrics_df.withColumn(
        "silver_rows", F.sum("inserted").over(Window.orderBy("batch_day"))
    )


def stale_overwrites(bronze: DataFrame) -> DataFrame:
    """Return keys whose last daily batch overwrote a newer fetch in Silver with an older one."""
    batch_day = utc_day("ingested_at").alias("batch_day")
    comparison_df = aggregate_by_key(
        parse_fetch_time(require_non_null(bronze, "event_id")),
        ["event_id"],
        F.max(F.struct(batch_day, revision_struct().alias("row"))).alias("stored"),
        F.max(revision_struct()).alias("best"),
    ).select(
        "event_id",
        "stored.batch_day",
        F.col("stored.row.fetched_at_ts").alias("stored_fetch_ts"),
        F.col("best.fetched_at_ts").alias("best_fetch_ts"),
        F.col(f"stored.row.{ACTUAL}").alias("stored_actual"),
        F.col(f"best.{ACTUAL}").alias("best_actual"),
    )
    return comparison_df.filter(
        ~F.col("stored_fetch_ts").eqNullSafe(F.col("best_fetch_ts"))
    )


def reconcile(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare each key's Silver row with its latest Bronze row.

    The join sorts both sides, so both tables are counted first and the larger sets the partition count.
    """

    def select_comparison_columns(df: DataFrame, layer: str) -> DataFrame:
        # Struct comparisons are null-safe: null fields compare equal and sort first.
        return df.select(
            "event_id",
            F.struct(*READING_FIELDS).alias(layer),
            F.struct("fetched_at_ts").alias(f"{layer}_fetch"),
        )

    silver_reading = F.col("silver")
    bronze_reading = F.col("bronze")
    silver_fetch = F.col("silver_fetch")
    bronze_fetch = F.col("bronze_fetch")
    status = (
        F.when(bronze_reading.isNull(), "silver_only")
        .when(silver_reading.isNull(), "bronze_only")
        .when(silver_reading == bronze_reading, "same")
        .when(silver_fetch < bronze_fetch, "silver_behind")
        .when(silver_fetch > bronze_fetch, "silver_ahead")
        .otherwise("conflict")
    )
    silver_count = silver.count()
    bronze_count = bronze.count()
    left_df = repartition_for_sort(
        select_comparison_columns(silver, "silver"),
        ["event_id"],
        max(silver_count, bronze_count),
    )
    right_df = select_comparison_columns(get_latest_revisions(bronze), "bronze")
    if silver_count > bronze_count:
        # Otherwise, Spark would reuse the Bronze aggregation's lower partition count for the join.
        right_df = repartition_for_sort(right_df, ["event_id"], silver_count)
    joined_df = left_df.join(right_df, "event_id", "full")
    return joined_df.select(
        "event_id",
        status.alias("status"),
        silver_fetch["fetched_at_ts"].alias("silver_fetch_ts"),
        bronze_fetch["fetched_at_ts"].alias("bronze_fetch_ts"),
        silver_reading[ACTUAL].alias("silver_actual"),
        bronze_reading[ACTUAL].alias("bronze_actual"),
    )
