"""Streaming metrics per feed: rolling window aggregates and the current reading."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatt.functions.measures import finite_or_null
from tidewatt.functions.times import (
    HALF_HOUR,
    MINUTE,
    to_micros,
    period_number,
    period_start,
    utc_day,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.schemas import ACTUAL
from tidewatt.serving.history import CURRENT_READING_ORDER, get_displayable_readings
from tidewatt.sources.partitioned import Batch
from tidewatt.sources.published import VersionedTable, Version
from tidewatt.streaming.runner import start_foreach_batch
from tidewatt.workspace import staged

_WINDOW_SCHEMA = """
    source string, window_start timestamp, window_end timestamp, row_count bigint,
    actual_rows bigint, mean_actual double, max_actual double"""

_CURRENT_READING_SCHEMA = """
    source string, event_id string, start_ts timestamp, fetch_ts timestamp,
    forecast_gco2_kwh double, actual_gco2_kwh double, index string, latest_fetch timestamp,
    rows_seen bigint"""


def window_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the rolling window table, partitioned by the UTC date of ``window_start``."""
    return VersionedTable(spark, path, _WINDOW_SCHEMA, utc_day("window_start"))


def start_rolling_windows(
    bronze_df: DataFrame,
    target_table: VersionedTable,
    checkpoint: str,
    slide_duration: timedelta = 10 * MINUTE,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Count each feed's observations and aggregate its actuals over 30-minute sliding windows of fetch time.

    Lateness is unbounded, so a streaming aggregation could never evict window state. Instead, each batch
    is pre-aggregated into buckets aligned with the window boundaries, then merged into the stored windows
    for the affected days. The query itself is stateless.
    """
    bucket_width = timedelta(
        microseconds=math.gcd(to_micros(slide_duration), to_micros(HALF_HOUR))
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        base_version = target_table.current()
        if base_version.includes(batch):
            return
        preaggregated_df = batch_df.groupBy("source", "bucket").agg(
            F.count("*").alias("row_count"),
            F.count("actual").alias("actual_rows"),
            F.sum("actual").alias("total"),
            F.max("actual").alias("max_actual"),
        )
        with staged(preaggregated_df) as buckets_df:
            updates_df = (
                buckets_df.withColumn(
                    "window",
                    F.window(
                        "bucket",
                        _format_duration(HALF_HOUR),
                        _format_duration(slide_duration),
                    ),
                )
                .withColumns(
                    {
                        "window_start": F.col("window.start"),
                        "window_end": F.col("window.end"),
                    }
                )
                .drop("bucket", "window")
            )
            merge_windows(updates_df, base_version, batch)

    def merge_windows(
        updates_df: DataFrame, base_version: Version, batch: Batch
    ) -> None:
        affected_days = target_table.stored_partitions_of(updates_df, base_version)
        existing_df = target_table.read(affected_days, base_version).withColumn(
            "total", F.col("mean_actual") * F.col("actual_rows")
        )
        merged_df = (
            updates_df.unionByName(existing_df.drop("mean_actual"))
            .groupBy("source", "window_start", "window_end")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("actual_rows").alias("actual_rows"),
                F.try_divide(F.sum("total"), F.sum("actual_rows")).alias("mean_actual"),
                F.max("max_actual").alias("max_actual"),
            )
        )
        target_table.publish(
            base_version, merged_df, replacing=affected_days, batch=batch
        )

    observations_df = parse_required_timestamps(
        require_non_null(bronze_df, "source"), fetch_ts="fetched_at"
    ).select(
        "source",
        period_start(period_number("fetch_ts", bucket_width), bucket_width).alias(
            "bucket"
        ),
        finite_or_null(ACTUAL).alias("actual"),
    )
    return start_foreach_batch(
        observations_df, process_batch, checkpoint, trigger_interval
    )


def current_reading_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of current readings and data freshness, with one row per feed."""
    return VersionedTable(spark, path, _CURRENT_READING_SCHEMA)


def start_current_readings(
    bronze_df: DataFrame,
    target_table: VersionedTable,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each feed's current reading, latest fetch time and row count, with one state row per feed.

    Each batch overwrites the table with the complete state, so retries are idempotent.
    """
    current_df = (
        get_displayable_readings(bronze_df)
        .groupBy("source")
        .agg(
            F.max(F.struct(*CURRENT_READING_ORDER, "index")).alias("current"),
            F.max("fetch_ts").alias("latest_fetch"),
            F.count("*").alias("rows_seen"),
        )
        .select("source", "current.*", "latest_fetch", "rows_seen")
    )
    return start_foreach_batch(
        current_df,
        lambda batch_df, _: target_table.overwrite(batch_df),
        checkpoint,
        trigger_interval,
        "complete",
    )


def _format_duration(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
