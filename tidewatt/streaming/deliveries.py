"""Streaming deduplication and reporting of late-arriving data."""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatt.functions.times import (
    HOUR,
    hour_label,
    to_micros,
    parse_instant,
    seconds_between,
    utc_day,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.schemas import EVENT_SCHEMA, EVENT_FIELDS
from tidewatt.sources.filesystem import Location
from tidewatt.sources.partitioned import AppendTable, Batch
from tidewatt.streaming.runner import start_foreach_batch
from tidewatt.workspace import staged

_LATE_ROW_SCHEMA = """
    batch_day date, event_id string, source string, fetch_ts timestamp, limit_ts timestamp,
    late_seconds double"""


def deduplicated_event_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of distinct events, partitioned by fetch hour."""
    return AppendTable(
        spark, path, EVENT_SCHEMA, hour_label(parse_instant("fetched_at"))
    )


def start_deduplication(
    bronze_df: DataFrame,
    target_table: AppendTable,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append events with a non-null key, deduplicated on all eight event fields.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would hold all of Bronze in state. Batches
    are checked against the target table instead. Duplicates share a fetch time, so only those hours are read.
    """

    def append_new_events(batch_df: DataFrame, batch: Batch) -> None:
        with staged(batch_df) as staged_df:
            target_table.append(target_table.unseen(staged_df, batch), batch)

    events_df = require_non_null(bronze_df, "event_id").select(*EVENT_FIELDS)
    return start_foreach_batch(
        events_df, append_new_events, checkpoint, trigger_interval
    )


def late_row_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of late rows, partitioned by UTC ingestion date."""
    return AppendTable(spark, path, _LATE_ROW_SCHEMA, F.col("batch_day"))


def start_late_row_reporting(
    bronze_df: DataFrame,
    target_table: AppendTable,
    checkpoint: str,
    max_lateness: timedelta = HOUR,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append the rows that a watermark of ``max_lateness`` would silently drop.

    A backlog is evaluated as one batch per UTC ingestion date. The maximum fetch times before and after
    the last batch are stored with the checkpoint, so the watermark survives a restart and a retried
    batch uses its original watermark.
    """
    state_file = Location(target_table.spark, f"{checkpoint}/newest_fetch.json")

    def append_late_rows(batch_df: DataFrame, batch: Batch) -> None:
        max_fetch_by_batch = (
            json.loads(state_file.read_text()) if state_file.exists() else {}
        )
        previous_max_fetch = max_fetch_by_batch.get(str(batch.number - 1))
        max_fetch_before_day, max_fetch = _max_fetch_before_each_day(
            batch_df, previous_max_fetch
        )
        late_df = (
            batch_df.withColumn(
                "limit_ts",
                F.timestamp_micros(max_fetch_before_day - to_micros(max_lateness)),
            )
            .filter(F.col("fetch_ts") < F.col("limit_ts"))
            .withColumn("late_seconds", seconds_between("fetch_ts", "limit_ts"))
        )
        target_table.append(late_df, batch)
        state_file.replace_text(
            json.dumps({batch.number - 1: previous_max_fetch, batch.number: max_fetch})
        )

    events_df = parse_required_timestamps(bronze_df, fetch_ts="fetched_at").select(
        utc_day("ingested_at").alias("batch_day"), "event_id", "source", "fetch_ts"
    )
    return start_foreach_batch(
        events_df, append_late_rows, checkpoint, trigger_interval
    )


def _max_fetch_before_each_day(
    df: DataFrame, max_fetch: int | None
) -> tuple[Column, int | None]:
    """Return the maximum fetch time seen before each row's ``batch_day``, and overall, in microseconds.

    ``max_fetch`` is the maximum from earlier batches. One value per day is collected to the driver.
    """
    daily_maxima = (
        df.groupBy("batch_day").agg(F.max(F.unix_micros("fetch_ts"))).collect()
    )
    days, previous_maxima = [], []
    for day, daily_max in sorted(daily_maxima):
        days.append(day)
        previous_maxima.append(max_fetch)
        max_fetch = daily_max if max_fetch is None else max(max_fetch, daily_max)
    previous_max_by_day = F.map_from_arrays(
        F.lit(days).cast("array<date>"), F.lit(previous_maxima).cast("array<bigint>")
    )
    return previous_max_by_day[F.col("batch_day")], max_fetch
