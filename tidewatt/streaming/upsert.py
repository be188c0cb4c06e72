"""Streaming upserts from Bronze to Silver. There is no watermark, so late revisions are always processed."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatt.functions.times import day_label, utc_day
from tidewatt.operators.latest import get_latest_revisions
from tidewatt.operators.merge import MergePolicy
from tidewatt.schemas import ACTUAL, FORECAST, READING_FIELDS
from tidewatt.sources.parquet import read_parquet, write_partitioned
from tidewatt.sources.silver import CatalogSilver, SilverTable
from tidewatt.sources.partitioned import AppendTable, Batch
from tidewatt.streaming.runner import start_foreach_batch
from tidewatt.workspace import scratch_folder

_CHANGE_SCHEMA = """
    batch_day date, event_id string, change_type string, old_forecast double, new_forecast double,
    old_actual double, new_actual double, old_index string, new_index string"""


class Batching(StrEnum):
    """How a micro-batch, such as a backlog, is split into merge batches."""

    WHOLE = "whole"
    """Merge all rows as a single batch."""

    DAILY = "daily"
    """One batch per UTC ingestion date, earliest first."""

    DAILY_LATEST_FIRST = "daily-latest-first"
    """One batch per UTC ingestion date, latest first, so the dashboard is current after the first batch."""

    @property
    def is_daily(self) -> bool:
        return self is not Batching.WHOLE


def start_upsert(
    bronze: DataFrame,
    silver: SilverTable | CatalogSilver,
    checkpoint: str,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    batching: Batching = Batching.WHOLE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each batch's latest row per key into Silver, creating the table from the first batch."""

    def upsert_batch(revisions: DataFrame, batch: Batch) -> None:
        silver.merge(revisions, policy, batch, is_staged=batching.is_daily)

    return start_foreach_batch(
        bronze, _make_batch_handler(upsert_batch, batching), checkpoint, every
    )


def change_feed_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the change feed table, partitioned by the new row's ingestion date."""
    return AppendTable(spark, path, _CHANGE_SCHEMA, F.col("batch_day"))


def start_upsert_with_change_feed(
    bronze: DataFrame,
    silver: SilverTable,
    change_feed: AppendTable,
    checkpoint: str,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    batching: Batching = Batching.WHOLE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert as in ``start_upsert``, and append each new key or changed reading to ``change_feed`` exactly once."""

    def upsert_batch(revisions: DataFrame, batch: Batch) -> None:
        silver.merge(
            revisions,
            policy,
            batch,
            is_staged=batching.is_daily,
            on_changes=lambda changes: change_feed.append(
                _to_change_records(changes), batch
            ),
        )

    return start_foreach_batch(
        bronze,
        _make_batch_handler(upsert_batch, batching, keep=["ingested_at"]),
        checkpoint,
        every,
    )


def _make_batch_handler(
    merge_fn: Callable[[DataFrame, Batch], None],
    batching: Batching,
    keep: Sequence[str] = (),
) -> Callable[[DataFrame, Batch], None]:
    """Return a micro-batch handler that calls ``merge_fn`` with each batch's latest row per key."""

    def merge_whole_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_fn(get_latest_revisions(batch_df, keep), batch)

    def merge_by_day(batch_df: DataFrame, batch: Batch) -> None:
        # Deduplicate and stage all days in one pass, so each merge reads only its own partition.
        daily_revisions = get_latest_revisions(
            batch_df.withColumn("day", day_label("ingested_at")), keep, per=["day"]
        )
        schema = daily_revisions.drop("day").schema
        with scratch_folder(batch_df.sparkSession, "revisions") as staging_path:
            days = write_partitioned(
                daily_revisions, staging_path, "day", rebalance=False
            )
            for step, day in enumerate(
                sorted(days, reverse=batching is Batching.DAILY_LATEST_FIRST)
            ):
                revisions = read_parquet(
                    batch_df.sparkSession, schema, f"{staging_path}/day={day}"
                )
                merge_fn(revisions, batch._replace(step=step))

    return merge_by_day if batching.is_daily else merge_whole_batch


def _to_change_records(changes: DataFrame) -> DataFrame:
    old_row = F.col("stored")
    old_reading = F.struct(*(old_row[name].alias(name) for name in READING_FIELDS))
    return changes.filter(
        old_row.isNull() | (F.struct(*READING_FIELDS) != old_reading)
    ).select(
        utc_day("ingested_at").alias("batch_day"),
        "event_id",
        F.when(old_row.isNull(), "insert").otherwise("update").alias("change_type"),
        old_row[FORECAST].alias("old_forecast"),
        F.col(FORECAST).alias("new_forecast"),
        old_row[ACTUAL].alias("old_actual"),
        F.col(ACTUAL).alias("new_actual"),
        old_row["index"].alias("old_index"),
        F.col("index").alias("new_index"),
    )
