"""Bronze-to-Silver jobs: streaming upserts, and their individual steps for inspection."""

from pyspark.sql import DataFrame, SparkSession

from tidewatt.operators import latest, merge
from tidewatt.operators.merge import MergePolicy
from tidewatt.plans.tables import copy_silver, create_empty_silver
from tidewatt.schemas import BRONZE_SCHEMA
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.dataset import BRONZE_EVENTS, SILVER_INTERVALS
from tidewatt.sources.parquet import read_parquet
from tidewatt.sources.silver import SilverTable
from tidewatt.streaming.runner import finish, start
from tidewatt.streaming.upsert import (
    Batching,
    change_feed_table,
    start_upsert,
    start_upsert_with_change_feed,
)
from tidewatt.workspace import new_run_path


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the Bronze stream with last-write-wins upserts, one batch per ingestion day.

    Readings are revised after publication, so the first row for a key is rarely the correct one.
    """
    return _run_upsert(
        spark,
        data_dir,
        create_empty_silver(spark),
        MergePolicy.LAST_BATCH,
        Batching.DAILY,
    )


def upsert_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily Bronze batches into a copy of Silver in reverse order, preserving newer fetches.

    This merge policy is safe for batches that may arrive out of order.
    """
    silver = copy_silver(spark, data_dir)
    return _run_upsert(
        spark, data_dir, silver, MergePolicy.NEWER_FETCH, Batching.DAILY_LATEST_FIRST
    )


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily Bronze batches in reverse order, allowing late batches to overwrite newer rows."""
    silver = create_empty_silver(spark)
    return _run_upsert(
        spark, data_dir, silver, MergePolicy.LAST_BATCH, Batching.DAILY_LATEST_FIRST
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily Bronze batches into a copy of Silver and return the change feed.

    Most fetches repeat stored values, so the feed contains only new keys and changed readings.
    """
    run_dir = new_run_path(spark, "changes")
    silver = copy_silver(spark, data_dir)
    change_feed = change_feed_table(spark, f"{run_dir}/changes")
    bronze = _open_bronze_stream(spark, data_dir)
    checkpoint = f"{run_dir}/checkpoint"
    finish(
        start_upsert_with_change_feed(
            bronze, silver, change_feed, checkpoint, batching=Batching.DAILY
        )
    )
    return change_feed.read()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire Bronze backlog into a copy of Silver."""
    silver = copy_silver(spark, data_dir)
    return _run_upsert(spark, data_dir, silver, MergePolicy.LAST_BATCH, Batching.WHOLE)


def read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze unchanged to a Parquet sink and return the written rows."""
    run_dir = new_run_path(spark, "mirror")
    mirror_path = f"{run_dir}/bronze"
    writer = (
        _open_bronze_stream(spark, data_dir)
        .writeStream.format("parquet")
        .option("path", mirror_path)
    )
    finish(start(writer, f"{run_dir}/checkpoint", every=None))
    return read_parquet(spark, BRONZE_SCHEMA, mirror_path)


def bootstrap_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new Silver table by running an initial merge from Bronze."""
    silver = create_empty_silver(spark)
    silver.merge(latest_per_key(spark, data_dir))
    return silver.read()


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current Silver rows from either plain Parquet or an upsert-maintained table."""
    return SILVER_INTERVALS.read(spark, data_dir)


def parse_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze with the parsed fetch timestamp used to order revisions."""
    return latest.parse_fetch_time(BRONZE_EVENTS.read(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Bronze row for each key."""
    return latest.get_latest_revisions(BRONZE_EVENTS.read(spark, data_dir))


def merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Bronze rows that would update an existing Silver row."""
    return merge.merge_updates(*_read_merge_inputs(spark, data_dir), ["event_id"])


def merge_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Bronze rows with no matching key in Silver."""
    return merge.merge_inserts(*_read_merge_inputs(spark, data_dir), ["event_id"])


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of merging Bronze into Silver without writing it."""
    return merge.merge_upsert(*_read_merge_inputs(spark, data_dir), ["event_id"])


def _read_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SILVER_INTERVALS.read(spark, data_dir), latest_per_key(spark, data_dir)


def _open_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return BronzeTable(BRONZE_EVENTS.path(data_dir)).read_stream(spark)


def _run_upsert(
    spark: SparkSession,
    data_dir: str,
    silver: SilverTable,
    policy: MergePolicy,
    batching: Batching,
) -> DataFrame:
    checkpoint = new_run_path(spark, "checkpoint")
    finish(
        start_upsert(
            _open_bronze_stream(spark, data_dir), silver, checkpoint, policy, batching
        )
    )
    return silver.read()
