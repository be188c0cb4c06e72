"""Rebuild, repair and cleanup jobs for the Silver and Bronze tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatt.maintenance import bronze, migration, silver
from tidewatt.plans.defaults import FIRST_RESTATED_DAY, LAST_RESTATED_DAY, PRUNED_BEFORE
from tidewatt.plans.tables import (
    copy_silver,
    read_landed_responses,
    create_empty_silver,
)
from tidewatt.schemas import BRONZE_SCHEMA
from tidewatt.sources.dataset import BRONZE_EVENTS, FEEDS, SILVER_INTERVALS
from tidewatt.sources.parquet import read_parquet
from tidewatt.workspace import new_run_path


def replay_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the full Bronze history.

    This recovers a lost table and corrects the effects of out-of-order batches.
    """
    table = create_empty_silver(spark)
    silver.replay(BRONZE_EVENTS.read(spark, data_dir), table)
    return table.read()


def merge_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of Bronze into a copy of Silver and return the merge action for each row.

    This is a dry run that shows the impact of a bulk load before it is applied to the real table.
    """
    return silver.merge_batch(
        BRONZE_EVENTS.read(spark, data_dir), copy_silver(spark, data_dir)
    )


def restate_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_RESTATED_DAY,
    last_day: date = LAST_RESTATED_DAY,
) -> DataFrame:
    """Recompute a date range from Bronze in a copy of Silver.

    This avoids a full replay when a data issue affects only a few days.
    """
    table = copy_silver(spark, data_dir)
    silver.restate_days(BRONZE_EVENTS.read(spark, data_dir), table, first_day, last_day)
    return table.read()


def backfill_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of Silver directly from the responses, keeping more recently fetched rows.

    An archive loads faster in one batch than through the topic, and does not delay live messages.
    """
    table = copy_silver(spark, data_dir)
    silver.backfill(read_landed_responses(spark, data_dir), table)
    return table.read()


def rekey_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Silver table that deduplicates intervals stored under multiple key variants.

    Otherwise the same half hour is counted and charted once per variant.
    """
    silver_df = SILVER_INTERVALS.read(spark, data_dir)
    feeds_df = FEEDS.read(spark, data_dir)
    return silver.rekey(silver_df, feeds_df, create_empty_silver(spark))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of Bronze, partitioned by interval day, and return its manifest.

    Each micro-batch adds a few small files, and eventually opening them costs more than reading them.
    """
    output = new_run_path(spark, "compacted")
    bronze.compact(BRONZE_EVENTS.read(spark, data_dir), output)
    return bronze.build_compaction_manifest(spark, output)


def prune_bronze(
    spark: SparkSession, data_dir: str, keep_from: datetime = PRUNED_BEFORE
) -> DataFrame:
    """Write a copy of Bronze without the repeated observations ingested before ``keep_from``.

    Pollers fetch the same reading many times, but a replay only needs its latest observation.
    """
    output = new_run_path(spark, "pruned")
    bronze.prune(BRONZE_EVENTS.read(spark, data_dir), keep_from, output)
    return read_parquet(spark, BRONZE_SCHEMA, output)


def migrate_lakehouse(
    spark: SparkSession, data_dir: str, new_format: str = "orc"
) -> DataFrame:
    """Copy Bronze and Silver to another format, verify and merge the copies, and return a manifest.

    This is a migration dry run. The manifest shows the copied data and the first merge's results per day.
    """
    run_dir = new_run_path(spark, "migrated")
    source_paths = BRONZE_EVENTS.path(data_dir), SILVER_INTERVALS.path(data_dir)
    return migration.migrate(
        spark, *source_paths, f"{run_dir}/bronze", f"{run_dir}/silver", new_format
    )
