"""Daily Gold aggregates, updated incrementally as revisions arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatt.functions.times import utc_day
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.latest import get_latest_revisions
from tidewatt.operators.merge import MergePolicy
from tidewatt.schemas import ACTUAL, DELTA
from tidewatt.serving.views import parse_readings
from tidewatt.sources.silver import SilverTable, partition_days
from tidewatt.sources.partitioned import Batch
from tidewatt.sources.published import VersionedTable
from tidewatt.streaming.runner import start_foreach_batch

_GOLD_SCHEMA = """
    source string, utc_day date, intervals bigint, actual_intervals bigint, mean_actual double,
    max_actual double, mean_delta double"""


def live_gold_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the Gold table, with one row per feed and UTC day, partitioned by day."""
    return VersionedTable(spark, path, _GOLD_SCHEMA, F.col("utc_day"))


def start_live_gold(
    bronze_df: DataFrame,
    gold_table: VersionedTable,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain daily aggregates over the latest row for each key.

    A maximum does not support retraction, so the latest rows are stored in a table with the checkpoint,
    and the days that a batch changes are recomputed from it.
    """
    state_table = SilverTable(gold_table.spark, f"{checkpoint}/newest")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_table.merge(get_latest_revisions(batch_df), MergePolicy.NEWEST_ROW, batch)
        refresh_changed_days(state_table, gold_table)

    return start_foreach_batch(bronze_df, process_batch, checkpoint, trigger_interval)


def refresh_changed_days(silver_table: SilverTable, gold_table: VersionedTable) -> None:
    """Recompute the days whose Silver partitions have changed since the last Gold refresh."""
    silver_version = silver_table.current()
    gold_version = gold_table.current()
    changed_days = partition_days(
        silver_version.changed_since(gold_version.notes.get("silver_writes", {}))
    )
    if not changed_days:
        return
    aggregates_df = (
        require_non_null(
            parse_readings(silver_table.read_days(changed_days, silver_version)),
            "source",
            "start_ts",
        )
        .groupBy("source", utc_day("start_ts").alias("utc_day"))
        .agg(
            F.count("*").alias("intervals"),
            F.count(ACTUAL).alias("actual_intervals"),
            F.avg(ACTUAL).alias("mean_actual"),
            F.max(ACTUAL).alias("max_actual"),
            F.avg(DELTA).alias("mean_delta"),
        )
    )
    gold_table.publish(
        gold_version,
        aggregates_df,
        replacing=changed_days,
        notes={"silver_writes": silver_version.writes},
    )
