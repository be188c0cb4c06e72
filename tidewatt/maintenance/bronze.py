"""Compaction and pruning of Bronze history. Each job writes a new table and leaves its input unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatt.functions.times import day_label, parse_instant
from tidewatt.operators.latest import latest_per_key, parse_fetch_time
from tidewatt.schemas import BRONZE_SCHEMA, READING_FIELDS
from tidewatt.sources.parquet import write_partitioned

_COMPACTED_SCHEMA = StructType([*BRONZE_SCHEMA]).add("day_label", "string")


def compact(bronze: DataFrame, output_path: str) -> None:
    """Rewrite all rows into large files, partitioned by the UTC day of the interval start.

    Sorting clusters each key's observations within a file, which greatly improves compression.
    """
    with_day = bronze.withColumn("day_label", day_label(parse_instant("from_ts")))
    write_partitioned(
        with_day, output_path, "day_label", sort_by=["from_ts", "event_id"]
    )


def build_compaction_manifest(spark: SparkSession, compacted_path: str) -> DataFrame:
    """Return row, distinct key and file counts and the ingestion time range for each day partition."""
    return (
        spark.read.schema(_COMPACTED_SCHEMA)
        .parquet(compacted_path)
        .groupBy("day_label")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("key_count"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
            F.count_distinct("_metadata.file_name").alias("file_count"),
        )
    )


def deduplicate_observations(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Deduplicate rows ingested before ``cutoff``, keeping the latest observation of each reading.

    Every distinct reading and each key's latest fetch are retained, so a replay produces the same Silver.
    """
    before_cutoff = F.col("ingested_at") < cutoff
    latest_observations = latest_per_key(
        parse_fetch_time(bronze.filter(before_cutoff)),
        keys=["event_id", "from_ts", "to_ts", *READING_FIELDS, "source"],
        order_by=["fetched_at_ts", "fetched_at", "ingested_at"],
    )
    return latest_observations.select(bronze.columns).unionByName(
        bronze.filter(~before_cutoff)
    )


def prune(bronze: DataFrame, cutoff: datetime, output_path: str) -> None:
    """Write the result of ``deduplicate_observations`` as a new table."""
    deduplicate_observations(bronze, cutoff).write.parquet(output_path)
