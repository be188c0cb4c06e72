"""Validation rules that Bronze rows must pass before being loaded into Silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tidewatt.functions.times import (
    HALF_HOUR,
    is_aligned,
    to_micros,
    micros_between,
    parse_instant,
    utc_day,
)
from tidewatt.operators.columns import with_column_once
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA, FORECAST, INDEX_LABELS
from tidewatt.sources.filesystem import Location

CLEAN, QUARANTINE = "clean", "quarantine"

_VALIDATED_SCHEMA = (
    StructType([*BRONZE_SCHEMA])
    .add("failed_rules", ArrayType(StringType()))
    .add("verdict", "string")
)


def _failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition. A null condition counts as a pass."""

    def is_out_of_range(col_name: str) -> Column:
        return (F.col(col_name) < 0) | (F.col(col_name) >= float("inf"))

    return {
        "bad_key": F.isnull("event_id") | ~F.col("event_id").rlike(r"^[0-9a-f]{64}\z"),
        "bad_start": F.isnull("start_ts"),
        "bad_end": F.isnull("end_ts"),
        "bad_fetch": F.isnull("fetch_ts"),
        "no_source": F.isnull("source"),
        "bad_length": micros_between("start_ts", "end_ts") != to_micros(HALF_HOUR),
        "off_grid": ~is_aligned("start_ts", HALF_HOUR),
        "bad_measure": is_out_of_range(FORECAST) | is_out_of_range(ACTUAL),
        "unknown_index": ~F.col("index").isin(*INDEX_LABELS),
    }


def validate_rows(bronze: DataFrame) -> DataFrame:
    """Add ``failed_rules`` (the names of the failed rules) and a ``verdict`` to each row."""
    parsed_df = bronze.withColumns(
        {
            "start_ts": parse_instant("from_ts"),
            "end_ts": parse_instant("to_ts"),
            "fetch_ts": parse_instant("fetched_at"),
        }
    )
    failed_rules = F.concat(
        *(
            F.when(condition, F.array(F.lit(name))).otherwise(F.array())
            for name, condition in _failure_conditions().items()
        )
    )
    verdict = F.when(F.size("failed_rules") == 0, CLEAN).otherwise(QUARANTINE)
    return with_column_once(parsed_df, "failed_rules", failed_rules).select(
        *bronze.columns, "failed_rules", verdict.alias("verdict")
    )


def split_bronze(bronze: DataFrame, output_path: str) -> None:
    """Write the new tables ``<output>/verdict=clean`` and ``verdict=quarantine`` in one pass."""
    validate_rows(bronze).write.partitionBy("verdict").parquet(output_path)
    for verdict in (CLEAN, QUARANTINE):
        Location(bronze.sparkSession, f"{output_path}/verdict={verdict}").make_folder()


def read_validated(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the clean and quarantined rows written by ``split_bronze``."""
    return spark.read.schema(_VALIDATED_SCHEMA).parquet(output_path)


def build_failure_report(validated_df: DataFrame) -> DataFrame:
    """Count checked and failed rows per UTC ingestion day and rule."""
    rule_names = list(_failure_conditions())
    failure_counts = [
        F.count_if(F.array_contains("failed_rules", name)).alias(name)
        for name in rule_names
    ]
    return (
        validated_df.groupBy(utc_day("ingested_at").alias("batch_day"))
        .agg(F.count("*").alias("row_count"), *failure_counts)
        .unpivot(["batch_day", "row_count"], rule_names, "rule", "failed_rows")
        .select("batch_day", "rule", "row_count", "failed_rows")
    )
