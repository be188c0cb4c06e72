"""Read and write plain Parquet tables with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatt.sources.filesystem import Location
from tidewatt.sources.formats import file_writer, read_files, stream_files


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the ``schema`` columns from files or directories. The result is empty if no paths are given."""
    return read_files(spark, schema, "parquet", *paths)


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files. See ``stream_files``."""
    return stream_files(spark, schema, "parquet", path, max_batch_bytes)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_by: Sequence[str] = (),
    file_format: str = "parquet",
    rebalance: bool = True,
) -> list[str]:
    """Write a new table partitioned by ``partition_col`` and return the partition values.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Without it
    there is no shuffle, and each task writes one file per partition value in its input. Rows within
    each file are sorted by ``sort_by``.
    """
    sorted_df = (
        df.hint("rebalance", partition_col) if rebalance else df
    ).sortWithinPartitions(partition_col, *sort_by)
    file_writer(sorted_df, file_format).partitionBy(partition_col).save(path)
    prefix = f"{partition_col}="
    names = Location(df.sparkSession, path).names()
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def stage_partitioned(df: DataFrame, path: str, **partition_expr: Column) -> DataFrame:
    """Write ``df`` partitioned by a single named expression, then read it back."""
    (partition_col,) = partition_expr
    write_partitioned(df.withColumns(partition_expr), path, partition_col)
    return read_parquet(df.sparkSession, df.schema, path)
