"""Readers for raw API responses, stored as a Parquet table, one file per response, or JSON Lines."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatt.functions.json_values import parse_object
from tidewatt.operators.columns import (
    parse_required_timestamps,
    require_non_null,
    with_column_once,
)
from tidewatt.schemas import (
    POLL_FILE_LINE_SCHEMA,
    RESPONSE_SCHEMA,
    RESPONSE_FILE_LINE_SCHEMA,
)
from tidewatt.sources.parquet import read_parquet, stream_parquet


def read_response_table(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the Parquet response table: one row per poll, with ``body`` as a string."""
    return (stream_parquet if streaming else read_parquet)(spark, RESPONSE_SCHEMA, path)


def stream_response_documents(
    spark: SparkSession, path: str, source: str, scope: str
) -> DataFrame:
    """Stream a feed's responses, one body per file, using the file modification time as the fetch time."""
    files_df = spark.readStream.text(path, wholetext=True)
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.lit(source).alias("source"),
        F.lit(scope).alias("scope"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTPStatus.OK.value).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_response_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Parse each ``{"response_id": ..., "payload": ...}`` line into a nested row, skipping malformed lines."""
    return _parse_json_lines(
        (spark.readStream if streaming else spark.read).text(path),
        RESPONSE_FILE_LINE_SCHEMA,
    )


def stream_poll_lines(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream JSON lines as rows of ``response_id``, ``source``, ``scope``, ``fetched_at`` and ``payload``.

    Lines that are malformed or lack a response ID, source, scope or valid fetch time are skipped.
    """
    options = {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    polls_df = _parse_json_lines(
        spark.readStream.options(**options).text(path), POLL_FILE_LINE_SCHEMA
    )
    return parse_required_timestamps(
        require_non_null(polls_df, "response_id", "source", "scope"),
        fetched_at="fetched_at",
    )


def _parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    parsed_df = with_column_once(lines_df, "line", parse_object(F.col("value"), schema))
    return parsed_df.filter(F.isnotnull("line")).select("line.*")
