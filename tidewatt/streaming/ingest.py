"""Streaming ingestion from the topic into Bronze."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewatt.operators.messages import (
    events_from_messages,
    flatten_events,
    validate_messages,
)
from tidewatt.operators.skew import is_broadcastable
from tidewatt.schemas import MESSAGE_SCHEMA
from tidewatt.sources.bronze import POSITION_FIELDS, BronzeTable
from tidewatt.sources.parquet import read_parquet
from tidewatt.sources.published import VersionedTable
from tidewatt.sources.topic import KafkaTopic, Topic
from tidewatt.streaming.runner import start

_DEAD_LETTER_SCHEMA = (
    StructType([*MESSAGE_SCHEMA]).add("reason", "string").add("value_bytes", "long")
)


def start_ingestion(
    messages_df: DataFrame,
    bronze_table: BronzeTable,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append exactly one Bronze row per message. Unparseable messages produce null event fields."""
    events_df = events_from_messages(messages_df, *POSITION_FIELDS)
    return start(bronze_table.stream_writer(events_df), checkpoint, trigger_interval)


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    from_latest: bool,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the topic from its configured start position, or via ``stream_from_latest`` if requested.

    ``max_batch_bytes`` splits a backlog into several batches, so only one is reprocessed after a failure.
    """
    if from_latest:
        return stream_from_latest(
            spark, topic, checkpoint, max_batch_bytes=max_batch_bytes
        )
    return topic.read_stream(spark, max_batch_bytes)


def stream_from_latest(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    start_time: datetime | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the messages after each partition's last offset as of ``start_time`` (default: now).

    Offsets are computed once and stored with the checkpoint, so a restart skips no further messages.
    The Kafka connector does this natively. Messages without an offset are filtered by append time.
    """
    if isinstance(topic, KafkaTopic):
        return replace(topic, start=start_time or "latest").read_stream(
            spark, max_batch_bytes
        )

    offsets_table = VersionedTable(
        spark, f"{checkpoint}/backlog", "partition_id bigint, last_offset bigint"
    )
    if not offsets_table.exists():
        start_time = start_time or datetime.now(UTC)
        backlog_df = read_parquet(spark, MESSAGE_SCHEMA, topic.path).filter(
            F.col("appended_at") < start_time
        )
        last_offsets_df = backlog_df.groupBy("partition_id").agg(
            F.max("msg_offset").alias("last_offset")
        )
        offsets_table.overwrite(
            last_offsets_df, notes={"first_start": start_time.isoformat()}
        )

    saved_start_time = datetime.fromisoformat(
        offsets_table.current().notes["first_start"]
    )
    is_new = F.when(
        F.isnull("msg_offset"), F.col("appended_at") >= saved_start_time
    ).otherwise(F.isnull("last_offset") | (F.col("msg_offset") > F.col("last_offset")))
    offsets_df = offsets_table.read()
    if is_broadcastable(offsets_df):
        offsets_df = F.broadcast(offsets_df)
    messages_df = topic.read_stream(spark, max_batch_bytes)
    return (
        messages_df.join(offsets_df, "partition_id", "left")
        .filter(is_new)
        .select(*MESSAGE_SCHEMA.names)
    )


def start_strict_ingestion(
    messages_df: DataFrame,
    bronze_table: BronzeTable,
    dead_letter_path: str,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append valid events to Bronze, and invalid messages with a rejection reason to ``dead_letter_path``.

    Validation depends only on the message and each table has its own exactly-once stream, so
    every message lands in exactly one table even if either stream is interrupted.
    """
    validated_df = validate_messages(messages_df)
    accepted_df = flatten_events(
        validated_df.filter(F.isnull("reason")), *POSITION_FIELDS
    )
    rejected_df = validated_df.filter(F.isnotnull("reason")).select(
        *MESSAGE_SCHEMA.names,
        "reason",
        F.coalesce(F.length("value"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
    dead_letter_writer = rejected_df.writeStream.format("parquet").option(
        "path", dead_letter_path
    )
    return (
        start(
            bronze_table.stream_writer(accepted_df),
            f"{checkpoint}/accepted",
            trigger_interval,
        ),
        start(dead_letter_writer, f"{checkpoint}/rejected", trigger_interval),
    )


def read_dead_letters(spark: SparkSession, dead_letter_path: str) -> DataFrame:
    """Read the rejected messages with their raw bytes, ``reason`` and ``value_bytes``."""
    return read_parquet(spark, _DEAD_LETTER_SCHEMA, dead_letter_path)
