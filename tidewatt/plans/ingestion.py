"""Jobs that ingest landed responses into Bronze, with each step also exposed for inspection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.operators import messages, responses
from tidewatt.plans.defaults import FIRST_INGESTION_START
from tidewatt.plans.tables import read_landed_responses, open_input_topic
from tidewatt.schemas import EVENT_FIELDS, MESSAGE_SCHEMA
from tidewatt.sources.bronze import POSITION_FIELDS, BronzeTable
from tidewatt.sources.dataset import API_RESPONSES
from tidewatt.sources.parquet import read_parquet
from tidewatt.sources.topic import FolderTopic
from tidewatt.streaming import ingest
from tidewatt.streaming.publish import start_publisher
from tidewatt.streaming.runner import finish, start
from tidewatt.workspace import new_run_path


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses to a topic and return the decoded messages.

    All revisions of an interval share a key, which downstream stages use as the merge key.
    """
    run_dir = new_run_path(spark, "publish")
    stream = read_landed_responses(spark, data_dir, streaming=True)
    topic = FolderTopic(f"{run_dir}/topic")
    finish(start_publisher(stream, topic, f"{run_dir}/checkpoint"))
    return messages.parse_keyed_events(topic.read(spark))


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Bronze from the earliest offsets and return the stored events.

    Nothing is dropped or cleaned here, so every downstream table can be rebuilt from Bronze.
    """
    run_dir = new_run_path(spark, "ingest")
    stream = open_input_topic(data_dir).read_stream(spark)
    bronze = BronzeTable(f"{run_dir}/bronze")
    finish(ingest.start_ingestion(stream, bronze, f"{run_dir}/checkpoint"))
    return bronze.read(spark).select(*EVENT_FIELDS)


def ingest_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_INGESTION_START
) -> DataFrame:
    """Stream the topic into Bronze, skipping the backlog as of ``first_start``.

    A new deployment shows live data immediately instead of processing old messages first.
    """
    run_dir = new_run_path(spark, "ingest")
    bronze = BronzeTable(f"{run_dir}/bronze")
    checkpoint = f"{run_dir}/checkpoint"
    stream = ingest.stream_from_latest(
        spark, open_input_topic(data_dir), checkpoint, first_start
    )
    finish(ingest.start_ingestion(stream, bronze, checkpoint))
    return bronze.read(spark).select(*POSITION_FIELDS, *EVENT_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid messages to Bronze and the rest to a dead-letter table, and list the rejected ones.

    Standard ingestion parses a malformed message as nulls. This job keeps the raw bytes, so the
    message can be replayed once its producer is fixed.
    """
    run_dir = new_run_path(spark, "quarantine")
    bronze = BronzeTable(f"{run_dir}/bronze")
    dead_letter_path = f"{run_dir}/dead_letters"
    stream = open_input_topic(data_dir).read_stream(spark)
    finish(
        *ingest.start_strict_ingestion(
            stream, bronze, dead_letter_path, f"{run_dir}/checkpoint"
        )
    )
    rejected_df = ingest.read_dead_letters(spark, dead_letter_path)
    return rejected_df.select(*POSITION_FIELDS, "reason", "value_bytes")


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses in one batch and return the decoded messages."""
    topic = FolderTopic(new_run_path(spark, "topic"))
    topic.write(messages.encode_events(shape_events(spark, data_dir)))
    return messages.parse_keyed_events(topic.read(spark))


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a raw archive and list each message's position, append time and size."""
    run_dir = new_run_path(spark, "archive")
    archive = f"{run_dir}/messages"
    writer = (
        open_input_topic(data_dir)
        .read_stream(spark)
        .writeStream.format("parquet")
        .option("path", archive)
    )
    finish(start(writer, f"{run_dir}/checkpoint", every=None))
    return read_parquet(spark, MESSAGE_SCHEMA, archive).select(
        *POSITION_FIELDS,
        "appended_at",
        F.length("value").cast("bigint").alias("value_bytes"),
    )


def append_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events from the responses directly into Bronze, bypassing the topic, and return them."""
    run_dir = new_run_path(spark, "append")
    bronze = BronzeTable(f"{run_dir}/bronze")
    events_df = responses.events_from_responses(
        read_landed_responses(spark, data_dir, streaming=True)
    )
    finish(start(bronze.stream_writer(events_df), f"{run_dir}/checkpoint", every=None))
    return bronze.read(spark).select(*EVENT_FIELDS)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response body and report whether parsing succeeded and the size of its data array."""
    return responses.parse_bodies(read_landed_responses(spark, data_dir)).select(
        "response_id",
        "http_status",
        F.isnotnull("payload").alias("readable"),
        F.array_size("payload.data").alias("elements"),
    )


def explode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful poll responses into one row per reading, including incomplete readings."""
    return responses.readings_from_responses(read_landed_responses(spark, data_dir))


def require_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have both an interval start and end."""
    return responses.require_bounds(explode_readings(spark, data_dir))


def assign_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's event ID with the three strings hashed to produce it."""
    keyed_df = responses.assign_event_id(require_bounds(spark, data_dir))
    return keyed_df.select(
        "response_id", "position", "from_ts", "to_ts", "scope", "event_id"
    )


def stamp_fetched_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's fetch timestamp in the string format used by its events."""
    timestamped_df = responses.stamp_fetched_at(API_RESPONSES.read(spark, data_dir))
    return timestamped_df.select("response_id", "fetched_at")


def shape_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract events from the landed responses."""
    return responses.events_from_responses(read_landed_responses(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the responses' events and return each message's key and JSON value as strings."""
    encoded_df = messages.encode_events(shape_events(spark, data_dir))
    return encoded_df.select(
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's value to a string, or null if it is not valid UTF-8."""
    return messages.decode_messages(open_input_topic(data_dir).read(spark)).select(
        *POSITION_FIELDS, "text"
    )


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position, whether it is a valid JSON object, and its event fields."""
    parsed_df = messages.parse_events(decode_messages(spark, data_dir))
    flagged_df = parsed_df.withColumn("readable", F.isnotnull("event"))
    return messages.flatten_events(flagged_df, *POSITION_FIELDS, "readable")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that ingestion would append to Bronze."""
    return messages.events_from_messages(open_input_topic(data_dir).read(spark))
