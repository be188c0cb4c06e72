"""Publish ingested API responses to the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewatt.functions.times import hour_label
from tidewatt.operators.messages import encode_events
from tidewatt.operators.responses import (
    events_from_polls,
    events_from_responses,
    explode_readings,
)
from tidewatt.sources.partitioned import AppendTable, Batch
from tidewatt.sources.responses import read_response_lines
from tidewatt.sources.topic import Topic
from tidewatt.streaming.runner import start, start_foreach_batch
from tidewatt.workspace import staged

_POLL_SCHEMA = "response_id bigint, fetched_at timestamp"

_READING_SCHEMA = """
    response_id bigint, position int, from_ts string, to_ts string,
    forecast_gco2_kwh double, actual_gco2_kwh double, index string"""


def start_publisher(
    responses: DataFrame, topic: Topic, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Publish one keyed JSON message for each reading in each successful poll."""
    messages = encode_events(events_from_responses(responses))
    return start(topic.stream_writer(messages), checkpoint, every)


def start_deduplicating_publisher(
    polls: DataFrame, topic: Topic, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate polls by ``response_id``, with no lateness limit, and publish their readings.

    Published IDs are stored under the checkpoint, partitioned by fetch hour. Duplicates share
    that hour, so each batch reads only the matching partitions and executors hold no state.
    """
    spark = polls.sparkSession
    published_polls = AppendTable(
        spark, f"{checkpoint}/polls", _POLL_SCHEMA, hour_label("fetched_at")
    )

    def publish_new_polls(batch_df: DataFrame, batch: Batch) -> None:
        with (
            staged(batch_df.dropDuplicates(["response_id"])) as unique_polls,
            staged(published_polls.unseen(unique_polls, batch)) as new_polls,
        ):
            events = events_from_polls(
                unique_polls.join(new_polls, "response_id", "left_semi")
            )
            topic.write_batch(encode_events(events), batch)
            published_polls.append(new_polls, batch)

    return start_foreach_batch(polls, publish_new_polls, checkpoint, every)


def start_flattening_responses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Flatten the response files in ``input_path`` and append all readings, complete or not, to ``output_path``."""
    readings = explode_readings(read_response_lines(spark, input_path, streaming=True))
    return start(
        readings.writeStream.format("parquet").option("path", output_path),
        checkpoint,
        every,
    )


def read_flattened_responses(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the readings written by ``start_flattening_responses``."""
    return spark.read.schema(_READING_SCHEMA).parquet(output_path)
