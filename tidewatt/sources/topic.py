"""The message topic between publishers and Bronze, backed by Kafka or a directory."""

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewatt.schemas import MESSAGE_SCHEMA
from tidewatt.sources.filesystem import Location
from tidewatt.sources.parquet import read_parquet, stream_parquet
from tidewatt.sources.partitioned import Batch, append_files_idempotently

# A hot key skews one Kafka partition, so offset ranges are split into tasks of at most this many messages.
_MESSAGES_PER_TASK = 1_000_000

# Approximate size of a key plus its event. Needed because Kafka batches are limited by message count.
_TYPICAL_MESSAGE_BYTES = 400


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. There is no broker to assign partitions or offsets.

    A directory supports either one ``stream_writer`` or any number of batch writes, but not both.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic."""
        return read_parquet(spark, MESSAGE_SCHEMA, self.path)

    def read_stream(
        self, spark: SparkSession, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the existing messages, then new ones as they arrive."""
        return stream_parquet(spark, MESSAGE_SCHEMA, self.path, max_batch_bytes)

    def write(self, messages_df: DataFrame) -> None:
        """Append a batch of ``key`` and ``value`` pairs."""
        _with_append_timestamp(messages_df).write.mode("append").parquet(self.path)

    def write_batch(self, messages_df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch idempotently, so that retries create no duplicates."""
        append_files_idempotently(
            Location(messages_df.sparkSession, self.path),
            batch,
            _with_append_timestamp(messages_df).write.parquet,
        )

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends ``key`` and ``value`` pairs exactly once."""
        return (
            _with_append_timestamp(messages_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector on the classpath.

    ``start`` is ``earliest``, ``latest`` or a timestamp. It applies only to the first run; a restart
    resumes from the checkpoint.
    """

    servers: str
    name: str
    start: str | datetime = "latest"

    def reader_options(self, max_batch_bytes: int | None = None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if max_batch_bytes is not None:
            options["maxOffsetsPerTrigger"] = str(
                max(1, max_batch_bytes // _TYPICAL_MESSAGE_BYTES)
            )
        if isinstance(self.start, str):
            return options | {"startingOffsets": self.start}
        return options | {
            "startingTimestamp": str(int(self.start.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read_stream(
        self, spark: SparkSession, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream messages beginning at ``start``."""
        return from_kafka(
            spark.readStream.load(
                format="kafka", **self.reader_options(max_batch_bytes)
            )
        )

    def write(self, messages_df: DataFrame) -> None:
        """Send a batch of ``key`` and ``value`` pairs."""
        messages_df.write.format("kafka").options(**self.writer_options()).save()

    def write_batch(self, messages_df: DataFrame, batch: Batch) -> None:
        """Send a micro-batch. Kafka cannot detect a retried batch, so its messages are sent again."""
        self.write(messages_df)

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return an at-least-once stream writer for ``key`` and ``value`` pairs. Retries may send duplicates."""
        return messages_df.writeStream.format("kafka").options(**self.writer_options())


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, otherwise a ``FolderTopic``.

    The first run reads Kafka from the latest offsets, unless the location ends in ``?start=earliest``.
    """
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(
            url.netloc, url.path.removeprefix("/"), **dict(parse_qsl(url.query))
        )
    return FolderTopic(location)


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the common message schema."""
    return records_df.select(
        "key",
        "value",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
    )


def _with_append_timestamp(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        "key", "value", F.current_timestamp().alias("appended_at")
    )
