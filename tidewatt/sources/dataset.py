"""The five input tables, each stored as ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatt import schemas
from tidewatt.sources.parquet import read_parquet, stream_parquet
from tidewatt.sources.silver import read_silver
from tidewatt.sources.splits import read_with_small_splits


@dataclass(frozen=True)
class InputTable:
    """A table in the data directory, stored as a single file or a directory of files."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_parquet(spark, self.schema, self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.schema, self.path(data_dir))


class _BronzeInput(InputTable):
    """Bronze input, read with smaller splits because it is much larger in memory than on disk."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_with_small_splits(spark, partial(super().read, data_dir=data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_with_small_splits(spark, partial(super().stream, data_dir=data_dir))


class _SilverInput(InputTable):
    """Silver input, either plain Parquet or the versioned table maintained by upserts."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_silver(spark, self.path(data_dir))


FEEDS = InputTable("feeds", schemas.FEED_SCHEMA)
API_RESPONSES = InputTable("api_responses", schemas.RESPONSE_SCHEMA)
TOPIC_MESSAGES = InputTable("topic_messages", schemas.MESSAGE_SCHEMA)
BRONZE_EVENTS = _BronzeInput("bronze_events", schemas.BRONZE_SCHEMA)
SILVER_INTERVALS = _SilverInput("silver_intervals", schemas.SILVER_SCHEMA)

INPUT_TABLES = (FEEDS, API_RESPONSES, TOPIC_MESSAGES, BRONZE_EVENTS, SILVER_INTERVALS)
