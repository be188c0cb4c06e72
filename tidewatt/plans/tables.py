"""Input tables shared by several jobs. Silver is copied to avoid modifying the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidewatt.sources.dataset import API_RESPONSES, SILVER_INTERVALS, TOPIC_MESSAGES
from tidewatt.sources.responses import read_response_table
from tidewatt.sources.silver import SilverTable
from tidewatt.sources.topic import FolderTopic
from tidewatt.workspace import new_run_path


def read_landed_responses(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the API responses in ``data_dir`` for jobs that parse response bodies."""
    return read_response_table(spark, API_RESPONSES.path(data_dir), streaming)


def open_input_topic(data_dir: str) -> FolderTopic:
    """Open the messages in ``data_dir`` as a topic."""
    return FolderTopic(TOPIC_MESSAGES.path(data_dir))


def create_empty_silver(spark: SparkSession) -> SilverTable:
    """Return a Silver table at a new path without writing any data."""
    return SilverTable(spark, new_run_path(spark, "silver"))


def copy_silver(spark: SparkSession, data_dir: str) -> SilverTable:
    """Copy the Silver rows in ``data_dir`` into a new table and return it."""
    silver = create_empty_silver(spark)
    silver.overwrite(SILVER_INTERVALS.read(spark, data_dir))
    return silver
