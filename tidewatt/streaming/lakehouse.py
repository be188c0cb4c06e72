"""End-to-end pipeline orchestration under a single root directory."""

import time
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatt.operators.merge import MergePolicy
from tidewatt.serving.dashboard import Dashboard
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.silver import SilverTable
from tidewatt.sources.topic import FolderTopic, Topic
from tidewatt.streaming.ingest import start_ingestion, stream_topic
from tidewatt.streaming.publish import start_publisher
from tidewatt.streaming.runner import drain, finish
from tidewatt.streaming.upsert import start_upsert

REFRESH_INTERVAL = timedelta(seconds=15)

# How often a live stream polls for new input.
LIVE_TRIGGER_INTERVAL = timedelta(milliseconds=500)


class Lakehouse:
    """Manages the topic, Bronze, Silver and dashboard under ``root``, with one checkpoint per stream.

    ``topic`` overrides the default ``FolderTopic``, for example with Kafka. With ``from_latest``, the
    first run skips the messages already in the topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: Topic | None = None,
        policy: MergePolicy = MergePolicy.LAST_BATCH,
        trust_keys: bool = False,
        from_latest: bool = False,
        bronze_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.topic = topic or FolderTopic(f"{root}/topic")
        self.bronze = BronzeTable(f"{root}/bronze", bronze_format)
        self.silver = SilverTable(spark, f"{root}/silver", trust_keys)
        self.dashboard = Dashboard(spark, f"{root}/dashboard")
        self._policy = policy
        self._from_latest = from_latest
        self._checkpoints = f"{root}/checkpoints"

    def publish(self, responses_df: DataFrame) -> None:
        """Publish the stream's unprocessed responses to the topic."""
        finish(
            start_publisher(responses_df, self.topic, f"{self._checkpoints}/publish")
        )

    def catch_up(self) -> None:
        """Ingest the topic's new messages into Bronze, upsert them into Silver, then stop."""
        finish(self._start_ingestion(every=None))
        finish(self._start_upsert(every=None))

    def serve(
        self,
        as_of: datetime | None = None,
        refresh_every: timedelta = REFRESH_INTERVAL,
        until_caught_up: bool = False,
    ) -> None:
        """Run ingestion, upserts and dashboard refreshes concurrently until a stream fails.

        A failed refresh is logged, and the next one runs on schedule. With ``until_caught_up``,
        the pipeline stops once the topic is drained and the dashboard is up to date.
        """
        with ThreadPoolExecutor(max_workers=1) as executor, ExitStack() as stack:
            ingestion_query = self._start_ingestion(LIVE_TRIGGER_INTERVAL)
            stack.callback(ingestion_query.stop)
            upsert_query = self._start_upsert(LIVE_TRIGGER_INTERVAL)
            stack.callback(upsert_query.stop)

            termination_future = executor.submit(
                drain if until_caught_up else finish, ingestion_query, upsert_query
            )
            while not termination_future.done():
                next_refresh = time.monotonic() + refresh_every.total_seconds()
                self.dashboard.try_refresh(self.silver, as_of)
                wait(
                    [termination_future],
                    timeout=max(0.0, next_refresh - time.monotonic()),
                )
            termination_future.result()
        self.dashboard.refresh(self.silver, as_of)

    def silver_with_bronze_counts(self) -> DataFrame:
        """Return Silver with each key's Bronze row count (``bronze_rows``), to check for data loss or duplicates."""
        counts_df = (
            self.bronze.read(self.spark)
            .groupBy("event_id")
            .agg(F.count("*").alias("bronze_rows"))
        )
        return (
            self.silver.read()
            .join(counts_df, "event_id", "left")
            .fillna({"bronze_rows": 0})
        )

    def _start_ingestion(self, every: timedelta | None) -> StreamingQuery:
        checkpoint = f"{self._checkpoints}/ingest"
        messages_df = stream_topic(
            self.spark, self.topic, checkpoint, self._from_latest
        )
        return start_ingestion(messages_df, self.bronze, checkpoint, every)

    def _start_upsert(self, every: timedelta | None) -> StreamingQuery:
        bronze_df = self.bronze.read_stream(self.spark)
        return start_upsert(
            bronze_df,
            self.silver,
            f"{self._checkpoints}/upsert",
            self._policy,
            every=every,
        )
