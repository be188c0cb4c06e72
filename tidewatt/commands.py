"""CLI commands for running a deployment. Each takes its input and output locations.

``cli`` builds the command line from these signatures. Streaming commands process the available
input and stop, unless ``every`` sets a trigger interval.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatt.analytics import emissions, revisions, summaries
from tidewatt.functions.times import DAY, HOUR, MINUTE
from tidewatt.maintenance import bronze as bronze_jobs
from tidewatt.maintenance import migration
from tidewatt.maintenance import silver as silver_jobs
from tidewatt.operators.merge import MergePolicy
from tidewatt.quality import validation
from tidewatt.schemas import BRONZE_SCHEMA, FEED_SCHEMA, LOAD_SCHEMA, RESPONSE_SCHEMA
from tidewatt.serving.dashboard import Dashboard
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.key_directory import key_index_path
from tidewatt.sources.parquet import read_parquet, stream_parquet, write_partitioned
from tidewatt.sources.published import current_folders, unused_paths
from tidewatt.sources.responses import (
    read_response_table,
    stream_poll_lines,
    stream_response_documents,
)
from tidewatt.sources.silver import CatalogSilver, SilverTable, read_silver
from tidewatt.sources.topic import open_topic
from tidewatt.streaming import deliveries, monitors, outcomes, uptime
from tidewatt.streaming.gold import live_gold_table, start_live_gold
from tidewatt.streaming.ingest import (
    start_ingestion,
    start_strict_ingestion,
    stream_topic,
)
from tidewatt.streaming.lakehouse import REFRESH_INTERVAL, Lakehouse
from tidewatt.streaming.publish import (
    start_publisher,
    start_deduplicating_publisher,
    start_flattening_responses,
)
from tidewatt.streaming.runner import finish
from tidewatt.streaming.upsert import (
    Batching,
    change_feed_table,
    start_upsert,
    start_upsert_with_change_feed,
)


class UsageError(ValueError):
    """Raised when command options are incompatible."""


def publish(
    spark: SparkSession,
    responses: str,
    topic: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> None:
    """Publish readings from landed responses to the topic."""
    responses_df = read_response_table(spark, responses, streaming=True)
    finish(start_publisher(responses_df, open_topic(topic), checkpoint, every))


def publish_files(
    spark: SparkSession,
    files: str,
    source: str,
    topic: str,
    checkpoint: str,
    scope: str = "NATIONAL",
    every: timedelta | None = None,
) -> None:
    """Publish readings from a single feed that lands one JSON file per response."""
    responses_df = stream_response_documents(spark, files, source, scope)
    finish(start_publisher(responses_df, open_topic(topic), checkpoint, every))


def publish_lines(
    spark: SparkSession,
    files: str,
    topic: str,
    checkpoint: str,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Deduplicate polls from JSON Lines files and publish their readings."""
    polls_df = stream_poll_lines(spark, files, max_batch_bytes)
    finish(
        start_deduplicating_publisher(polls_df, open_topic(topic), checkpoint, every)
    )


def unnest_files(
    spark: SparkSession,
    files: str,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> None:
    """Flatten responses from JSON Lines files into readings."""
    finish(start_flattening_responses(spark, files, output, checkpoint, every))


def ingest(
    spark: SparkSession,
    topic: str,
    bronze: str,
    checkpoint: str,
    from_latest: bool = False,
    bronze_format: str = "parquet",
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Append topic messages to Bronze, optionally skipping those published before the first run."""
    messages_df = stream_topic(
        spark, open_topic(topic), checkpoint, from_latest, max_batch_bytes
    )
    finish(
        start_ingestion(
            messages_df, BronzeTable(bronze, bronze_format), checkpoint, every
        )
    )


def ingest_strictly(
    spark: SparkSession,
    topic: str,
    bronze: str,
    dead_letters: str,
    checkpoint: str,
    from_latest: bool = False,
    bronze_format: str = "parquet",
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Append valid messages to Bronze and route invalid ones to a dead-letter table."""
    messages_df = stream_topic(
        spark, open_topic(topic), checkpoint, from_latest, max_batch_bytes
    )
    table = BronzeTable(bronze, bronze_format)
    finish(*start_strict_ingestion(messages_df, table, dead_letters, checkpoint, every))


def upsert(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    batching: Batching = Batching.DAILY,
    changes: str | None = None,
    trust_keys: bool = False,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Upsert Bronze rows into Silver, optionally writing a change feed.

    A batch size limit splits batches at arbitrary file boundaries, so it is only allowed when
    batching cannot affect the result: with the newest-row policy and no change feed.
    """
    if max_batch_bytes is not None and (
        policy is not MergePolicy.NEWEST_ROW or changes is not None
    ):
        raise UsageError(
            "--max-batch-bytes needs --policy newest-row, and cannot go with --changes"
        )
    bronze_df = BronzeTable.at(spark, bronze).read_stream(spark, max_batch_bytes)
    table = SilverTable(spark, silver, trust_keys)
    if changes is None:
        finish(start_upsert(bronze_df, table, checkpoint, policy, batching, every))
    else:
        change_feed = change_feed_table(spark, changes)
        finish(
            start_upsert_with_change_feed(
                bronze_df, table, change_feed, checkpoint, policy, batching, every
            )
        )


def upsert_catalog(
    spark: SparkSession,
    bronze: str,
    table: str,
    checkpoint: str,
    table_format: str = "delta",
    bronze_format: str = "delta",
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    every: timedelta | None = None,
) -> None:
    """Upsert Bronze rows into a catalog table with MERGE INTO."""
    bronze_df = BronzeTable(bronze, bronze_format).read_stream(spark)
    finish(
        start_upsert(
            bronze_df,
            CatalogSilver(spark, table, table_format),
            checkpoint,
            policy,
            every=every,
        )
    )


def refresh(
    spark: SparkSession, silver: str, dashboard: str, as_of: datetime | None = None
) -> None:
    """Refresh the dashboard once as of the given time (default: now) and print it."""
    target = Dashboard(spark, dashboard)
    table = SilverTable(spark, silver)
    if table.exists():
        target.refresh(table, as_of)
    else:
        target.show(read_silver(spark, silver), as_of)
    _print_panels(target)


def refresh_catalog(
    spark: SparkSession, table: str, dashboard: str, as_of: datetime | None = None
) -> None:
    """Refresh the dashboard once from a catalog table and print it."""
    target = Dashboard(spark, dashboard)
    target.show(CatalogSilver(spark, table).read(), as_of)
    _print_panels(target)


def run_all(
    spark: SparkSession, responses: str, root: str, as_of: datetime | None = None
) -> None:
    """Process new responses end to end (topic, Bronze, Silver, dashboard) under one root directory."""
    lakehouse = Lakehouse(spark, root, policy=MergePolicy.NEWEST_ROW, trust_keys=True)
    lakehouse.publish(read_response_table(spark, responses, streaming=True))
    lakehouse.catch_up()
    lakehouse.dashboard.refresh(lakehouse.silver, as_of)
    _print_panels(lakehouse.dashboard)


def serve(
    spark: SparkSession,
    topic: str,
    root: str,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    trust_keys: bool = False,
    from_latest: bool = False,
    bronze_format: str = "parquet",
    refresh_every: timedelta = REFRESH_INTERVAL,
    until_caught_up: bool = False,
) -> None:
    """Run ingestion, upserts and dashboard refreshes concurrently."""
    lakehouse = Lakehouse(
        spark, root, open_topic(topic), policy, trust_keys, from_latest, bronze_format
    )
    lakehouse.serve(refresh_every=refresh_every, until_caught_up=until_caught_up)


def import_silver(spark: SparkSession, rows: str, silver: str) -> None:
    """Import existing Silver rows into a table that supports merges."""
    SilverTable(spark, silver).overwrite(read_silver(spark, rows))


def replay(spark: SparkSession, bronze: str, silver: str) -> None:
    """Rebuild Silver from the full Bronze history."""
    silver_jobs.replay(_read_bronze(spark, bronze), SilverTable(spark, silver))


def merge(spark: SparkSession, bronze: str, silver: str) -> None:
    """Merge a Bronze table into Silver as one batch and print row counts per merge action."""
    merged_df = silver_jobs.merge_batch(
        _read_bronze(spark, bronze), SilverTable(spark, silver)
    )
    merged_df.groupBy("action").count().show()


def restate(
    spark: SparkSession, bronze: str, silver: str, first_day: date, last_day: date
) -> None:
    """Restate a date range in Silver from Bronze."""
    bronze_df = _read_bronze(spark, bronze)
    silver_jobs.restate_days(bronze_df, SilverTable(spark, silver), first_day, last_day)


def backfill(spark: SparkSession, responses: str, silver: str) -> None:
    """Backfill Silver directly from archived responses, preserving more recently fetched rows."""
    silver_jobs.backfill(
        read_response_table(spark, responses), SilverTable(spark, silver)
    )


def rekey(spark: SparkSession, feeds: str, silver: str) -> None:
    """Merge Silver rows for the same interval whose keys differ because of formatting."""
    table = SilverTable(spark, silver)
    silver_jobs.rekey(table.read(), read_parquet(spark, FEED_SCHEMA, feeds), table)


def migrate(
    spark: SparkSession,
    bronze: str,
    silver: str,
    new_bronze: str,
    new_silver: str,
    new_format: str = "orc",
    old_format: str | None = None,
) -> None:
    """Copy Bronze and Silver to another format, verify and merge the copies, and print a manifest."""
    manifest_df = migration.migrate(
        spark, bronze, silver, new_bronze, new_silver, new_format, old_format
    )
    print(*manifest_df.columns, sep="\t")
    for row in manifest_df.orderBy("day_label", "stage").toLocalIterator():
        print(*row, sep="\t")


def list_current(spark: SparkSession, table: str) -> None:
    """Print the directories in the current version of Silver or another maintained table."""
    for folder in current_folders(spark, table):
        print(folder)


def list_unused(spark: SparkSession, table: str) -> None:
    """Print the files and directories not referenced by a maintained table's current version."""
    for path in (
        *unused_paths(spark, table),
        *unused_paths(spark, key_index_path(table)),
    ):
        print(path)


def compact(spark: SparkSession, bronze: str, output: str) -> None:
    """Write a compacted copy of Bronze, partitioned by interval day, and print the manifest."""
    bronze_jobs.compact(_read_bronze(spark, bronze), output)
    bronze_jobs.build_compaction_manifest(spark, output).orderBy("day_label").show(
        truncate=False
    )


def prune(spark: SparkSession, bronze: str, output: str, keep_from: datetime) -> None:
    """Copy Bronze, dropping repeated observations ingested before a cutoff time."""
    bronze_jobs.prune(_read_bronze(spark, bronze), keep_from, output)


def validate(spark: SparkSession, bronze: str, output: str) -> None:
    """Split Bronze into clean and quarantine tables and print failure counts per rule."""
    validation.split_bronze(_read_bronze(spark, bronze), output)
    report_df = validation.build_failure_report(
        validation.read_validated(spark, output)
    )
    report_df.groupBy("rule").sum("row_count", "failed_rows").show()


def build_gold(spark: SparkSession, silver: str, output: str) -> None:
    """Write a new Gold table with one summary per feed and day."""
    summaries.write_gold(read_silver(spark, silver), output)


def build_history(spark: SparkSession, bronze: str, output: str) -> None:
    """Write a new history table with every version of every interval."""
    revisions.write_revision_history(_read_bronze(spark, bronze), output)


def build_emissions(spark: SparkSession, loads: str, silver: str, output: str) -> None:
    """Write a new table with each consumer's energy and emissions per day."""
    emissions_df = emissions.daily_emissions(
        read_parquet(spark, LOAD_SCHEMA, loads), read_silver(spark, silver)
    )
    write_partitioned(emissions_df, output, "utc_day", sort_by=["user_id"])


def watch_windows(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    slide: timedelta = 10 * MINUTE,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Aggregate each feed's observations over 30-minute sliding windows."""
    bronze_df = _stream_bronze(spark, bronze, max_batch_bytes)
    table = monitors.window_table(spark, output)
    finish(monitors.start_rolling_windows(bronze_df, table, checkpoint, slide, every))


def watch_current(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Track each feed's current reading and freshness."""
    bronze_df = _stream_bronze(spark, bronze, max_batch_bytes)
    table = monitors.current_reading_table(spark, output)
    finish(monitors.start_current_readings(bronze_df, table, checkpoint, every))


def watch_gold(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Maintain daily aggregates per feed, updating them as revisions arrive."""
    bronze_df = _stream_bronze(spark, bronze, max_batch_bytes)
    finish(
        start_live_gold(bronze_df, live_gold_table(spark, output), checkpoint, every)
    )


def watch_redeliveries(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Maintain a copy of Bronze with redelivered events deduplicated."""
    bronze_df = _stream_bronze(spark, bronze, max_batch_bytes)
    table = deliveries.deduplicated_event_table(spark, output)
    finish(deliveries.start_deduplication(bronze_df, table, checkpoint, every))


def watch_late_rows(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    max_lateness: timedelta = HOUR,
    every: timedelta | None = None,
) -> None:
    """Log late-arriving rows that exceed the allowed lateness."""
    bronze_df = _stream_bronze(spark, bronze)
    table = deliveries.late_row_table(spark, output)
    finish(
        deliveries.start_late_row_reporting(
            bronze_df, table, checkpoint, max_lateness, every
        )
    )


def watch_outcomes(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    horizon: timedelta = DAY,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Join advance forecasts to the actuals that arrive later."""
    bronze_df = _stream_bronze(spark, bronze, max_batch_bytes)
    table = outcomes.outcome_table(spark, output)
    finish(outcomes.start_outcome_join(bronze_df, table, checkpoint, horizon, every))


def watch_sessions(
    spark: SparkSession,
    responses: str,
    output: str,
    checkpoint: str,
    max_pause: timedelta = 20 * MINUTE,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Group each feed's answered polls into session windows."""
    responses_df = stream_parquet(spark, RESPONSE_SCHEMA, responses, max_batch_bytes)
    table = uptime.poll_session_table(spark, output)
    finish(
        uptime.start_poll_sessions(responses_df, table, checkpoint, max_pause, every)
    )


def watch_silences(
    spark: SparkSession,
    bronze: str,
    feeds: str,
    output: str,
    checkpoint: str,
    watch_from: datetime,
    watch_until: datetime,
    missed_polls: int = 5,
    close: bool = False,
    max_batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Alert on inactive feeds; closing the monitor extends alerts to the end of the monitoring period."""
    feeds_df = read_parquet(spark, FEED_SCHEMA, feeds)
    monitor = uptime.FeedInactivityMonitor(
        feeds_df, output, checkpoint, watch_from, watch_until, missed_polls
    )
    finish(monitor.start(_stream_bronze(spark, bronze, max_batch_bytes), every))
    if close:
        monitor.close()


def _read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return BronzeTable.at(spark, path).read(spark).select(*BRONZE_SCHEMA.names)


def _stream_bronze(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    return BronzeTable.at(spark, path).read_stream(spark, max_batch_bytes)


def _print_panels(dashboard: Dashboard) -> None:
    for name, panel_df in dashboard.read().items():
        print(name)
        panel_df.show(truncate=60, vertical=name in ("summary", "status"))
