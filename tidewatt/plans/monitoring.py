"""Streaming monitoring jobs that each process all available input and then stop."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatt.functions.times import DAY, HOUR, MINUTE
from tidewatt.plans.defaults import BRONZE_END, BRONZE_START
from tidewatt.sources.dataset import API_RESPONSES, BRONZE_EVENTS, FEEDS
from tidewatt.streaming import deliveries, gold, monitors, outcomes, uptime
from tidewatt.streaming.runner import finish
from tidewatt.workspace import new_run_path


def stream_rolling_windows(
    spark: SparkSession, data_dir: str, slide: timedelta = 10 * MINUTE
) -> DataFrame:
    """Aggregate each feed's observations and actuals over sliding half-hour windows.

    The windows overlap, so a spike or drop in polling is visible within one slide interval.
    """
    output, checkpoint = _output_paths(spark, "windows")
    table = monitors.window_table(spark, output)
    bronze = BRONZE_EVENTS.stream(spark, data_dir)
    finish(monitors.start_rolling_windows(bronze, table, checkpoint, slide))
    return table.read()


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's current reading and freshness.

    Dashboard tiles can query this small table instead of Silver.
    """
    output, checkpoint = _output_paths(spark, "current")
    table = monitors.current_reading_table(spark, output)
    finish(
        monitors.start_current_readings(
            BRONZE_EVENTS.stream(spark, data_dir), table, checkpoint
        )
    )
    return table.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate keyed events to remove redeliveries.

    Duplicates must match on all eight fields. Deduplicating by key alone would drop revisions.
    """
    output, checkpoint = _output_paths(spark, "first-copies")
    table = deliveries.deduplicated_event_table(spark, output)
    bronze = BRONZE_EVENTS.stream(spark, data_dir)
    finish(deliveries.start_deduplication(bronze, table, checkpoint))
    return table.read()


def stream_late_rows(
    spark: SparkSession, data_dir: str, max_lateness: timedelta = HOUR
) -> DataFrame:
    """Report the late rows that a watermark would drop if Bronze arrived in daily batches.

    Run this before adding a watermark to any stream.
    """
    output, checkpoint = _output_paths(spark, "late-rows")
    table = deliveries.late_row_table(spark, output)
    bronze = BRONZE_EVENTS.stream(spark, data_dir)
    finish(deliveries.start_late_row_reporting(bronze, table, checkpoint, max_lateness))
    return table.read()


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily aggregates in which a revision replaces its interval's previous value.

    A naive streaming sum would count an interval once per fetch.
    """
    output, checkpoint = _output_paths(spark, "gold")
    table = gold.live_gold_table(spark, output)
    finish(
        gold.start_live_gold(BRONZE_EVENTS.stream(spark, data_dir), table, checkpoint)
    )
    return table.read()


def stream_forecast_outcomes(
    spark: SparkSession, data_dir: str, horizon: timedelta = DAY
) -> DataFrame:
    """Join advance forecasts to their subsequent actuals, if any.

    Forecasts can be scored as actuals arrive, and unmatched forecasts stay in the output.
    """
    output, checkpoint = _output_paths(spark, "outcomes")
    table = outcomes.outcome_table(spark, output)
    bronze = BRONZE_EVENTS.stream(spark, data_dir)
    finish(outcomes.start_outcome_join(bronze, table, checkpoint, horizon))
    return table.read()


def stream_poll_sessions(
    spark: SparkSession, data_dir: str, max_pause: timedelta = 20 * MINUTE
) -> DataFrame:
    """Group each feed's successful polls into session windows.

    A gap between two sessions indicates an outage of the feed or its poller.
    """
    output, checkpoint = _output_paths(spark, "sessions")
    table = uptime.poll_session_table(spark, output)
    responses = API_RESPONSES.stream(spark, data_dir)
    finish(uptime.start_poll_sessions(responses, table, checkpoint, max_pause))
    return table.read()


def stream_silent_feeds(
    spark: SparkSession,
    data_dir: str,
    watch_from: datetime = BRONZE_START,
    watch_until: datetime = BRONZE_END,
    missed_polls: int = 5,
) -> DataFrame:
    """Emit an alert for each period in which a registered feed delivered no data.

    An inactive feed produces no rows, so detection must start from the feed registry.
    """
    output, checkpoint = _output_paths(spark, "silences")
    feeds_df = FEEDS.read(spark, data_dir)
    monitor = uptime.FeedInactivityMonitor(
        feeds_df, output, checkpoint, watch_from, watch_until, missed_polls
    )
    finish(monitor.start(BRONZE_EVENTS.stream(spark, data_dir)))
    monitor.close()
    return monitor.alerts.read()


def _output_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    run_dir = new_run_path(spark, job)
    return f"{run_dir}/table", f"{run_dir}/checkpoint"
