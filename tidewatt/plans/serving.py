"""Dashboard jobs: full refreshes, per-feed panels, and individual panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.functions.times import DAY, pushdown_filter_since
from tidewatt.operators.latest import get_latest_revisions_where
from tidewatt.operators.merge import MergePolicy
from tidewatt.plans.defaults import (
    BRONZE_END,
    FIRST_TICK,
    RESPONSES_AS_OF,
    SILVER_AS_OF,
    TOPIC_END,
)
from tidewatt.plans.tables import read_landed_responses, open_input_topic
from tidewatt.schemas import DELTA, MEASURES
from tidewatt.serving import history, panels, views
from tidewatt.serving.dashboard import Dashboard
from tidewatt.sources.dataset import BRONZE_EVENTS, FEEDS, SILVER_INTERVALS
from tidewatt.streaming.lakehouse import Lakehouse
from tidewatt.workspace import new_run_path


def responses_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = RESPONSES_AS_OF
) -> DataFrame:
    """Stream API responses through the topic, Bronze and Silver, and return the last day's readings.

    All stages run as they do in a deployment, with a separate checkpoint for each stream.
    """
    root = new_run_path(spark, "lakehouse")
    lakehouse = Lakehouse(spark, root, policy=MergePolicy.NEWEST_ROW, trust_keys=True)
    lakehouse.publish(read_landed_responses(spark, data_dir, streaming=True))
    lakehouse.catch_up()
    recent_df = views.trailing_range(lakehouse.silver.read_since(as_of - DAY), as_of)
    return recent_df.select(
        "event_id",
        "source",
        "start_ts",
        "end_ts",
        *MEASURES,
        DELTA,
        "index",
        "fetch_ts"
    )


def live_serving(
    spark: SparkSession, data_dir: str, as_of: datetime = TOPIC_END
) -> DataFrame:
    """Run ingestion, upserts and refreshes concurrently on a copy of Silver until caught up.

    Returns the summary of the last refresh and the ``silver_version`` that it was computed from.
    """
    lakehouse = Lakehouse(
        spark, new_run_path(spark, "lakehouse"), open_input_topic(data_dir)
    )
    lakehouse.silver.overwrite(SILVER_INTERVALS.read(spark, data_dir))
    lakehouse.serve(as_of, until_caught_up=True)
    version = F.lit(lakehouse.dashboard.provenance()["silver_version"]).cast("bigint")
    return lakehouse.dashboard.summary().withColumn("silver_version", version)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Write one dashboard snapshot, including both charts, and return its summary row.

    All panels use the same input rows and ``as_of`` time, so KPIs and charts are consistent.
    """
    dashboard = Dashboard(spark, new_run_path(spark, "dashboard"))
    dashboard.show(SILVER_INTERVALS.read(spark, data_dir), as_of)
    return dashboard.summary()


def recent_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = BRONZE_END
) -> DataFrame:
    """Return the latest Bronze revision of each half-hour interval in the last 24 hours.

    This reads Bronze directly, which is useful when Silver is lagging or may be incorrect.
    """
    bronze = BRONZE_EVENTS.read(spark, data_dir)
    recent_df = views.trailing_range(
        get_latest_revisions_where(
            bronze, pushdown_filter_since("from_ts", as_of - DAY)
        ),
        as_of,
    )
    return recent_df.select("event_id", "source", "start_ts", *MEASURES, DELTA, "index")


def dashboard_history(
    spark: SparkSession,
    data_dir: str,
    first_tick: datetime = FIRST_TICK,
    last_tick: datetime = BRONZE_END,
) -> DataFrame:
    """Return hourly point-in-time snapshots of the reading displayed for each feed.

    Decisions based on a live value must be evaluated against that value, not a later revision.
    """
    return history.dashboard_history(
        BRONZE_EVENTS.read(spark, data_dir), first_tick, last_tick
    )


def serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver with typed columns and chronological row numbers.

    A front end can paginate by row number without parsing timestamps.
    """
    return views.build_serving_table(SILVER_INTERVALS.read(spark, data_dir))


def trend_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Return each feed's trend series for the last 24 hours.

    A feed needs at least two points to be plotted. Gaps are not filled.
    """
    return panels.trend_by_feed(trailing_range(spark, data_dir, as_of))


def index_distribution_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Count intervals per index label over the last 24 hours, ranked by descending count.

    Labels are not normalized, so a malformed label appears as a separate bar.
    """
    return panels.ranked_index_distribution(trailing_range(spark, data_dir, as_of))


def latest_kpis_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest KPIs for each feed.

    All four KPIs come from the same reading, so a missing actual is never forward-filled.
    """
    return panels.latest_kpis_by_feed(_load_readings(spark, data_dir))


def status_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status line for each registered feed.

    Feeds that have never delivered data are included, since they need investigation.
    """
    return panels.status_captions(
        _load_readings(spark, data_dir), FEEDS.read(spark, data_dir)
    )


def feed_readiness(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Report data availability, chart readiness and freshness for each feed.

    Unregistered sources that have delivered data are included.
    """
    return panels.feed_readiness(
        _load_readings(spark, data_dir), FEEDS.read(spark, data_dir), as_of
    )


def parse_interval_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver with its three timestamp string columns parsed."""
    return views.parse_interval_times(SILVER_INTERVALS.read(spark, data_dir))


def forecast_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast delta (actual minus forecast) for each interval."""
    return _load_readings(spark, data_dir).select("event_id", *MEASURES, DELTA)


def trailing_range(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Return readings from the last 24 hours, plus any future intervals."""
    return views.trailing_range(SILVER_INTERVALS.read(spark, data_dir), as_of)


def sort_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in chronological order."""
    return views.sort_by_interval(_load_readings(spark, data_dir))


def trend_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Return the trend series across all feeds."""
    return panels.trend_series(trailing_range(spark, data_dir, as_of))


def index_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Return the index label distribution across all feeds."""
    return panels.index_distribution(trailing_range(spark, data_dir, as_of))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest interval start and latest interval end in Silver."""
    return panels.coverage(_load_readings(spark, data_dir))


def latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch timestamp in Silver."""
    return panels.latest_fetch(_load_readings(spark, data_dir))


def readiness(
    spark: SparkSession, data_dir: str, as_of: datetime = SILVER_AS_OF
) -> DataFrame:
    """Report whether Silver has enough rows for each panel."""
    return panels.readiness(_load_readings(spark, data_dir), as_of)


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading with the latest start time."""
    return panels.latest_reading(_load_readings(spark, data_dir))


def latest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source tag of the reading with the latest start time."""
    return panels.latest_source(_load_readings(spark, data_dir))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest KPIs across all feeds."""
    return panels.latest_kpis(_load_readings(spark, data_dir))


def format_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval's forecast delta formatted for its KPI tile."""
    return views.add_delta_text(_load_readings(spark, data_dir)).select(
        "event_id", "delta_text"
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status line across all feeds."""
    return panels.status_summary(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.parse_readings(SILVER_INTERVALS.read(spark, data_dir))
