"""Dashboard KPI tiles, captions and chart data, overall or per feed.

``readings_df`` is always the output of ``views.parse_readings``, and ``recent_df`` is the output of
``views.trailing_range``. All tiles and captions derive from a single aggregation, ``overview``.
Column pruning means Spark computes only the aggregates that a panel selects.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.measures import delta_text, truncate_to_long
from tidewatt.functions.times import day_label, format_instant, seconds_between
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.positions import with_position
from tidewatt.operators.skew import salted_join
from tidewatt.schemas import ACTUAL, DELTA, FORECAST, MEASURES, READING_FIELDS
from tidewatt.serving.views import is_recent, sort_by_interval

WARM_UP_ROWS = 10
MIN_TREND_POINTS = 2

# Placeholders that the dashboard displays for missing values.
NOT_AVAILABLE = "N/A"
NO_DATA = "No data yet."
NO_TIME = "NaT"

_TREND_COLUMNS = ("event_id", "source", "start_ts", *MEASURES)


def overview(
    readings_df: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the row count, coverage, latest fetch time and ``latest`` reading.

    Without ``by``, the result always has one row. The latest reading is the one with the latest start
    time. Its nulls are not filled from older readings.
    """
    return readings_df.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        F.min("start_ts").alias("coverage_start"),
        F.max("end_ts").alias("coverage_end"),
        F.max("fetch_ts").alias("latest_fetch"),
        F.max(F.struct("start_ts", "event_id", *READING_FIELDS, DELTA, "source")).alias(
            "latest"
        ),
        *extra_aggs,
    )


def daily_overviews(readings_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one ``overview`` per UTC start ``day``, including ``rows_24h``."""
    return overview(
        readings_df.withColumn("day", day_label("start_ts")),
        _rows_24h(as_of),
        by=["day"],
    )


def combine_overviews(daily_df: DataFrame) -> DataFrame:
    """Roll up the output of ``daily_overviews`` into a single row."""
    return daily_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("total_rows", "rows_24h")),
        F.min("coverage_start").alias("coverage_start"),
        *(
            F.max(name).alias(name)
            for name in ("coverage_end", "latest_fetch", "latest")
        ),
    )


def coverage(readings_df: DataFrame) -> DataFrame:
    """Return the earliest start time and the latest end time, ignoring gaps."""
    return overview(readings_df).select("coverage_start", "coverage_end")


def latest_fetch(readings_df: DataFrame) -> DataFrame:
    """Return the latest fetch time across all intervals."""
    return overview(readings_df).select("latest_fetch")


def readiness(readings_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return total and 24-hour row counts, with flags for the panels that have enough data."""
    overview_df = overview(readings_df, _rows_24h(as_of))
    return overview_df.select(
        "total_rows", "rows_24h", _has_data(), *_readiness_flags()
    )


def latest_reading(readings_df: DataFrame) -> DataFrame:
    """Return the reading with the latest start time, or no rows for empty input."""
    return readings_df.orderBy(F.desc_nulls_last("start_ts"), F.desc("event_id")).limit(
        1
    )


def latest_source(readings_df: DataFrame) -> DataFrame:
    """Return the source tag of the latest reading."""
    return overview(readings_df).select(
        _latest_source_or_default().alias("latest_source")
    )


def latest_kpis(readings_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the four KPI tiles for the latest reading, or no rows for empty input."""
    return (
        overview(readings_df, by=by)
        .filter(_has_data())
        .select(
            *by,
            "latest.event_id",
            "latest.start_ts",
            *_intensity_tiles(),
            _delta_tile(),
            _index_tile(),
        )
    )


def latest_kpis_by_feed(readings_df: DataFrame) -> DataFrame:
    """Return the KPI tiles for each non-null source."""
    return latest_kpis(require_non_null(readings_df, "source"), by=["source"])


def status_summary(readings_df: DataFrame) -> DataFrame:
    """Return the status line across all readings. See ``format_status_line``."""
    return format_status_line(overview(readings_df))


def format_status_line(overview_df: DataFrame) -> DataFrame:
    """Format an overview's coverage, latest fetch time and source tag as display text."""
    return overview_df.select(*_captions(_latest_source_or_default()))


def status_captions(readings_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return the status line for every registered feed, including feeds without data."""
    joined_df = feeds_df.join(overview(readings_df, by=["source"]), "source", "left")
    return joined_df.select("source", *_captions(F.col("source")))


def feed_readiness(
    readings_df: DataFrame, feeds_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return readiness and freshness for every source that is registered or has readings."""
    source_stats_df = overview(
        require_non_null(readings_df, "source"), _rows_24h(as_of), by=["source"]
    )
    return (
        feeds_df.select("source", F.lit(True).alias("registered"))
        .join(source_stats_df, "source", "full")
        .fillna({"registered": False, "total_rows": 0, "rows_24h": 0})
        .select(
            "source",
            "registered",
            "total_rows",
            "rows_24h",
            _has_data(),
            *_readiness_flags(),
            "latest_fetch",
            seconds_between("latest_fetch", F.lit(as_of)).alias("age_seconds"),
        )
    )


def summary(overview_df: DataFrame) -> DataFrame:
    """Select the counts, readiness flags and KPI tiles from the output of ``combine_overviews``."""
    return overview_df.select(
        "total_rows",
        "rows_24h",
        *_readiness_flags(),
        "coverage_start",
        "coverage_end",
        "latest_fetch",
        _latest_source_or_default().alias("latest_source"),
        _index_tile(),
        *_intensity_tiles(),
        _delta_tile(),
    )


def trend_points(recent_df: DataFrame) -> DataFrame:
    """Return recent forecasts and actuals, or no rows if there are too few to plot a line."""
    points_df = recent_df.select(*_TREND_COLUMNS)
    has_enough_points = len(points_df.head(MIN_TREND_POINTS)) == MIN_TREND_POINTS
    return points_df.filter(F.lit(has_enough_points))


def trend_series(recent_df: DataFrame) -> DataFrame:
    """Return ``trend_points`` in chronological order."""
    return sort_by_interval(trend_points(recent_df))


def trend_by_feed(recent_df: DataFrame) -> DataFrame:
    """Return one trend series per source (including null), with each row's ``position`` in its series.

    Rows are numbered with one distributed sort, since a window would send a skewed feed to a single task.
    """
    numbered_df = with_position(
        recent_df.select(*_TREND_COLUMNS), ["source", "start_ts", "event_id"]
    )
    series_stats_df = (
        numbered_df.groupBy("source")
        .agg(F.min("position").alias("first_position"), F.count("*").alias("points"))
        .filter(F.col("points") >= MIN_TREND_POINTS)
    )
    return salted_join(
        numbered_df, series_stats_df, ["source"], size="points", spread_by="position"
    ).select(
        *_TREND_COLUMNS,
        (F.col("position") - F.col("first_position") + 1).alias("position"),
    )


def count_by_index(recent_df: DataFrame) -> DataFrame:
    """Count recent rows per non-null ``index`` label."""
    return (
        require_non_null(recent_df, "index")
        .groupBy("index")
        .agg(F.count("*").alias("row_count"))
    )


def index_distribution(recent_df: DataFrame) -> DataFrame:
    """Return ``count_by_index`` sorted by descending row count."""
    return count_by_index(recent_df).orderBy(*index_distribution_order())


def ranked_index_distribution(recent_df: DataFrame) -> DataFrame:
    """Return ``index_distribution`` with each label's rank as ``position``."""
    return with_position(count_by_index(recent_df), index_distribution_order())


def index_distribution_order() -> list[Column]:
    """Return the sort order for the index distribution bar chart."""
    return [F.desc("row_count"), F.asc("index")]


def _rows_24h(as_of: datetime) -> Column:
    return F.count_if(is_recent(as_of)).alias("rows_24h")


def _has_data() -> Column:
    return (F.col("total_rows") > 0).alias("has_data")


def _readiness_flags() -> list[Column]:
    return [
        (F.col("total_rows") < WARM_UP_ROWS).alias("warming_up"),
        (F.col("rows_24h") >= MIN_TREND_POINTS).alias("trend_ready"),
        (F.col("rows_24h") > 0).alias("distribution_ready"),
    ]


def _latest_source_or_default() -> Column:
    return F.coalesce("latest.source", F.lit(NOT_AVAILABLE))


def _intensity_tiles() -> list[Column]:
    latest = F.col("latest")
    return [
        truncate_to_long(latest[FORECAST]).alias("latest_forecast"),
        truncate_to_long(latest[ACTUAL]).alias("latest_actual"),
    ]


def _delta_tile() -> Column:
    return delta_text(F.col("latest")[DELTA]).alias("delta_text")


def _index_tile() -> Column:
    return F.col("latest.index").alias("latest_index")


def _captions(source: Column) -> list[Column]:
    def format_timestamp(name: str) -> Column:
        return F.coalesce(format_instant(name, separator=" "), F.lit(NO_TIME))

    def build_caption(name: str, text: Column, placeholder: str) -> Column:
        return F.when(_has_data(), text).otherwise(placeholder).alias(name)

    coverage_text = F.concat(
        format_timestamp("coverage_start"),
        F.lit(" → "),
        format_timestamp("coverage_end"),
    )
    return [
        build_caption("coverage_text", coverage_text, NO_DATA),
        build_caption(
            "latest_fetch_text", format_timestamp("latest_fetch"), NOT_AVAILABLE
        ),
        build_caption("source_text", source, NOT_AVAILABLE),
    ]
