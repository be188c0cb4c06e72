"""Reports on revisions, forecast accuracy and the intensity time series."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatt.analytics import (
    accuracy,
    comparisons,
    episodes,
    labels,
    load_shifting,
    revisions,
    series,
    summaries,
)
from tidewatt.functions.times import HOUR
from tidewatt.plans.defaults import KNOWN_AT
from tidewatt.sources.dataset import BRONZE_EVENTS, FEEDS, SILVER_INTERVALS
from tidewatt.workspace import new_run_path


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each interval with its validity period (SCD Type 2).

    Silver keeps only the latest version, and Bronze mixes changes with repeated observations.
    """
    return revisions.write_revision_history(
        BRONZE_EVENTS.read(spark, data_dir), new_run_path(spark, "history")
    )


def silver_as_known_at(
    spark: SparkSession, data_dir: str, moment: datetime = KNOWN_AT
) -> DataFrame:
    """Return a point-in-time snapshot of the readings, flagging those revised later.

    Backtests must exclude later corrections to avoid look-ahead bias.
    """
    return revisions.as_known_at(BRONZE_EVENTS.read(spark, data_dir), moment)


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much each interval's actual was revised and how long it took to stabilize.

    This tells consumers how long to wait before relying on a value.
    """
    return revisions.revision_summary(BRONZE_EVENTS.read(spark, data_dir))


def withdrawn_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals whose actual was set to null by a revision, with their last non-null value.

    These otherwise look like intervals that were never measured.
    """
    return revisions.withdrawn_actuals(BRONZE_EVENTS.read(spark, data_dir))


def carried_over_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals whose first actual repeats the previous half hour's value.

    Feeds publish this placeholder until the measurement is ready, and it looks like a real value.
    """
    return revisions.carried_over_actuals(BRONZE_EVENTS.read(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by lead time.

    This shows how far ahead load can usefully be planned.
    """
    return accuracy.error_by_lead(BRONZE_EVENTS.read(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly forecast error metrics for each feed.

    A constant bias can be corrected, but increasing variance cannot.
    """
    return accuracy.weekly_accuracy(SILVER_INTERVALS.read(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's forecast with previous-interval and previous-day persistence baselines.

    A small error means little on a stable grid. A positive skill score beats the previous-day baseline.
    """
    return accuracy.forecast_skill(SILVER_INTERVALS.read(spark, data_dir))


def largest_forecast_misses(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """Return each day's largest forecast errors across all feeds.

    This is a shortlist to review manually for outages and bad data.
    """
    return accuracy.largest_misses(SILVER_INTERVALS.read(spark, data_dir), per_day)


def error_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Find readings whose forecast error is an outlier for their feed.

    The expected range is based on medians, so the outliers themselves cannot widen it.
    """
    return accuracy.error_outliers(SILVER_INTERVALS.read(spark, data_dir), threshold)


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold table with one summary row per feed and day.

    Each row aggregates up to 48 Silver rows, which is enough detail for most reports.
    """
    return summaries.write_gold(
        SILVER_INTERVALS.read(spark, data_dir), new_run_path(spark, "gold")
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intensity by area and day, with subtotals and a grand total.

    Each level is computed from the individual data points, so a sparse feed has less weight than a
    complete one.
    """
    return summaries.area_rollup(*_read_silver_and_feeds(spark, data_dir))


def local_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per feed and local day, accounting for DST transitions.

    A local day can have 46 or 50 half hours, so the expected count is not always 48.
    """
    return summaries.local_day_completeness(*_read_silver_and_feeds(spark, data_dir))


def half_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's intensity profile by half hour of the day.

    The percentiles show which hours are consistently low-carbon and which are only low on average.
    """
    return summaries.half_hour_profile(SILVER_INTERVALS.read(spark, data_dir))


def trend_downsample(
    spark: SparkSession, data_dir: str, bucket: timedelta = 6 * HOUR
) -> DataFrame:
    """Downsample each feed's history for long-range charts.

    This preserves the peaks, which matter in these charts and would be flattened by averaging.
    """
    return series.downsample(SILVER_INTERVALS.read(spark, data_dir), bucket)


def rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour statistics for every half-hour interval.

    A full-day window removes daily seasonality and leaves the trend.
    """
    return series.rolling_24h_stats(SILVER_INTERVALS.read(spark, data_dir))


def gap_filled_series(
    spark: SparkSession, data_dir: str, max_span: timedelta = 3 * HOUR
) -> DataFrame:
    """Build a gap-filled half-hourly series per feed, with the origin of each value.

    Emissions accounting needs a value for every half hour, and needs to know which are estimates.
    """
    return series.fill_gaps(SILVER_INTERVALS.read(spark, data_dir), max_span)


def cleanest_window(spark: SparkSession, data_dir: str, points: int = 4) -> DataFrame:
    """Find the window with the lowest forecast intensity per feed and day, for load shifting.

    The actual intensity is included so that the selected window can be evaluated.
    """
    return load_shifting.lowest_intensity_window(
        SILVER_INTERVALS.read(spark, data_dir), points
    )


def load_shift_savings(
    spark: SparkSession, data_dir: str, points: int = 4
) -> DataFrame:
    """Compare each feed's savings from shifting load to the lowest-forecast window with the optimum.

    The difference is the potential gain from a better forecast.
    """
    return load_shifting.savings(SILVER_INTERVALS.read(spark, data_dir), points)


def smoothed_intensity(
    spark: SparkSession, data_dir: str, half_life: timedelta = 3 * HOUR
) -> DataFrame:
    """Apply time-based exponential smoothing to each feed's actuals.

    Unlike a row-based moving average, this gives little weight to values from before a long gap.
    """
    return series.smooth(SILVER_INTERVALS.read(spark, data_dir), half_life)


def high_intensity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a feed was labelled high or very high.

    Their duration shows how long flexible load must be deferred.
    """
    return episodes.high_intensity_episodes(SILVER_INTERVALS.read(spark, data_dir))


def index_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize index label transitions between consecutive half hours.

    The shares are transition probabilities for the next half hour's label.
    """
    return labels.index_transitions(SILVER_INTERVALS.read(spark, data_dir))


def feed_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone with the national series, per day.

    This shows where the national figure misstates local emissions.
    """
    return comparisons.compare_to_national(*_read_silver_and_feeds(spark, data_dir))


def area_feed_correlation(
    spark: SparkSession, data_dir: str, min_points: int = 48
) -> DataFrame:
    """Compute correlations between feeds in the same area to find fallbacks for a failed feed.

    A good fallback has both a high correlation and a small difference in values.
    """
    return comparisons.area_correlation(
        *_read_silver_and_feeds(spark, data_dir), min_points
    )


def _read_silver_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SILVER_INTERVALS.read(spark, data_dir), FEEDS.read(spark, data_dir)
