"""Jobs that fit and apply a model in a single run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatt.models import (
    calibration,
    cycle,
    day_ahead,
    labels,
    nowcast,
    risk,
    shapes,
    shifts,
)
from tidewatt.plans.defaults import (
    BRONZE_TRAINED_BEFORE,
    FORECAST_DAY,
    SILVER_TRAINED_BEFORE,
)
from tidewatt.sources.dataset import BRONZE_EVENTS, SILVER_INTERVALS


def robust_forecast_calibration(
    spark: SparkSession, data_dir: str, threshold: float = 10.0
) -> DataFrame:
    """Fit an outlier-robust Huber regression of actual on forecast for each feed.

    Applying it to new forecasts removes a feed's systematic error.
    """
    return calibration.fit_huber_calibration(
        SILVER_INTERVALS.read(spark, data_dir), threshold
    )


def level_and_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each feed's actuals into a level per day and a daily cycle.

    Unlike a simple daily mean, the level stays comparable when part of a day is missing.
    """
    return cycle.fit_level_and_cycle(SILVER_INTERVALS.read(spark, data_dir))


def day_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster the feeds' daily intensity profiles by shape.

    Profiles are divided by their mean, so low- and high-carbon zones with the same pattern cluster together.
    """
    return shapes.cluster_day_shapes(SILVER_INTERVALS.read(spark, data_dir), clusters)


def level_shifts(
    spark: SparkSession, data_dir: str, min_change: float = 0.15
) -> DataFrame:
    """Detect change points where a feed has a sustained level shift.

    These usually mark a change of plant or methodology, so earlier data should be excluded from training.
    """
    return shifts.detect_level_shifts(
        SILVER_INTERVALS.read(spark, data_dir), min_change
    )


def nowcast_actuals(
    spark: SparkSession, data_dir: str, train_before: datetime = SILVER_TRAINED_BEFORE
) -> DataFrame:
    """Predict each interval's actual from its forecast and the feed's recent errors.

    The measurement only arrives after the interval ends, which is too late to act on.
    """
    return nowcast.nowcast(SILVER_INTERVALS.read(spark, data_dir), train_before)


def forecast_bands(
    spark: SparkSession, data_dir: str, train_before: datetime = SILVER_TRAINED_BEFORE
) -> DataFrame:
    """Compute an 80% prediction interval for each published forecast.

    Its width depends on the feed's recent errors, so it reflects the forecast's uncertainty.
    """
    return nowcast.forecast_bands(SILVER_INTERVALS.read(spark, data_dir), train_before)


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, day_start: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast each feed's next 48 half hours using only its history.

    This is a fallback for when a feed stops publishing its own forecasts.
    """
    return day_ahead.day_ahead_forecast(
        SILVER_INTERVALS.read(spark, data_dir), day_start
    )


def infer_index_labels(
    spark: SparkSession, data_dir: str, train_before: datetime = SILVER_TRAINED_BEFORE
) -> DataFrame:
    """Infer index labels for recent rows whose label is missing or invalid.

    Feeds do not publish their thresholds, so these are learned from older rows.
    """
    return labels.infer_labels(SILVER_INTERVALS.read(spark, data_dir), train_before)


def revision_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = BRONZE_TRAINED_BEFORE
) -> DataFrame:
    """Predict the probability that each newly fetched actual will be revised.

    A dashboard can mark high-risk values as provisional.
    """
    return risk.revision_risk(BRONZE_EVENTS.read(spark, data_dir), train_before)
