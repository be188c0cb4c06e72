"""Correct published forecasts using each feed's recent errors, and estimate prediction intervals.

Forecast errors are autocorrelated over hours, so one linear model shared by all feeds predicts the next
error from recent ones. Each prediction uses only its own forecast and points that start earlier.
"""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidewatt.analytics.points import ceil_to_slot, half_hour_points, slot_start
from tidewatt.functions.measures import magnitude_bin
from tidewatt.functions.times import SLOTS_PER_DAY
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.sequences import apply_bounded_window, range_totals
from tidewatt.schemas import ACTUAL, FORECAST, MEASURES
from tidewatt.workspace import materialize

# Lookback window sizes in slots, longest first. Each feature is the feed's mean error over one window.
_LOOKBACKS = (2 * SLOTS_PER_DAY, 8, 4, 2, 1)
_FEATURES = [f"error_{slots}" for slots in _LOOKBACKS]

# Errors above this multiple of the 95th percentile are outliers and do not predict the next error.
_SPIKE_FACTOR = 4

# Weight, in points, of the prior that shrinks a feed's mean absolute residual towards the global median.
_PRIOR_POINTS = 6


def nowcast(silver: DataFrame, train_before: datetime) -> DataFrame:
    """Return ``predicted_actual`` for each point with a forecast starting at or after ``train_before``."""
    points = _with_predictions(silver, train_before)
    return points.filter(~F.col("training")).select(
        "source", slot_start(), *MEASURES, "predicted_actual"
    )


def forecast_bands(
    silver: DataFrame, train_before: datetime, coverage: float = 0.8
) -> DataFrame:
    """Return a prediction interval around each nowcast with nominal coverage probability ``coverage``.

    The width scales with the feed's recent residuals and is calibrated to ``coverage`` on the training set.
    """
    residual = F.col(ACTUAL) - F.col("predicted_actual")
    points = _with_predictions(silver, train_before).withColumn(
        "ordinary_miss", F.when(F.isnotnull("error"), F.abs(residual))
    )
    (prior_spread,) = _estimate_quantiles(
        points.filter("training"), F.col("ordinary_miss"), [0.5]
    )

    def with_spread(series: DataFrame, window: WindowSpec) -> DataFrame:
        total, count = range_totals("ordinary_miss", -_LOOKBACKS[0], -1, window)
        return series.withColumn(
            "spread", (total + prior_spread * _PRIOR_POINTS) / (count + _PRIOR_POINTS)
        )

    points = materialize(
        apply_bounded_window(points, with_spread, before=_LOOKBACKS[0])
    )
    tail = (1 - coverage) / 2
    low, high = _estimate_quantiles(
        points.filter("training"), F.try_divide(residual, "spread"), [tail, 1 - tail]
    )
    return points.filter(~F.col("training")).select(
        "source",
        slot_start(),
        *MEASURES,
        (F.col("predicted_actual") + low * F.col("spread")).alias("band_low"),
        (F.col("predicted_actual") + high * F.col("spread")).alias("band_high"),
    )


def _with_predictions(silver: DataFrame, train_before: datetime) -> DataFrame:
    """Return points with a forecast, adding ``training``, ``error`` (null for outliers) and the prediction."""
    points = materialize(
        require_non_null(half_hour_points(silver, *MEASURES), FORECAST).withColumn(
            "training", F.col("slot") < ceil_to_slot(train_before)
        )
    )
    error = F.col(ACTUAL) - F.col(FORECAST)
    (p95_error,) = _estimate_quantiles(points.filter("training"), F.abs(error), [0.95])
    points = points.withColumn(
        "error", F.when(F.abs(error) <= _SPIKE_FACTOR * p95_error, error)
    )

    features_df = materialize(
        apply_bounded_window(points, _with_features, before=_LOOKBACKS[0])
    )
    weights = _fit_least_squares(
        require_non_null(features_df.filter("training"), "error"), _FEATURES, "error"
    )
    correction = sum(weight * F.col(name) for name, weight in zip(_FEATURES, weights))
    return features_df.select(
        *points.columns, (F.col(FORECAST) + correction).alias("predicted_actual")
    )


def _with_features(series: DataFrame, window: WindowSpec) -> DataFrame:
    """Add rolling mean errors. Empty windows fall back to the next longer one, or to zero for a new feed."""
    means = {
        name: F.try_divide(*range_totals("error", -slots, -1, window))
        for name, slots in zip(_FEATURES, _LOOKBACKS)
    }
    imputed = {
        name: F.coalesce(*_FEATURES[i::-1], F.lit(0.0))
        for i, name in enumerate(_FEATURES)
    }
    return series.withColumns(means).withColumns(imputed)


def _estimate_quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float]
) -> list[float]:
    """Estimate quantiles from a bounded-size histogram. Unlike a sketch, this is independent of row order."""
    histogram = sorted(
        df.filter(F.abs(value) < float("inf"))
        .groupBy(magnitude_bin(value))
        .agg(F.count("*"), F.max(value))
        .collect()
    )
    if not histogram:
        return [0.0] * len(probabilities)
    _, counts, values = zip(*histogram)
    bin_indices = np.searchsorted(
        np.cumsum(counts), np.multiply(probabilities, sum(counts))
    )
    return [values[index] for index in bin_indices]


def _fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> list[float]:
    """Solve the normal equations for the weights. Features with no signal or no rows get zero weight."""
    products = [
        f"coalesce(sum({a} * {b}), 0D)" for a in features for b in (*features, target)
    ]
    sums = np.nan_to_num(
        np.reshape(df.selectExpr(*products).first(), (len(features), -1))
    )
    weights = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0]
    # Round to six decimals to remove floating-point noise from summation order, so reruns agree.
    return np.nan_to_num(weights).round(6).tolist()
