"""Tests for models fitted to feed history, using brute-force references and synthetic patterns."""

import math
import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from tests.building import (
    HALF_HOUR,
    event,
    make_dataframe,
    to_naive_datetime,
    make_event_series,
)
from tests.comparing import assert_same_rows, sql_to_pandas
from tidewatt.models import ConvergenceError, calibration
from tidewatt.models.calibration import fit_huber_calibration
from tidewatt.models.cycle import fit_level_and_cycle
from tidewatt.models.shapes import cluster_day_shapes
from tidewatt.models.shifts import detect_level_shifts
from tidewatt.plans import models
from tidewatt.schemas import SILVER_SCHEMA
from tidewatt.sources.dataset import SILVER_INTERVALS

MIDNIGHT = datetime(2025, 3, 1, tzinfo=UTC)
NAN = float("nan")


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 10, abs_residuals**2 / 2, 10 * (abs_residuals - 5)
    ).mean()


def min_huber_loss(forecasts: np.ndarray, actuals: np.ndarray) -> float:
    weights = np.ones(len(actuals))
    for _ in range(500):
        residuals = actuals - np.polyval(
            np.polyfit(forecasts, actuals, 1, w=np.sqrt(weights)), forecasts
        )
        weights = 10 / np.maximum(np.abs(residuals), 10)
    return huber_loss(residuals)


def assert_optimal_huber_fit(fit, forecasts: np.ndarray, actuals: np.ndarray) -> None:
    fit_loss = huber_loss(actuals - fit.intercept - fit.slope * forecasts)
    assert fit.points == len(actuals)
    assert fit.mean_loss == pytest.approx(fit_loss, abs=1e-9)
    assert fit_loss <= min_huber_loss(forecasts, actuals) * (1 + 1e-5) + 1e-7


def test_calibration_minimizes_huber_loss(spark, data_dir):
    fits = {
        fit.source: fit
        for fit in models.robust_forecast_calibration(spark, data_dir).collect()
    }
    points_pdf = sql_to_pandas(
        "SELECT * FROM $points WHERE delta IS NOT NULL", data_dir
    )
    feeds = {
        source: feed_pdf
        for source, feed_pdf in points_pdf.groupby("source")
        if len(feed_pdf) >= 48 and feed_pdf.forecast.nunique() > 1
    }
    assert feeds and fits.keys() == feeds.keys()
    for source, feed_pdf in feeds.items():
        assert_optimal_huber_fit(
            fits[source], feed_pdf.forecast.to_numpy(), feed_pdf.actual.to_numpy()
        )


def test_calibration_handles_outliers_and_degenerate_feeds(spark):
    rng = np.random.default_rng(3)
    forecasts = rng.integers(50, 300, 60).astype(float)
    feeds = {
        "exact": (forecasts, 7 + 1.5 * forecasts),
        "spiky": (forecasts, np.where(np.arange(60) % 10, 7 + 1.5 * forecasts, 1e6)),
        "mostly-outliers": (forecasts, rng.normal(0, 5_000, 60)),
        "far-forecast": (np.append(forecasts[1:], 1e7), forecasts),
        "too-short": (forecasts[:47], forecasts[:47]),
        "one-forecast": (np.full(60, 100.0), forecasts),
    }
    rows = [
        event(
            MIDNIGHT + slot * HALF_HOUR, source=source, forecast=forecast, actual=actual
        )
        for source, measures in feeds.items()
        for slot, (forecast, actual) in enumerate(zip(*measures))
    ]
    fits = {
        fit.source: fit
        for fit in fit_huber_calibration(
            make_dataframe(spark, SILVER_SCHEMA, rows)
        ).collect()
    }

    assert feeds.keys() - fits.keys() == {"too-short", "one-forecast"}
    assert fits["spiky"].slope == pytest.approx(1.5, abs=0.05)
    for source, fit in fits.items():
        assert_optimal_huber_fit(fit, *feeds[source])


def test_level_and_cycle_matches_least_squares_fit(spark, data_dir):
    result_pdf = models.level_and_cycle(spark, data_dir).toPandas()
    assert len(result_pdf) == len(
        sql_to_pandas("SELECT * FROM $points WHERE actual IS NOT NULL", data_dir)
    )
    assert np.allclose(result_pdf.fitted, result_pdf.day_level + result_pdf.daily_cycle)
    for _, feed_pdf in result_pdf.groupby("source"):
        day = feed_pdf.start_ts.dt.date
        half_hour = feed_pdf.start_ts.dt.time
        design = np.hstack([pd.get_dummies(day), pd.get_dummies(half_hour)]).astype(
            float
        )
        assert np.allclose(
            feed_pdf.fitted,
            design @ np.linalg.lstsq(design, feed_pdf.actual_gco2_kwh)[0],
            atol=1e-6,
        )
        assert feed_pdf.groupby(half_hour).daily_cycle.first().sum() == pytest.approx(
            0, abs=1e-6
        )
        assert feed_pdf.groupby(half_hour).daily_cycle.nunique().max() == 1
        assert feed_pdf.groupby(day).day_level.nunique().max() == 1


def test_day_level_is_unaffected_by_missing_peak_readings(spark):
    night, peak = [80.0] * 24, [120.0] * 24
    silver_df = make_dataframe(
        spark,
        SILVER_SCHEMA,
        make_event_series(night + peak + night + [None, NAN] * 12, start=MIDNIGHT),
    )
    levels = [row.day_level for row in fit_level_and_cycle(silver_df).collect()]
    assert levels == pytest.approx([100.0] * 72)


def test_day_shapes_are_assigned_to_nearest_centroid(spark, sample_dir):
    assignments = models.day_shape_clusters(spark, sample_dir).collect()
    curves_pdf = sql_to_pandas(
        """SELECT source, utc_day, list(coalesce(actual, forecast) ORDER BY start_ts) AS curve
           FROM $points GROUP BY ALL HAVING list_count(curve) = 48 AND list_avg(curve) > 0""",
        sample_dir,
    )
    days_pdf = curves_pdf.merge(pd.DataFrame(row.asDict() for row in assignments))
    shapes = np.array([np.divide(curve, np.mean(curve)) for curve in days_pdf.curve])
    centroids = np.array(
        [
            shapes[days_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)

    assert len(days_pdf) == len(curves_pdf) == len(assignments)
    assert np.allclose(
        days_pdf.distance, distances[np.arange(len(days_pdf)), days_pdf.cluster_no]
    )
    assert (distances.argmin(axis=1) != days_pdf.cluster_no).mean() <= 0.01
    assert days_pdf.distance.sum() <= 0.7 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    assert_same_rows(
        models.day_shape_clusters(spark, sample_dir).collect(), assignments
    )


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_up_to_k_distinct_shapes_get_separate_clusters(spark, shapes):
    rows = make_event_series([100.0] * 47, "incomplete", MIDNIGHT) + make_event_series(
        [0.0] * 48, "zero", MIDNIGHT
    )
    for peak in range(shapes):
        for level in (64.0, 128.0):
            rows += make_event_series(
                [level * (1 + (slot == peak)) for slot in range(48)],
                f"{peak}/{level}",
                MIDNIGHT,
            )
    assignments = cluster_day_shapes(
        make_dataframe(spark, SILVER_SCHEMA, rows)
    ).collect()

    assert len({row.cluster_no for row in assignments}) == shapes
    assert [row.distance for row in assignments] == pytest.approx([0] * 2 * shapes)


def test_level_shift_detection_ignores_seasonality_weather_spikes_and_stuck_values(
    spark,
):
    rng, shift_slot = random.Random(5), 4 * 48 + 17

    def make_seasonal_series(factor=lambda slot: 1.0) -> list[float]:
        cycle = [1 + 0.3 * math.sin(slot * math.tau / 48) for slot in range(9 * 48)]
        return [
            150 * level * factor(slot) * rng.uniform(0.99, 1.01)
            for slot, level in enumerate(cycle)
        ]

    with_gaps = make_seasonal_series(lambda slot: 1.5 if slot >= shift_slot else 1)
    stuck = make_seasonal_series()
    with_gaps[30:34] = [None, NAN, 0.0, -5.0]
    stuck[108:130] = [stuck[108]] * 22
    feeds = {
        "up": make_seasonal_series(lambda slot: 1.4 if slot >= shift_slot else 1),
        "down": make_seasonal_series(lambda slot: 0.7 if slot >= shift_slot else 1),
        "holes": with_gaps,
        "steady": make_seasonal_series(),
        "weather": make_seasonal_series(lambda slot: 1 + 0.4 * math.sin(slot / 40)),
        "spike": make_seasonal_series(
            lambda slot: 3 if shift_slot <= slot < shift_slot + 3 else 1
        ),
        "stuck": stuck,
    }
    rows = [
        row
        for name, values in feeds.items()
        for row in make_event_series(values, name, MIDNIGHT, forecast=None)
    ]
    shifts = detect_level_shifts(make_dataframe(spark, SILVER_SCHEMA, rows)).collect()

    assert [row.shift_ts for row in shifts] == [
        to_naive_datetime(MIDNIGHT + shift_slot * HALF_HOUR)
    ] * 3
    changes = {row.source: row.relative_change for row in shifts}
    assert changes == pytest.approx({"up": 0.4, "down": -0.3, "holes": 0.5}, abs=0.02)


def test_level_shift_detection_adjusts_for_weather_trend_and_ignores_stuck_feed_recovery(
    spark,
):
    rng, shift_slot = random.Random(8), 4 * 48 + 20

    def make_trending_series(shift_factor: float) -> list[float]:
        weather = [
            1.2 + 0.2 * math.tanh((slot - shift_slot) / 40) for slot in range(9 * 48)
        ]
        cycle = [1 + 0.3 * math.sin(slot * math.tau / 48) for slot in range(9 * 48)]
        noise = [rng.uniform(0.99, 1.01) for _ in cycle]
        return [
            150 * math.prod(factors) * shift_factor ** (slot >= shift_slot)
            for slot, factors in enumerate(zip(weather, cycle, noise))
        ]

    recovering = make_trending_series(1.0)
    recovering[shift_slot - 24 : shift_slot] = [120.0] * 23 + [117.0]
    feeds = {
        "with the front": make_trending_series(1.4),
        "against it": make_trending_series(0.55),
        "loosening": recovering,
    }
    rows = [
        row
        for name, values in feeds.items()
        for row in make_event_series(values, name, MIDNIGHT, forecast=None)
    ]
    changes = {
        row.source: row.relative_change
        for row in detect_level_shifts(
            make_dataframe(spark, SILVER_SCHEMA, rows)
        ).collect()
    }
    assert changes == pytest.approx(
        {"with the front": 0.4, "against it": -0.45}, abs=0.04
    )


def test_calibration_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(calibration, "_OUTLIER_SHARES", (1e30,))
    with pytest.raises(ConvergenceError):
        fit_huber_calibration(SILVER_INTERVALS.read(spark, sample_dir))


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(ConvergenceError):
        cluster_day_shapes(SILVER_INTERVALS.read(spark, sample_dir), max_passes=1)
