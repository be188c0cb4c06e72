"""Evaluate the predictive models on held-out rows and check them for look-ahead leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    HALF_HOUR,
    NOON,
    at,
    event,
    make_dataframe,
    to_naive_datetime,
    make_event_series,
)
from tests.comparing import assert_same_rows, run_sql, sql_to_pandas
from tidewatt.functions.times import parse_instant
from tidewatt.models.day_ahead import day_ahead_forecast
from tidewatt.models.labels import infer_labels
from tidewatt.models.nowcast import forecast_bands, nowcast
from tidewatt.models.risk import revision_risk
from tidewatt.plans import models
from tidewatt.plans.defaults import (
    BRONZE_TRAINED_BEFORE,
    FORECAST_DAY,
    SILVER_TRAINED_BEFORE,
)
from tidewatt.schemas import ACTUAL, FORECAST, INDEX_LABELS, SILVER_SCHEMA
from tidewatt.sources.dataset import BRONZE_EVENTS, SILVER_INTERVALS

HELD_OUT_POINTS_SQL = """
    SELECT source, start_ts, forecast, actual FROM $points
    WHERE start_ts >= '2025-03-29' AND forecast IS NOT NULL"""

NEXT_DAY_SQL = """
    SELECT source, start_ts, actual
    FROM (SELECT source, unnest(range(TIMESTAMP '2025-03-30', '2025-03-31', INTERVAL 30 MINUTE)) AS start_ts
          FROM $points p WHERE p.start_ts < '2025-03-30' GROUP BY source HAVING count(actual) >= 96)
    LEFT JOIN $points USING (source, start_ts)"""

HELD_OUT_ROWS_SQL = f"""
    SELECT event_id, index FROM $silver
    WHERE coalesce(actual, forecast) IS NOT NULL
      AND (index IN {INDEX_LABELS} AND start_ts < '2025-03-29') IS NOT TRUE"""

HELD_OUT_OBSERVATIONS_SQL = """
    SELECT *, actual <> arg_max(actual, fetch_ts) OVER (PARTITION BY event_id) FROM $observed_actuals
    QUALIFY fetch_ts >= '2025-04-03'"""


@pytest.mark.parametrize(
    ("job", "rows_sql", "is_sound"),
    [
        ("nowcast_actuals", HELD_OUT_POINTS_SQL, np.isfinite),
        (
            "forecast_bands",
            HELD_OUT_POINTS_SQL,
            lambda low, high: -np.inf < low <= high < np.inf,
        ),
        ("day_ahead_forecast", NEXT_DAY_SQL, np.isfinite),
        ("infer_index_labels", HELD_OUT_ROWS_SQL, lambda label: label in INDEX_LABELS),
        ("revision_risk", HELD_OUT_OBSERVATIONS_SQL, lambda risk: 0 <= risk <= 1),
    ],
    ids=["nowcast", "bands", "day-ahead", "labels", "risk"],
)
def test_every_held_out_row_gets_valid_prediction(
    spark, awkward_dir, job, rows_sql, is_sound
):
    result_df = getattr(models, job)(spark, awkward_dir)
    prediction_cols = [
        name
        for name in result_df.columns
        if name.startswith(("predicted", "band", "risk"))
    ]
    rows = result_df.collect()

    assert rows and all(
        is_sound(*(row[name] for name in prediction_cols)) for row in rows
    )
    assert_same_rows(
        result_df.drop(*prediction_cols).collect(),
        run_sql(rows_sql, awkward_dir).fetchall(),
    )
    assert_same_rows(getattr(models, job)(spark, awkward_dir).collect(), rows)


def test_nowcast_outperforms_published_forecast(spark, sample_dir):
    scored_pdf = models.nowcast_actuals(spark, sample_dir).toPandas().dropna()
    model_mae = (scored_pdf[ACTUAL] - scored_pdf.predicted_actual).abs().mean()
    assert model_mae <= 0.8 * (scored_pdf[ACTUAL] - scored_pdf[FORECAST]).abs().mean()


def test_forecast_bands_cover_most_actuals_and_outperform_fixed_band(spark, sample_dir):
    scored_pdf = models.forecast_bands(spark, sample_dir).toPandas().dropna()
    training_pdf = sql_to_pandas(
        "SELECT delta FROM $points WHERE start_ts < '2025-03-29'", sample_dir
    ).dropna()
    delta_p10, delta_p90 = np.quantile(
        training_pdf.delta, [0.1, 0.9], method="inverted_cdf"
    )

    def compute_interval_score(low, high) -> float:
        return (
            high
            - low
            + 10 * (scored_pdf[ACTUAL] - scored_pdf[ACTUAL].clip(low, high)).abs()
        ).mean()

    assert (
        0.7
        <= scored_pdf[ACTUAL].between(scored_pdf.band_low, scored_pdf.band_high).mean()
        <= 0.9
    )
    baseline_score = compute_interval_score(
        scored_pdf[FORECAST] + delta_p10, scored_pdf[FORECAST] + delta_p90
    )
    assert (
        compute_interval_score(scored_pdf.band_low, scored_pdf.band_high)
        < baseline_score
    )


def test_day_ahead_forecast_outperforms_feed_mean(spark, sample_dir):
    means_pdf = sql_to_pandas(
        "SELECT source, avg(actual) AS usual FROM $points WHERE start_ts < '2025-03-30' GROUP BY ALL",
        sample_dir,
    )
    scored_pdf = (
        models.day_ahead_forecast(spark, sample_dir)
        .toPandas()
        .dropna()
        .merge(means_pdf)
    )
    model_mae = (scored_pdf[ACTUAL] - scored_pdf.predicted_actual).abs().mean()
    assert model_mae <= 0.8 * (scored_pdf[ACTUAL] - scored_pdf.usual).abs().mean()


def test_inferred_labels_match_held_out_labels(spark, sample_dir):
    labelled_df = models.infer_index_labels(spark, sample_dir).where(
        F.col("index").isin(*INDEX_LABELS)
    )
    assert (
        np.mean([row["index"] == row.predicted_index for row in labelled_df.collect()])
        >= 0.9
    )


def test_revision_risk_outperforms_best_constant_baseline(spark, sample_dir):
    scored_pdf = models.revision_risk(spark, sample_dir).toPandas()

    def compute_macro_average(values) -> float:
        return values.groupby(scored_pdf.event_id).mean().mean()

    base_rate = compute_macro_average(scored_pdf.revised)
    assert compute_macro_average(
        (scored_pdf.risk - scored_pdf.revised) ** 2
    ) <= 0.8 * base_rate * (1 - base_rate)


@pytest.mark.parametrize(
    ("model", "first_predicted", "unaffected_for"),
    [
        (nowcast, SILVER_TRAINED_BEFORE, timedelta(0)),
        (forecast_bands, SILVER_TRAINED_BEFORE, timedelta(0)),
        (day_ahead_forecast, FORECAST_DAY, timedelta(days=1)),
    ],
)
def test_current_and_future_actuals_do_not_leak_into_predictions(
    spark, awkward_dir, model, first_predicted, unaffected_for
):
    silver_df = SILVER_INTERVALS.read(spark, awkward_dir)
    perturbed_actual = F.when(
        parse_instant("from_ts") >= FORECAST_DAY, 120.0
    ).otherwise(F.col(ACTUAL))
    baseline_df, perturbed_df = (
        model(df, first_predicted)
        .where(F.col("start_ts") <= FORECAST_DAY + unaffected_for)
        .drop(ACTUAL)
        for df in (silver_df, silver_df.withColumn(ACTUAL, perturbed_actual))
    )
    assert_same_rows(perturbed_df.collect(), baseline_df.collect())


def test_future_fetches_do_not_leak_into_revision_risk(spark, awkward_dir):
    bronze_df = BRONZE_EVENTS.read(spark, awkward_dir)
    cutoff = BRONZE_TRAINED_BEFORE + timedelta(hours=12)
    baseline_df, truncated_df = (
        revision_risk(df, BRONZE_TRAINED_BEFORE)
        .where(F.col("fetch_ts") <= cutoff)
        .drop("revised")
        for df in (bronze_df, bronze_df.where(parse_instant("fetched_at") <= cutoff))
    )
    assert_same_rows(truncated_df.collect(), baseline_df.collect())


def test_nowcast_corrects_bias_and_falls_back_to_forecast_for_new_feed(spark):
    cutoff = NOON + 200 * HALF_HOUR
    silver_df = make_dataframe(
        spark,
        SILVER_SCHEMA,
        make_event_series([112.0] * 201, "biased")
        + make_event_series([500.0], "new", cutoff),
    )
    predictions = {
        row.source: row.predicted_actual for row in nowcast(silver_df, cutoff).collect()
    }
    assert predictions == pytest.approx({"biased": 112.0, "new": 100.0}, abs=0.01)


def test_day_ahead_forecast_reproduces_daily_profile_despite_outlier(spark):
    daily_profile = [100.0 + slot for slot in range(48)]
    history = (
        daily_profile
        + [9_999.0, None, *daily_profile[2:]]
        + daily_profile
        + daily_profile
    )
    start = NOON + timedelta(days=4)
    silver_df = make_dataframe(
        spark,
        SILVER_SCHEMA,
        make_event_series(history) + make_event_series(daily_profile, "too-short"),
    )
    predictions = day_ahead_forecast(silver_df, start).collect()
    assert_same_rows(
        predictions,
        [
            (
                "a",
                to_naive_datetime(start + slot * HALF_HOUR),
                daily_profile[slot],
                None,
            )
            for slot in range(48)
        ],
    )


def test_labels_are_inferred_from_measures_alone(spark):
    training_rows = [
        event(
            at(-30 * (value + 1)), actual=float(value), index=INDEX_LABELS[value // 20]
        )
        for value in range(100)
    ]
    held_out_rows = [
        event(event_id="wrong", actual=19.0, index="very high"),
        event(at(-30), event_id="garbled", actual=20.0, index="LOW "),
        event(event_id="forecast only", actual=float("nan"), forecast=65.0, index=None),
        event(event_id="no start", from_ts=None, actual=1e9),
        event(event_id="no measure", actual=None, forecast=float("inf")),
    ]
    inferred_df = infer_labels(
        make_dataframe(spark, SILVER_SCHEMA, training_rows + held_out_rows), NOON
    )
    assert {row.event_id: row.predicted_index for row in inferred_df.collect()} == {
        "wrong": "very low",
        "garbled": "low",
        "forecast only": "high",
        "no start": "very high",
    }
