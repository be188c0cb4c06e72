"""Accuracy metrics for published forecasts. Error is always defined as actual minus forecast."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatt.analytics.points import (
    half_hour_points,
    scored_points,
    slot_day,
    slot_start,
)
from tidewatt.analytics.revisions import filter_measured_rows
from tidewatt.functions.measures import finite_or_null
from tidewatt.functions.times import (
    HOUR,
    SLOTS_PER_DAY,
    floor_div,
    to_micros,
    micros_between,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.operators.latest import latest_per_key
from tidewatt.operators.ranks import exact_medians
from tidewatt.operators.sequences import apply_bounded_window, lag_by_slots
from tidewatt.operators.skew import salted_join
from tidewatt.schemas import ACTUAL, DELTA, FORECAST, MEASURES
from tidewatt.workspace import materialize


def filter_advance_forecasts(bronze: DataFrame) -> DataFrame:
    """Return rows with a non-null key and a finite forecast fetched before the interval started."""
    forecasts = require_non_null(bronze, "event_id").filter(
        finite_or_null(FORECAST).isNotNull()
    )
    parsed = parse_required_timestamps(
        forecasts, fetch_ts="fetched_at", start_ts="from_ts"
    )
    return parsed.filter(F.col("fetch_ts") < F.col("start_ts"))


def error_by_lead(bronze: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of advance forecasts against each key's latest actual, by lead hour."""
    lead_hours = floor_div(micros_between("fetch_ts", "start_ts"), to_micros(HOUR))
    predictions = (
        filter_advance_forecasts(bronze)
        .groupBy("event_id", lead_hours.alias("lead_hours"), FORECAST)
        .agg(F.count_distinct("start_ts", "fetch_ts").alias("predictions"))
    )
    actuals = filter_measured_rows(require_non_null(bronze, "event_id")).select(
        "event_id", "fetch_ts", ACTUAL
    )
    latest_actuals = latest_per_key(actuals, ["event_id"], ["fetch_ts", ACTUAL])

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("predictions")) / F.sum("predictions")

    error = F.col(ACTUAL) - F.col(FORECAST)
    return (
        predictions.join(latest_actuals, "event_id")
        .groupBy("lead_hours")
        .agg(
            F.sum("predictions").alias("predictions"),
            weighted_mean(error).alias("bias"),
            weighted_mean(F.abs(error)).alias("mae"),
            F.sqrt(weighted_mean(error * error)).alias("rmse"),
        )
    )


def weekly_accuracy(silver: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and MAPE per feed and UTC week. MAPE excludes non-positive actuals."""
    error, actual = F.col(DELTA), F.col(ACTUAL)
    return (
        scored_points(silver)
        .groupBy("source", F.trunc(slot_day(), "week").alias("week_start"))
        .agg(
            F.count("*").alias("points"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            (100 * F.avg(F.when(actual > 0, F.abs(error) / actual))).alias("mape"),
        )
    )


def forecast_skill(silver: DataFrame) -> DataFrame:
    """Compare each feed's MAE with naive baselines: the actual from 30 minutes and 24 hours earlier."""

    def with_naive_forecasts(points: DataFrame, window: WindowSpec) -> DataFrame:
        return points.withColumns(
            {
                "previous": lag_by_slots(ACTUAL, 1, window),
                "yesterday": lag_by_slots(ACTUAL, SLOTS_PER_DAY, window),
            }
        )

    def mae(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(ACTUAL) - F.col(prediction_col)))

    points = half_hour_points(silver, *MEASURES)
    with_baselines = apply_bounded_window(
        points, with_naive_forecasts, before=SLOTS_PER_DAY
    )
    return (
        require_non_null(with_baselines, *MEASURES, "previous", "yesterday")
        .groupBy("source")
        .agg(
            F.count("*").alias("points"),
            mae(FORECAST).alias("mae_forecast"),
            mae("previous").alias("mae_previous"),
            mae("yesterday").alias("mae_yesterday"),
        )
        .withColumn("skill", 1 - F.try_divide("mae_forecast", "mae_yesterday"))
    )


def largest_misses(silver: DataFrame, per_day: int = 10) -> DataFrame:
    """Return the largest absolute errors per UTC day. Spark keeps each task's top N before the shuffle."""
    rank_window = Window.partitionBy("utc_day").orderBy(
        F.abs(DELTA).desc(), "source", "slot"
    )
    return (
        scored_points(silver)
        .select("*", slot_day())
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= per_day)
        .select("utc_day", "position", "source", slot_start(), *MEASURES, DELTA)
    )


def error_outliers(silver: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return points whose error is more than ``threshold`` MADs from their feed's median error."""

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = exact_medians(df, ["source"], value_col, output_col)
        joined = salted_join(
            df, medians, ["source"], size="row_count", spread_by="slot"
        )
        return joined.drop("row_count")

    errors = materialize(scored_points(silver).select("source", "slot", DELTA))
    deviation = F.col(DELTA) - F.col("median_delta")
    with_deviations = with_median(errors, DELTA, "median_delta").withColumn(
        "distance", F.abs(deviation)
    )
    return (
        with_median(with_deviations, "distance", "mad")
        .withColumn("score", F.try_divide(deviation, "mad"))
        .filter(F.abs("score") > threshold)
        .select("source", slot_start(), DELTA, "median_delta", "mad", "score")
    )
