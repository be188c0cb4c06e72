"""Select low-intensity windows for flexible load and backtest the savings from following the forecast."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.analytics.points import half_hour_points, slot_day, slot_start
from tidewatt.operators.columns import require_non_null
from tidewatt.schemas import ACTUAL, FORECAST, MEASURES


def lowest_intensity_window(silver: DataFrame, window_slots: int = 4) -> DataFrame:
    """Return the earliest contiguous window with the lowest mean forecast per feed and UTC day."""
    return _select_daily_windows(silver, window_slots).select(
        "source",
        "utc_day",
        slot_start("chosen.slot").alias("window_start"),
        "chosen.mean_forecast",
        "chosen.mean_actual",
    )


def savings(silver: DataFrame, window_slots: int = 4) -> DataFrame:
    """Return each feed's mean saving from using ``lowest_intensity_window`` over the day's average window.

    ``possible_saving`` is what the best window in hindsight would have saved. Both are in gCO2/kWh.
    A day is included only if its selected window has complete actuals.
    """
    return (
        _select_daily_windows(silver, window_slots)
        .filter(F.isnotnull("chosen.mean_actual"))
        .groupBy("source")
        .agg(
            F.count("*").alias("days"),
            F.avg(F.col("average_actual") - F.col("chosen.mean_actual")).alias(
                "mean_saving"
            ),
            F.avg(F.col("average_actual") - F.col("lowest_actual")).alias(
                "possible_saving"
            ),
            F.count_if(F.col("chosen.mean_actual") == F.col("lowest_actual")).alias(
                "best_choices"
            ),
        )
    )


def _select_daily_windows(silver: DataFrame, window_slots: int) -> DataFrame:
    """Select the lowest-forecast window per feed and UTC day, with actuals aggregated over all candidates."""
    window_spec = (
        Window.partitionBy("source", "utc_day")
        .orderBy("slot")
        .rangeBetween(0, window_slots - 1)
    )

    def mean_if_complete(name: str) -> Column:
        return F.when(
            F.count(name).over(window_spec) == window_slots,
            F.avg(name).over(window_spec),
        )

    candidates = (
        half_hour_points(silver, *MEASURES)
        .select("*", slot_day())
        .withColumns(
            {
                "mean_forecast": mean_if_complete(FORECAST),
                "mean_actual": mean_if_complete(ACTUAL),
            }
        )
    )
    return (
        require_non_null(candidates, "mean_forecast")
        .groupBy("source", "utc_day")
        .agg(
            F.min(F.struct("mean_forecast", "slot", "mean_actual")).alias("chosen"),
            F.avg("mean_actual").alias("average_actual"),
            F.min("mean_actual").alias("lowest_actual"),
        )
    )
