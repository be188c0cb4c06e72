"""Decompose a time series into a per-day level and a daily cycle using exact least squares."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.analytics.points import measured_points, slot_day, slot_of_day, slot_start
from tidewatt.functions.times import SLOTS_PER_DAY
from tidewatt.operators.skew import salted_join
from tidewatt.schemas import ACTUAL
from tidewatt.workspace import materialize


def fit_level_and_cycle(silver: DataFrame) -> DataFrame:
    """Return each actual with its ``day_level``, its ``daily_cycle`` and their sum, ``fitted``.

    The components are fitted jointly, so a missing evening peak does not bias that day's level downwards.
    """
    cycle = F.col("daily_cycle")
    level = F.avg(F.col(ACTUAL) - cycle).over(Window.partitionBy("source", slot_day()))
    points = with_daily_cycle(measured_points(silver), ACTUAL).withColumn(
        "day_level", level
    )
    fitted = (F.col("day_level") + cycle).alias("fitted")
    return points.select("source", slot_start(), ACTUAL, fitted, "day_level", cycle)


def with_daily_cycle(points: DataFrame, value_column: str) -> DataFrame:
    """Add ``daily_cycle``, the feed's fitted offset for the point's half hour; offsets sum to zero.

    Subtracting each day's mean eliminates the levels and leaves 48 normal equations per feed. They depend
    only on 48 sums and on bitmasks of the half hours present each day, both aggregated in Spark.
    """
    day_window = Window.partitionBy("source", slot_day())
    half_hour_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("half_hour")
    )
    centred = materialize(
        points.select("*", slot_of_day()).withColumns(
            {
                "deviation": F.col(value_column) - F.avg(value_column).over(day_window),
                "pattern": F.bit_or(half_hour_bit).over(day_window),
            }
        )
    )
    deviation_sums = (
        centred.groupBy("source", "half_hour")
        .agg(F.sum("deviation").alias("total"))
        .groupBy("source")
        .agg(F.collect_list(F.struct("half_hour", "total")).alias("sums"))
    )
    pattern_counts = (
        centred.groupBy("source", "pattern")
        .agg(F.count("*").alias("points"))
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_list(F.struct("pattern", "points"))).alias("days"),
            F.sum("points").alias("feed_points"),
        )
    )
    solve_udf = F.pandas_udf(_solve_cycles, "array<double>")
    cycles = deviation_sums.join(pattern_counts, "source").select(
        "source",
        "feed_points",
        solve_udf("sums.half_hour", "sums.total", "days.pattern", "days.points").alias(
            "cycle"
        ),
    )
    joined = salted_join(
        centred, cycles, ["source"], size="feed_points", spread_by="slot"
    )
    return joined.select(
        *points.columns, F.get("cycle", "half_hour").alias("daily_cycle")
    )


def _solve_cycles(
    half_hours: pd.Series, totals: pd.Series, patterns: pd.Series, points: pd.Series
) -> pd.Series:
    return pd.Series(
        map(_solve_cycle, half_hours, totals, patterns, points), dtype=object
    )


def _solve_cycle(
    half_hours: np.ndarray, totals: np.ndarray, patterns: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm solution of one feed's normal equations, whose offsets sum to zero."""
    present = (patterns[:, None] >> half_hours) & 1
    points_per_day = present.sum(axis=1)
    day_counts = points / points_per_day
    normal_matrix = (
        np.diag(day_counts @ present)
        - (present.T * (day_counts / points_per_day)) @ present
    )
    cycle = np.zeros(SLOTS_PER_DAY)
    cycle[half_hours] = np.linalg.lstsq(normal_matrix, totals, rcond=1e-12)[0]
    return cycle
