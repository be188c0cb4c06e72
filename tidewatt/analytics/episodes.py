"""Detect coverage gaps, flatlines and high-intensity episodes in each feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.analytics.points import half_hour_points, measured_points, slot_start
from tidewatt.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_number,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.operators.sequences import collapse_consecutive_runs, with_preceding_max
from tidewatt.schemas import ACTUAL

HIGH_LABELS = ("high", "very high")


def coverage_gaps(silver: DataFrame) -> DataFrame:
    """Return the time ranges between a feed's first start and last end that no interval covers."""
    parsed = parse_required_timestamps(
        require_non_null(silver, "source"), start_ts="from_ts", end_ts="to_ts"
    )
    intervals = (
        parsed.filter(F.col("start_ts") < F.col("end_ts"))
        .groupBy("source", "start_ts")
        .agg(F.max("end_ts").alias("end_ts"))
    )
    intervals_after_gaps = with_preceding_max(
        intervals,
        "gap_start",
        F.col("end_ts"),
        keys=["source"],
        order_by=["start_ts"],
        block=period_number("start_ts", 6 * HOUR),
        where=F.col("gap_start") < F.col("start_ts"),
    )
    return intervals_after_gaps.select(
        "source",
        "gap_start",
        F.col("start_ts").alias("gap_end"),
        (micros_between("gap_start", "start_ts") / to_micros(MINUTE)).alias(
            "gap_minutes"
        ),
    )


def flatline_runs(silver: DataFrame, min_points: int = 6) -> DataFrame:
    """Return runs of at least ``min_points`` consecutive slots with an identical actual."""
    runs = collapse_consecutive_runs(measured_points(silver), [ACTUAL, "source"])
    return runs.filter(F.col("points") >= min_points).select(
        "source", *_run_boundary_columns("run"), "points", ACTUAL
    )


def high_intensity_episodes(silver: DataFrame) -> DataFrame:
    """Return runs of consecutive slots labelled high or very high, with their peak and mean actual."""
    high_points = half_hour_points(silver, ACTUAL, "index").filter(
        F.col("index").isin(*HIGH_LABELS)
    )
    actual = F.col(ACTUAL)
    episodes = collapse_consecutive_runs(
        high_points.withColumns(
            {
                "peak_actual": actual,
                "total": actual,
                "measured": actual.isNotNull().cast("int"),
            }
        ),
        ["source"],
        totals={"peak_actual": F.max, "total": F.sum, "measured": F.sum},
    )
    mean_actual = F.try_divide("total", "measured").alias("mean_actual")
    return episodes.select(
        "source",
        *_run_boundary_columns("episode"),
        "points",
        "peak_actual",
        mean_actual,
    )


def _run_boundary_columns(prefix: str) -> list[Column]:
    return [
        slot_start("first_slot").alias(f"{prefix}_start"),
        slot_start(F.col("first_slot") + F.col("points")).alias(f"{prefix}_end"),
    ]
