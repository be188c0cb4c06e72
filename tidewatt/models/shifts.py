"""Detect persistent level shifts in a feed's intensity."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidewatt.analytics.points import half_hour_points, slot_start
from tidewatt.functions.times import SLOTS_PER_DAY
from tidewatt.models.cycle import with_daily_cycle
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.sequences import (
    apply_bounded_window,
    range_totals,
    lag_by_slots,
)
from tidewatt.schemas import ACTUAL, FORECAST, MEASURES

# The two points on either side of a jump must lie within this many slots of it.
_JUMP_WINDOW_SLOTS = 6

# The levels before and after a jump are each the median of this many points.
_LEVEL_POINTS = 5

# A shift must persist in the means over this many days on either side. Each needs half a day of points.
_PERSISTENCE_DAYS = 3
_MIN_PERSISTENCE_POINTS = SLOTS_PER_DAY // 2

# This many consecutive equal values indicate a stuck feed and do not reflect its true level.
_STUCK_POINTS = 4


def detect_level_shifts(silver: DataFrame, min_change: float = 0.15) -> DataFrame:
    """Detect abrupt, persistent changes of at least ``min_change`` in each feed's intensity.

    Uses the log of the actual value, falling back to the forecast, with stuck values and daily
    seasonality removed. To exclude weather, a shift must be abrupt: two consecutive points are both
    above or both below the previous two by ``min_change``. To exclude spikes, it must also persist:
    the three-day means before and after differ by at least ``min_change`` in the same direction.

    Weather changes the level over days but very little within hours, so the shift is measured at the
    jump, minus the median change at the same time on surrounding days. Returns ``shift_ts`` (the first
    half hour at the new level), ``level_before``, ``level_after`` and their ``relative_change``.
    """
    threshold = math.log1p(min_change)
    persistence_slots = _PERSISTENCE_DAYS * SLOTS_PER_DAY
    value, jump = F.col("adjusted"), F.col("jump")

    def with_shift_metrics(series: DataFrame, window: WindowSpec) -> DataFrame:
        def value_at_offset(offset: int) -> Column:
            distance = F.abs(F.lead("slot", offset).over(window) - F.col("slot"))
            return F.when(
                distance <= _JUMP_WINDOW_SLOTS, F.lead(value, offset).over(window)
            )

        def rolling_mean(start_offset: int, end_offset: int) -> Column:
            total, count = range_totals(value, start_offset, end_offset, window)
            return F.when(count >= _MIN_PERSISTENCE_POINTS, total / count)

        before = [value_at_offset(-2), value_at_offset(-1)]
        after = [value, value_at_offset(1)]
        increase = F.least(*after) - F.greatest(*before)
        decrease = F.least(*before) - F.greatest(*after)
        has_neighbours = before[0].isNotNull() & after[1].isNotNull()
        return series.withColumns(
            {
                "jump": F.when(has_neighbours & (increase > 0), increase).when(
                    has_neighbours & (decrease > 0), -decrease
                ),
                "lasting": rolling_mean(0, persistence_slots - 1)
                - rolling_mean(-persistence_slots, -1),
                "before": _median(
                    [value_at_offset(offset) for offset in range(-_LEVEL_POINTS, 0)]
                ),
                "after": _median(
                    [value_at_offset(offset) for offset in range(_LEVEL_POINTS)]
                ),
            }
        )

    def with_step_size(series: DataFrame, window: WindowSpec) -> DataFrame:
        level_change = F.col("after") - F.col("before")
        day_offsets = [
            day for day in range(-_PERSISTENCE_DAYS, _PERSISTENCE_DAYS + 1) if day
        ]
        baseline_change = _median(
            [
                lag_by_slots(level_change, day * SLOTS_PER_DAY, window)
                for day in day_offsets
            ]
        )
        return series.withColumn("step", level_change - F.zeroifnull(baseline_change))

    series = with_daily_cycle(
        _log_values_without_stuck_runs(silver), "log_value"
    ).withColumn("adjusted", F.col("log_value") - F.col("daily_cycle"))
    max_offset = persistence_slots + _JUMP_WINDOW_SLOTS
    return (
        apply_bounded_window(
            series,
            lambda df, w: with_step_size(with_shift_metrics(df, w), w),
            max_offset,
            max_offset,
        )
        .filter(
            (F.abs(jump) >= threshold)
            & (F.col("lasting") * F.signum(jump) >= threshold)
        )
        .filter(F.col("step") * F.signum(jump) >= threshold)
        .select(
            "source",
            slot_start().alias("shift_ts"),
            F.exp("before").alias("level_before"),
            F.exp(F.col("before") + F.col("step")).alias("level_after"),
            F.expm1("step").alias("relative_change"),
        )
    )


def _log_values_without_stuck_runs(silver: DataFrame) -> DataFrame:
    """Compute each point's ``log_value`` and drop runs of stuck values."""
    max_offset = 2 * _STUCK_POINTS

    def with_stuck_flag(series: DataFrame, window: WindowSpec) -> DataFrame:
        window_values = F.collect_list("log_value").over(
            window.rangeBetween(-max_offset, max_offset)
        )
        preceding_count = (
            F.count("*").over(window.rangeBetween(-max_offset, -1)).cast("int")
        )
        stuck_run = F.array_repeat("log_value", _STUCK_POINTS)
        start_indices = F.sequence(
            F.greatest(F.col("earlier") - _STUCK_POINTS + 2, F.lit(1)),
            F.col("earlier") + 1,
        )
        is_stuck = F.exists(
            start_indices,
            lambda start: F.slice("nearby", start, _STUCK_POINTS) == stuck_run,
        )
        return series.withColumns(
            {"nearby": window_values, "earlier": preceding_count}
        ).withColumn("stuck", is_stuck)

    log_values = half_hour_points(silver, *MEASURES).select(
        "source", "slot", F.coalesce(F.log(ACTUAL), F.log(FORECAST)).alias("log_value")
    )
    flagged_df = apply_bounded_window(
        require_non_null(log_values, "log_value"),
        with_stuck_flag,
        max_offset,
        max_offset,
    )
    return flagged_df.filter("NOT stuck").select(log_values.columns)


def _median(values: list[Column]) -> Column:
    """Return the row-wise median of ``values``, ignoring nulls."""
    sorted_values = F.sort_array(F.array_compact(F.array(*values)))
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
