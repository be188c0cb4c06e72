"""Window operations on series that may be too large for one task.

A window partitioned by key alone sends all rows of a hot key to one task. These operators split
each series into ordered blocks, evaluate the window within each block, and exchange only one or
two rows per block. The results are identical to those of a single window per key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatt.functions.times import MINUTE, SLOTS_PER_DAY, floor_div, period_number

# A half-hourly series has one row per slot, so this is also its maximum number of rows per block.
BLOCK_SLOTS = 32 * SLOTS_PER_DAY

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def slot_block(slot: Column) -> Column:
    """Return the block ID for a half-hour slot."""
    return floor_div(slot, BLOCK_SLOTS)


def timestamp_block(instant: Column | str) -> Column:
    """Return a timestamp's one-minute block ID, for series that can be far denser than half-hourly."""
    return period_number(instant, MINUTE)


def apply_bounded_window(
    series: DataFrame,
    transform_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int = 0,
    keys: Sequence[str] = ("source",),
) -> DataFrame:
    """Apply window functions that look at most ``before`` slots back and ``after`` slots ahead.

    ``transform_fn`` receives the DataFrame and a window ordered by ``slot``, and must keep all columns.
    Rows near a block boundary are replicated to the adjacent block, and the copies dropped afterwards.
    """
    slot = F.col("slot")
    block_ids = F.sequence(slot_block(slot - after), slot_block(slot + before))
    window = Window.partitionBy(*keys, "_block").orderBy("slot")
    transformed_df = transform_fn(
        series.withColumn("_block", F.explode(block_ids)), window
    )
    return transformed_df.filter(F.col("_block") == slot_block(slot)).drop("_block")


def lag_by_slots(value: Column | str, slots: int, window: WindowSpec) -> Column:
    """Return the value exactly ``slots`` slots earlier, or null if that slot is missing."""
    return F.max(value).over(window.rangeBetween(-slots, -slots))


def range_totals(
    value: Column | str, start_offset: int, end_offset: int, window: WindowSpec
) -> tuple[Column, Column]:
    """Return the sum and count of ``value`` between two slot offsets, inclusive.

    Spark recomputes a sliding frame for every row. Subtracting two running totals is O(1) per row.
    """
    through_end = window.rangeBetween(Window.unboundedPreceding, end_offset)
    before_start = window.rangeBetween(Window.unboundedPreceding, start_offset - 1)
    total, count = F.sum(value), F.count(value)
    return (
        F.zeroifnull(total.over(through_end)) - F.zeroifnull(total.over(before_start)),
        count.over(through_end) - count.over(before_start),
    )


def collapse_consecutive_runs(
    series: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Collapse each key's runs of consecutive slots into ``first_slot`` and ``points``.

    ``totals`` maps additional columns to an aggregate function that can be reapplied to its own
    partial results, such as ``F.sum`` or ``F.max``.
    """
    extra_aggs = [agg_fn(name).alias(name) for name, agg_fn in (totals or {}).items()]
    first_slot = F.col("first_slot")
    points = F.col("points")

    def merge_adjacent_runs(partial_runs: DataFrame, group: Column) -> DataFrame:
        # Gaps and islands: the running count of missing slots is constant within a run and grows between runs.
        cumulative_window = (
            Window.partitionBy(*keys, "_group")
            .orderBy(first_slot)
            .rowsBetween(*CUMULATIVE_ROWS)
        )
        return (
            partial_runs.withColumn("_group", group)
            .withColumn(
                "_missing", first_slot + points - F.sum(points).over(cumulative_window)
            )
            .groupBy(*keys, "_group", "_missing")
            .agg(
                F.min(first_slot).alias("first_slot"),
                F.sum(points).alias("points"),
                *extra_aggs,
            )
            .drop("_group", "_missing")
        )

    single_slot_runs = series.withColumns(
        {"first_slot": F.col("slot"), "points": F.lit(1)}
    )
    partial_runs = merge_adjacent_runs(single_slot_runs, slot_block(first_slot))
    at_block_boundary = (first_slot % BLOCK_SLOTS == 0) | (
        (first_slot + points) % BLOCK_SLOTS == 0
    )
    return merge_adjacent_runs(
        partial_runs, F.when(~at_block_boundary, slot_block(first_slot))
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    where: Column,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over the key's preceding rows, and filter by ``where``.

    ``block`` must be non-decreasing in ``order_by``. ``where`` may reference ``output_col`` as long as
    a larger maximum never changes it from false to true: it is also applied within each block, so
    only candidate rows and the first row of each block are shuffled further.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    is_first_row = F.col("_head")
    candidates = (
        df.withColumn("_block", block)
        .withColumns(
            {
                output_col: F.max(value).over(
                    block_window.rowsBetween(*PRECEDING_ROWS)
                ),
                "_block_max": F.max(value).over(block_window.rowsBetween(*ALL_ROWS)),
                "_head": F.row_number().over(block_window) == 1,
            }
        )
        .filter(is_first_row | where)
    )
    cross_block_window = Window.partitionBy(
        *keys, F.when(~is_first_row, F.col("_block"))
    ).orderBy("_block")
    preceding_blocks_max = F.max("_block_max").over(
        cross_block_window.rowsBetween(*PRECEDING_ROWS)
    )
    propagated_max = F.max("_carried").over(Window.partitionBy(*keys, "_block"))
    return (
        candidates.withColumn("_carried", F.when(is_first_row, preceding_blocks_max))
        .withColumn(output_col, F.greatest(output_col, propagated_max))
        .filter(where)
        .select(*df.columns, output_col)
    )


def value_runs(series: DataFrame, key: str, instant: str, value: str) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value`` into runs.

    ``series`` must have one row per key and timestamp. Each run has a 1-based ``run_no``,
    ``run_start``, ``next_start`` (null for the key's last run) and ``run_rows``.
    """
    partial_run_no = F.col("_piece_no")
    partial_run_count = F.col("_piece_count")
    block_window = Window.partitionBy(key, "_block").orderBy(instant)

    # A partial run is the part of a run that falls within one block.
    partial_runs = (
        _collapse_runs_in_window(
            series.withColumn("_block", timestamp_block(instant)),
            block_window,
            instant,
            value,
        )
        .withColumn(
            "_piece_count", F.count("*").over(block_window.rowsBetween(*ALL_ROWS))
        )
        .withColumn(
            "_inner",
            F.when(
                (partial_run_no > 1) & (partial_run_no < partial_run_count),
                F.col("_block"),
            ),
        )
    )

    # To merge runs that span blocks, only each block's first and last partial runs share a partition.
    cross_block_window = Window.partitionBy(key, "_inner").orderBy(instant)
    cumulative_window = cross_block_window.rowsBetween(*CUMULATIVE_ROWS)
    run_window = (
        Window.partitionBy(key, "_inner", "_run")
        .orderBy(instant)
        .rowsBetween(*ALL_ROWS)
    )
    is_first_in_block = partial_run_no == 1
    is_continuation = F.col("_continues")
    new_runs_in_block = F.when(
        is_first_in_block, partial_run_count - is_continuation.cast("int")
    )
    merged_runs = (
        partial_runs.withColumns(
            {
                "_continues": is_first_in_block
                & F.col(value).eqNullSafe(F.lag(value).over(cross_block_window)),
                "next_start": F.coalesce(
                    "next_start", F.lead(instant).over(cross_block_window)
                ),
            }
        )
        .withColumns(
            {
                "_run": F.count_if(~is_continuation).over(cumulative_window),
                "_last_run_no": F.sum(new_runs_in_block).over(cumulative_window),
            }
        )
        .withColumns(
            {
                "run_rows": F.sum("run_rows").over(run_window),
                "next_start": F.last("next_start").over(run_window),
            }
        )
    )

    last_run_no = F.max("_last_run_no").over(Window.partitionBy(key, "_block"))
    return (
        merged_runs.withColumn(
            "run_no", last_run_no - (partial_run_count - partial_run_no)
        )
        .filter(~is_continuation)
        .select(
            key,
            "run_no",
            value,
            F.col(instant).alias("run_start"),
            "next_start",
            "run_rows",
        )
    )


def whole_value_runs(
    series: DataFrame, key: str, instant: str, value: str
) -> DataFrame:
    """Compute ``value_runs`` with a single window per key, for keys known to fit in one task."""
    runs = _collapse_runs_in_window(
        series, Window.partitionBy(key).orderBy(instant), instant, value
    )
    run_no = F.col("_piece_no").cast("bigint").alias("run_no")
    return runs.select(
        key, run_no, value, F.col(instant).alias("run_start"), "next_start", "run_rows"
    )


def _collapse_runs_in_window(
    series: DataFrame, window: WindowSpec, instant: str, value: str
) -> DataFrame:
    """Return the first row of each run in a window, with ``_piece_no``, ``run_rows`` and ``next_start``."""
    return (
        series.withColumns(
            {
                "_place": F.row_number().over(window),
                "_end": F.count("*").over(window.rowsBetween(*ALL_ROWS)) + 1,
                "_repeats": F.col(value).eqNullSafe(F.lag(value).over(window)),
            }
        )
        .filter(~F.col("_repeats"))
        .withColumns(
            {
                "_piece_no": F.row_number().over(window),
                "run_rows": F.coalesce(F.lead("_place").over(window), "_end")
                - F.col("_place"),
                "next_start": F.lead(instant).over(window),
            }
        )
    )
