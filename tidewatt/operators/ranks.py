"""Exact percentiles and medians of groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.functions.measures import magnitude_bin
from tidewatt.functions.times import floor_div
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.sequences import ALL_ROWS, CUMULATIVE_ROWS

Rank = Callable[[Column], Column]
"""Maps a group's row count to a 1-based rank in ascending order."""


def nearest_rank(percentile: int) -> Rank:
    """Return a function that computes ``ceil(percentile / 100 * n)`` using integer arithmetic."""
    return lambda count: floor_div(count * percentile + 99, 100)


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct value of ``value_col`` per group."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))


def values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    value_bin: Column,
    ranks: Mapping[str, Rank],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``row_count``, the value at each rank and the sums of ``totals`` per ``value_counts`` group.

    ``value_bin`` must be non-decreasing in ``value_col``. A histogram locates the bin that contains
    each rank, and only the values in that bin are sorted.
    """
    totals = totals or {}
    # The join implies this filter. Applying it to both sides lets Spark compute the counts only once.
    counts = require_non_null(counts.withColumn("_bin", value_bin), "_bin")
    histogram = counts.groupBy(*keys, "_bin").agg(
        F.sum("occurrences").alias("_in_bin"),
        *(F.sum(expr).alias(name) for name, expr in totals.items())
    )
    bin_window = Window.partitionBy(*keys).orderBy("_bin")
    bin_count = F.col("_in_bin")
    target_bins = (
        histogram.withColumns(
            {
                "row_count": F.sum(bin_count).over(bin_window.rowsBetween(*ALL_ROWS)),
                "_below": F.sum(bin_count).over(
                    bin_window.rowsBetween(*CUMULATIVE_ROWS)
                )
                - bin_count,
                **{
                    name: F.sum(name).over(bin_window.rowsBetween(*ALL_ROWS))
                    for name in totals
                },
            }
        )
        .withColumns(
            {
                name: rank_fn(F.col("row_count")) - F.col("_below")
                for name, rank_fn in ranks.items()
            }
        )
        .filter(reduce(or_, (F.col(name).between(1, bin_count) for name in ranks)))
    )

    value_window = (
        Window.partitionBy(*keys, "_bin")
        .orderBy(value_col)
        .rowsBetween(*CUMULATIVE_ROWS)
    )
    last_rank = F.col("_last_place")
    first_rank = last_rank - F.col("occurrences") + 1
    rank_aggs = [
        F.min(
            F.when(F.col(name).between(first_rank, last_rank), F.col(value_col))
        ).alias(name)
        for name in ranks
    ]
    return (
        counts.join(target_bins, [*keys, "_bin"])
        .withColumn("_last_place", F.sum("occurrences").over(value_window))
        .groupBy(*keys)
        .agg(
            F.max("row_count").alias("row_count"),
            *rank_aggs,
            *(F.max(name).alias(name) for name in totals)
        )
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and median, averaging the two middle values for even counts."""
    middle_ranks = {
        "_lower": nearest_rank(50),
        "_upper": lambda count: floor_div(count, 2) + 1,
    }
    middle_values = values_at_ranks(
        value_counts(df, keys, value_col),
        keys,
        value_col,
        magnitude_bin(F.col(value_col)),
        middle_ranks,
    )
    return middle_values.select(
        *keys,
        "row_count",
        (F.col("_lower") / 2 + F.col("_upper") / 2).alias(output_col)
    )
