"""As-of join, which Spark does not provide natively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.operators.sequences import timestamp_block, with_preceding_max


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    as_of_time: Column,
    right_time_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before ``as_of_time``.

    The right columns are null if there is no match. Both sides are unioned into one ordered series,
    so the cost scales with the sum of their sizes and no row pairs are generated.
    """
    right_cols = [
        right_time_col,
        *(name for name in right.columns if name not in (*keys, right_time_col)),
    ]
    tagged_left = left.withColumns({"_at": as_of_time, "_is_left": F.lit(True)})
    tagged_right = right.select(
        *keys,
        F.col(right_time_col).alias("_at"),
        F.lit(False).alias("_is_left"),
        F.struct(*right_cols).alias("_answer"),
    )
    matched = with_preceding_max(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True),
        "_match",
        F.col("_answer"),
        keys=keys,
        order_by=["_at", "_is_left"],
        block=timestamp_block("_at"),
        where=F.col("_is_left"),
    )
    return matched.select(*left.columns, "_match.*")
