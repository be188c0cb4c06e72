"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.workspace import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, the 1-based row number ordered by ``order_by``, which must have no ties.

    The sort distributes rows evenly across partitions regardless of their values. It is checkpointed
    so the partitions cannot change after being counted. Only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offsets_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    position = F.get(offsets_array, partition_id) + F.col("_id") % (1 << _ROW_BITS)
    return sorted_df.withColumn("position", position).drop("_id")
