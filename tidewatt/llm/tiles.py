"""Skew-aware cogroup that splits large groups into tiles to limit each task's input from both sides."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.operators.skew import lookup_join
from tidewatt.workspace import materialize


@dataclass(frozen=True)
class CogroupSide:
    """One input to a tiled cogroup, keyed by its ``group`` column.

    ``limit`` is the approximate row count per tile, or the total ``weight`` if one is given. Larger groups
    are sliced by a hash of ``spread_by``, which keeps the slices deterministic across task retries.
    Without a limit, every tile receives the whole group.
    """

    rows: DataFrame
    limit: int | None
    spread_by: Sequence[Column | str]
    weight: Column | None = None

    def slices_per_group(self, output_column: str) -> DataFrame:
        group_size = F.count("*") if self.weight is None else F.sum(self.weight)
        n_slices = (
            F.lit(1)
            if self.limit is None
            else F.greatest(F.ceil(group_size / self.limit), F.lit(1))
        )
        return self.rows.groupBy("group").agg(
            n_slices.cast("long").alias(output_column)
        )


def cogroup_in_tiles(
    left: CogroupSide,
    right: CogroupSide,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile, covering every pair of left and right rows in a group exactly once.

    A group within both limits forms a single tile. A larger group is split into the cross product of its
    left and right slices, which is distributed across tasks. Either table in a tile may be empty.
    """
    grid = materialize(
        left.slices_per_group("_rows").join(right.slices_per_group("_columns"), "group")
    )

    def group_by_tile(side: CogroupSide, split_axis: str, replicate_axis: str):
        salted = side.rows.withColumn("_spread", F.xxhash64(*side.spread_by))
        return (
            lookup_join(salted, grid, "group", spread_by="_spread")
            .withColumn(split_axis, F.pmod("_spread", split_axis))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            .select(
                [
                    F.col(name).alias(name)
                    for name in (*side.rows.columns, "_rows", "_columns")
                ]
            )
            .groupBy("group", "_rows", "_columns")
        )

    tiles = group_by_tile(left, "_rows", "_columns").cogroup(
        group_by_tile(right, "_columns", "_rows")
    )
    return tiles.applyInArrow(
        lambda left_rows, right_rows: compare(left_rows, right_rows), schema
    )
