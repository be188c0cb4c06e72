"""Skew-aware joins and aggregations for data where a few keys hold most of the rows."""

import math
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.workspace import materialize

ROWS_PER_TASK = 100_000

# Sorting this many Bronze rows in one task uses about 300 MB.
MAX_SORTED_ROWS = 1_000_000

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum salt buckets per group. Having more buckets than tasks adds no parallelism.
MAX_PARTS = 100_000

# Caps the broadcast list of salted groups. Any group beyond the cap has under 1/10,000 of all rows
# and is joined in full without salting.
MAX_SPLIT_GROUPS = 10_000

# Sampling this many rows per full task estimates a group's size to within about 10%.
_SAMPLES_PER_TASK = 100

# Spark's default shuffle bypass-merge threshold. Shuffles with up to this many partitions are
# written directly to disk, while wider ones are buffered.
_UNBUFFERED_PARTITIONS = 200


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner-join ``rows`` to ``summary``, which has one row per group and its row count in ``size``.

    Groups larger than ``rows_per_task`` are salted with a hash of ``spread_by``, and only their
    summary rows are replicated. The salt is deterministic, so a retried task sends each row to the
    same partition. The join is null-safe: null keys match each other.
    """
    summary = materialize(summary)
    group_hash = F.xxhash64(*keys).alias("_group")
    skewed_groups = F.broadcast(
        summary.filter(F.col(size) > rows_per_task)
        .groupBy(group_hash)
        .agg(
            F.least(F.ceil(F.max(size) / rows_per_task), F.lit(MAX_PARTS)).alias(
                "_parts"
            )
        )
        .orderBy(F.desc("_parts"), "_group")
        .limit(MAX_SPLIT_GROUPS)
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    left, right = (
        df.select("*", group_hash)
        .join(skewed_groups, "_group", "left")
        .withColumn("_salt", salt)
        .select(*df.columns, F.struct(*keys, "_salt").alias("_salted_key"))
        for df, salt in (
            (rows, F.pmod(F.xxhash64(spread_by), num_buckets)),
            (summary, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        )
    )
    return left.join(right.drop(*keys), "_salted_key").drop("_salted_key")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per ``key``, such as feeds keyed by source.

    Measures the table and broadcasts it if it is small enough. Otherwise uses ``salted_lookup_join``.
    """
    if is_broadcastable(table, max_broadcast_bytes):
        return rows.join(F.broadcast(table), key, how)
    return salted_lookup_join(rows, table, key, how, spread_by=spread_by)


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Count the rows per key, then run a ``salted_join`` to a lookup table with one row per ``key``."""
    summary = rows.groupBy(key).agg(F.count("*").alias("_rows")).join(table, key, how)
    return salted_join(rows, summary, [key], size="_rows", spread_by=spread_by).drop(
        "_rows"
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[Column | str],
    compute: Callable[[DataFrame, bool], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Union ``compute(rows, False)`` on groups that fit in a task with ``compute(rows, True)`` on hot
    groups. Hot groups are detected by sampling, so both paths must produce the same result.
    """
    _, hot_key_hashes = _sample_groups(rows, keys, rows_per_task)
    return _compute_hot_groups_separately(rows, keys, hot_key_hashes, compute)


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    sample_from: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Run ``rows.groupBy(*keys).agg(*aggregates)`` for sort-based aggregates, such as a struct's max.

    Spark sorts a task's entire input, which is at least one Parquet row group. Inputs larger than
    ``max_sorted_rows`` are therefore repartitioned first, with the partition count based on their size,
    and only hot keys are aggregated map-side. Triggers a job to sample the keys unless ``rows`` is a
    stream. If ``rows`` has an expensive filter, pass the unfiltered DataFrame as ``sample_from``.
    """
    source_df = rows if sample_from is None else sample_from
    row_count, hot_key_hashes = (
        (0, [])
        if rows.isStreaming or not keys
        else _sample_groups(source_df, keys, rows_per_task)
    )
    if row_count <= max_sorted_rows:
        return rows.groupBy(*keys).agg(*aggregates)

    def aggregate(df: DataFrame, is_hot: bool) -> DataFrame:
        input_df = (
            df
            if is_hot
            else repartition_for_sort(
                df, keys, row_count, rows_per_task, max_sorted_rows
            )
        )
        return input_df.groupBy(*keys).agg(*aggregates)

    return _compute_hot_groups_separately(rows, keys, hot_key_hashes, aggregate)


def repartition_for_sort(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: float,
    rows_per_task: int = ROWS_PER_TASK,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Repartition by ``keys`` for a sort of ``row_count`` rows, unless they fit in a single task."""
    if row_count <= max_sorted_rows:
        return rows
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        min(math.ceil(row_count / rows_per_task), _UNBUFFERED_PARTITIONS),
        math.ceil(row_count / max_sorted_rows),
    )
    return rows.repartition(num_partitions, *keys)


def _sample_groups(
    rows: DataFrame, keys: Sequence[Column | str], rows_per_task: int
) -> tuple[float, list[int]]:
    """Return the estimated row count and the key hashes of groups estimated to exceed ``rows_per_task``."""
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sizes = (
        rows.sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("group"))
        .rollup("group")
        .count()
    )
    # Hashes are never null, so the null group is the rollup's grand total.
    total_and_hot_groups = sizes.filter(
        F.isnull("group") | (F.col("count") > fraction * rows_per_task)
    )
    counts = dict(
        total_and_hot_groups.orderBy(F.desc("count")).take(MAX_SPLIT_GROUPS + 1)
    )
    return counts.pop(None, 0) / fraction, list(counts)


def _compute_hot_groups_separately(
    rows: DataFrame,
    keys: Sequence[Column | str],
    hot_key_hashes: list[int],
    compute: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    if not hot_key_hashes:
        return compute(rows, False)
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    return compute(rows.filter(~is_hot), False).unionByName(
        compute(rows.filter(is_hot), True)
    )


def is_broadcastable(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``table`` is at most ``max_bytes`` as uncompressed JSON. Triggers a Spark job."""
    (size_bytes,) = table.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    return size_bytes <= max_bytes
