"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Each label's remaining vectors are partitioned into Voronoi
cells around sampled pivots. A vector is assigned to the cell of its nearest pivot (its home cell) and
replicated to each earlier cell whose boundary is within the threshold. Each task traverses the cover
trees of a cell's members and the vectors that probe it, and returns link counts and a spanning forest
instead of every pair. Oversized cells are split into tiles.

Pruning depends on the data: without cluster structure, no metric bound is effective and exact search
is quadratic in the number of vectors per label.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.llm.arrays import lengths_to_offsets, columns_to_numpy, list_array
from tidewatt.llm.components import SpanningForest, with_component_id
from tidewatt.llm.cover_tree import TOLERANCE, find_candidate_pairs
from tidewatt.llm.tiles import CogroupSide, cogroup_in_tiles
from tidewatt.llm.vectors import (
    chord_distance,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from tidewatt.operators.skew import salted_join
from tidewatt.workspace import materialize

# Labels that would need more cells than this get larger cells instead, which are split into tiles.
MAX_CELLS = 2048


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    label_col: str | None = "label",
    cell_size: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest connected id) and ``kept`` for each row.

    Two rows are linked if their cosine similarity is at least ``min_cosine`` and, unless ``label_col``
    is None, they have the same non-null label. Vectors that are null, zero, or contain a null or
    non-finite element are never linked, nor are vectors of different dimensions. Duplicate rows are
    linked to each other. A row with a null id can be linked, but is never ``kept``.
    """
    blocking_key = F.struct(
        F.lit(0) if label_col is None else F.col(label_col).alias("label"),
        F.size("embedding"),
    )
    is_valid = (
        is_valid_vector()
        if label_col is None
        else is_valid_vector() & F.isnotnull(label_col)
    )
    # A 128-bit hash makes collisions between different vectors negligible at any table size.
    content_hash = F.array(
        [F.xxhash64(F.lit(seed), blocking_key, "embedding") for seed in (1, 2)]
    ).alias("content")
    valid_rows = embeddings.filter(is_valid).select(
        "vec_id", "embedding", blocking_key.alias("scope"), content_hash
    )
    distinct_vectors = materialize(
        valid_rows.groupBy("content")
        .agg(
            F.first("scope").alias("scope"),
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = materialize(
        _link_within_cells(
            _assign_to_cells(distinct_vectors, min_cosine, cell_size),
            min_cosine,
            cell_size,
        )
    )
    summary = (
        with_component_id(
            distinct_vectors.select("node", "first_id", "content", "copies"), edges
        )
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "content",
            "copies",
            "component_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    joined = salted_join(
        valid_rows.select("vec_id", "content"),
        summary,
        ["content"],
        size="copies",
        spread_by="vec_id",
    )
    invalid_rows = embeddings.filter(~is_valid).select(
        "vec_id", F.lit(0).cast("long"), "vec_id"
    )
    is_canonical = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return (
        joined.select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumn("kept", is_canonical)
    )


def _assign_to_cells(
    distinct_vectors: DataFrame, min_cosine: float, cell_size: int
) -> DataFrame:
    """Assign each distinct vector a ``home`` cell and the ``cells`` to probe, including its home cell."""
    scopes = distinct_vectors.groupBy("scope").agg(
        F.count("*").alias("size"), F.min("node").alias("group")
    )
    points = materialize(
        salted_join(distinct_vectors, scopes, ["scope"], size="size", spread_by="node")
    )
    sample_modulus = F.greatest(F.lit(cell_size), F.ceil(F.col("size") / MAX_CELLS))
    pivots = points.filter(
        (F.col("node") == F.col("group"))
        | (F.pmod(F.get("content", 0), sample_modulus) == 0)
    )
    max_distance = chord_distance(min_cosine) + TOLERANCE

    def assign_cells(rows: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        pivot_rows = pivot_rows.sort_by("node")
        (cell_ids,) = columns_to_numpy(pivot_rows, "node")
        centres = normalize_rows(to_matrix(pivot_rows["embedding"]))
        cosines = (
            normalize_rows(to_matrix(rows["embedding"], centres.shape[1])) @ centres.T
        )
        home_idx = cosines.argmax(axis=1)
        # The cosine gap divided by the distance between two pivots is the distance to their bisecting plane.
        gaps = cosines.max(axis=1, keepdims=True) - cosines
        should_probe = (
            gaps
            <= max_distance * chord_distance(centres @ centres.T)[home_idx] + TOLERANCE
        )
        should_probe &= np.arange(len(cell_ids)) <= home_idx[:, None]
        probed_cells = list_array(
            lengths_to_offsets(should_probe.sum(axis=1)),
            cell_ids[np.nonzero(should_probe)[1]],
        )
        passthrough = {name: rows[name] for name in ("node", "copies", "embedding")}
        return pa.table(
            passthrough | {"home": cell_ids[home_idx], "cells": probed_cells}
        )

    embedding_type = distinct_vectors.schema["embedding"].dataType.simpleString()
    return materialize(
        cogroup_in_tiles(
            CogroupSide(
                points.select("group", "node", "copies", "embedding"),
                cell_size,
                ["node"],
            ),
            # All of a label's pivots must be in one slice; there are at most about MAX_CELLS of them.
            CogroupSide(pivots.select("group", "node", "embedding"), None, ["node"]),
            assign_cells,
            f"node long, copies long, embedding {embedding_type}, home long, cells array<long>",
        )
    )


def _link_within_cells(
    assignments: DataFrame, min_cosine: float, cell_size: int
) -> DataFrame:
    """Return each linked ``node``, its per-tile root ``other`` (possibly itself) and a partial ``links`` count."""

    def link_tile(members: pa.Table, probes: pa.Table) -> pa.Table:
        nodes, copies, home_cells = columns_to_numpy(
            pa.concat_tables([members, probes], promote_options="default"),
            *metadata_cols,
        )
        link_counts = np.zeros(len(nodes), np.int64)
        forest = SpanningForest(nodes)
        vectors = (
            normalize_rows(to_matrix(table["embedding"])) for table in (members, probes)
        )
        for left, right in find_candidate_pairs(*vectors, min_cosine):
            right = right + len(members)
            # Members also probe their own cell, so drop self-pairs and mirrored duplicates.
            is_unique_pair = (home_cells[left] != home_cells[right]) | (
                nodes[left] < nodes[right]
            )
            left = left[is_unique_pair]
            right = right[is_unique_pair]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            forest.link(left, right)
        return pa.table(
            {"node": nodes, "other": forest.roots(), "links": link_counts}
        ).filter(link_counts > 0)

    metadata_cols = ("node", "copies", "home")
    return cogroup_in_tiles(
        CogroupSide(
            assignments.select(
                F.col("home").alias("group"), "embedding", *metadata_cols
            ),
            2 * cell_size,
            ["node"],
        ),
        CogroupSide(
            assignments.select(
                F.explode("cells").alias("group"), "embedding", *metadata_cols
            ),
            2 * cell_size,
            ["node"],
        ),
        link_tile,
        "node long, other long, links long",
    )
