"""Approximate nearest neighbour search by inner product over balanced posting lists (Chen et al., 2021).

Centroids are fitted by balanced clustering of a bounded sample, and the centroid graph is the only index
structure that tasks keep in memory. Each vector is assigned to its nearest posting list, and vectors near
a cluster boundary are replicated to several. A query probes the lists whose centroid distance is within
a given ratio of its nearest centroid distance. The ratio is tuned against brute-force search on a sample
of the queries.

Null vectors, zero vectors, vectors with a null or non-finite component, and rows with a null id are
ignored. Shorter vectors are zero-padded. Each query's results are deduplicated by id, keeping the highest
score, and exclude the query's own id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.llm.arrays import columns_to_numpy, list_array, rank_in_run, run_bounds
from tidewatt.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tidewatt.llm.tiles import CogroupSide, cogroup_in_tiles
from tidewatt.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from tidewatt.workspace import materialize

# Minimum number of posting lists probed per query, even if the query coincides with a centroid.
MIN_LISTS = 8

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SCORES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a nearest neighbour index.

    One centroid is fitted per ``list_size`` rows, up to ``max_lists``, from ``sample_size`` sampled vectors.
    Each vector is assigned to up to ``max_replicas`` posting lists within ``boundary_ratio`` times its
    nearest centroid distance. Each task processes about ``rows_per_task`` postings, and oversized lists
    are split evenly.
    """

    list_size: int = 128
    max_lists: int = 16_384
    sample_size: int = 65_536
    max_replicas: int = 4
    boundary_ratio: float = 1.1
    rows_per_task: int = 50_000


@dataclass(frozen=True)
class NeighbourIndex:
    """Inverted index for approximate nearest neighbour search.

    ``postings`` has one row per vector and ``group`` of posting lists. Its ``lists`` column holds the
    vector's list ids within that group.
    """

    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    lists_per_group: int
    rows_per_task: int


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index ``embeddings``, tune the probe ratio for the target ``recall``, and run ``search``."""
    index = build_index(embeddings, settings)
    ratio, _ = tune_ratio(index, queries, k, recall)
    return search(index, queries, k, ratio)


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> NeighbourIndex:
    """Build an index over all rows with a valid ``vec_id`` and ``embedding``."""
    vectors = _filter_valid_embeddings(embeddings)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    n_vectors, dim, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()

    def project_to_sphere(rows: pa.Array) -> np.ndarray:
        # Add a dimension to equalize the norms, so the nearest vector has the largest inner product.
        scaled = to_matrix(rows, dim) / max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    centroids = np.ones((1, 2))
    if n_vectors:
        distinct_df = (
            vectors.select("embedding").distinct().orderBy(F.xxhash64("embedding"))
        )
        sample = project_to_sphere(
            distinct_df.limit(settings.sample_size).toArrow()["embedding"]
        )
        centroids = fit_balanced_centroids(
            sample,
            min(-(-n_vectors // settings.list_size), settings.max_lists, len(sample)),
        )
    graph = CentroidGraph.build(centroids)
    lists_per_group = max(
        1,
        len(centroids)
        * settings.rows_per_task
        // max(n_vectors * settings.max_replicas, 1),
    )

    def assign_lists(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row_idx, list_ids, distances = graph.search(
            project_to_sphere(rows), 2 * settings.max_replicas
        )
        min_distances = distances[run_bounds(row_idx)[:-1]][row_idx]
        mask = (rank_in_run(row_idx) < settings.max_replicas) & (
            distances <= settings.boundary_ratio * min_distances
        )
        return row_idx[mask], list_ids[mask]

    postings = materialize(_route_to_groups(vectors, assign_lists, lists_per_group))
    return NeighbourIndex(
        vectors, postings, graph, lists_per_group, settings.rows_per_task
    )


def search(
    index: NeighbourIndex, queries: DataFrame, k: int, ratio: float
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact inner product ``score``. Ties go to the smaller id.
    """
    graph = index.graph
    probes = _route_to_groups(
        _filter_valid_embeddings(queries),
        lambda rows: _select_probe_lists(graph, rows, ratio),
        index.lists_per_group,
    )
    # Identical vectors tie, so keep only their k smallest ids, plus one in case the query's own is among them.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("group", "embedding").orderBy("vec_id")
    )
    postings = (
        index.postings.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    candidates = cogroup_in_tiles(
        CogroupSide(materialize(probes), index.rows_per_task // 5 + 1, ["vec_id"]),
        CogroupSide(postings, 2 * index.rows_per_task, ["vec_id"]),
        lambda *tile: _search_lists(*tile, k),
        _SEARCH_RESULT_SCHEMA,
    )
    return _select_top_k(candidates, k)


def brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Compute exact ``search`` results for a small table of valid queries in one scan of all vectors."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKAccumulator(queries, batch, k)
            top_k.compare(np.arange(len(queries)), np.arange(len(batch)))
            yield from top_k.table().to_batches()

    return _select_top_k(
        _filter_valid_embeddings(vectors).mapInArrow(
            search_partition, _SEARCH_RESULT_SCHEMA
        ),
        k,
    )


def tune_ratio(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> tuple[float, float]:
    """Return the smallest ratio that reaches ``recall`` on ``sample_size`` queries, and its measured recall."""
    sample = (
        _filter_valid_embeddings(queries)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )
    ground_truth = F.broadcast(
        brute_force_search(index.vectors, sample, k).select("query_id", "vec_id")
    )
    true_postings_df = index.postings.join(ground_truth, "vec_id").select(
        "query_id", "vec_id", F.explode("lists").alias("list")
    )
    true_postings = (
        true_postings_df.distinct()
        .toArrow()
        .sort_by([("query_id", "ascending"), ("vec_id", "ascending")])
    )
    if not len(true_postings):
        return np.inf, 1.0
    query_ids, vec_ids, list_ids = columns_to_numpy(
        true_postings, "query_id", "vec_id", "list"
    )
    query_idx = np.searchsorted(sample["vec_id"].to_numpy(), query_ids)
    pair_starts = run_bounds(query_ids, vec_ids)[:-1]

    def measure_recall(ratio: float) -> float:
        is_probed = np.zeros((len(sample), len(index.graph.centroids)), dtype=bool)
        is_probed[_select_probe_lists(index.graph, sample["embedding"], ratio)] = True
        return float(
            np.logical_or.reduceat(is_probed[query_idx, list_ids], pair_starts).mean()
        )

    # Binary search on the inverse ratio, between 0 (probe every list) and 1.
    low, high = 0.0, 1.0
    while high - low > 1e-3:
        mid = (low + high) / 2
        low, high = (mid, high) if measure_recall(1 / mid) >= recall else (low, mid)
    ratio = 1 / low if low else np.inf
    return ratio, measure_recall(ratio)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(is_valid_vector() & F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _select_probe_lists(
    graph: CentroidGraph, queries: pa.Array, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    unit_queries = np.pad(
        normalize_rows(to_matrix(queries, graph.centroids.shape[1] - 1)),
        ((0, 0), (0, 1)),
    )
    return graph.search(unit_queries, MIN_LISTS, ratio)[:2]


def _route_to_groups(
    vectors: DataFrame, assign_lists, lists_per_group: int
) -> DataFrame:
    """Replicate each row to every group containing one of its posting lists. Adjacent lists share a group."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, 512)
            for batch in batches
            for start in range(0, len(batch), 512)
        ):
            row_idx, list_ids = assign_lists(rows["embedding"])
            list_ids = list_ids[np.lexsort((list_ids, row_idx))]
            bounds = run_bounds(row_idx, list_ids // lists_per_group)
            yield (
                rows.take(row_idx[bounds[:-1]])
                .append_column(
                    "group", pa.array(list_ids[bounds[:-1]] // lists_per_group)
                )
                .append_column("lists", list_array(bounds, list_ids.astype(np.int32)))
            )

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(
        route_batches,
        f"vec_id long, embedding {embedding_type}, group long, lists array<int>",
    )


def _search_lists(probes: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    top_k = _TopKAccumulator(probes, postings, k)
    postings_by_list = _rows_by_list(postings)
    for list_id, query_idx in _rows_by_list(probes).items():
        if list_id in postings_by_list:
            top_k.compare(query_idx, postings_by_list[list_id])
    return top_k.table()


def _rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    row_idx = lists.value_parent_indices().to_numpy()[order]
    return {
        list_ids[order[start]]: row_idx[start:stop]
        for start, stop in pairwise(run_bounds(list_ids[order]))
    }


class _TopKAccumulator:
    """Track the top ``k`` vectors for each query.

    Candidates are prefiltered by matrix multiplication, then rescored with a sequential sum so that a
    pair gets the same score in every task.
    """

    def __init__(
        self, queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
    ) -> None:
        self._k = k
        self._query_ids = queries["vec_id"].to_numpy()
        self._ids = vectors["vec_id"].to_numpy()
        self._vectors = to_matrix(vectors["embedding"])
        self._queries = to_matrix(queries["embedding"], self._vectors.shape[1])
        score_bound = np.abs(self._queries).sum(axis=1) * np.abs(self._vectors).max(
            initial=0
        )
        self._tolerance = 1e-12 * score_bound
        self._floor = np.full(len(queries), -np.inf)
        self._kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        start = 0
        while start < len(vector_idx):
            # Start with small blocks to raise the score threshold before processing larger ones.
            block = vector_idx[
                start : start
                + min(
                    start + 2 * self._k, _SCORES_PER_BATCH // (len(query_idx) + 1) + 1
                )
            ]
            scores = self._queries[query_idx] @ self._vectors[block].T
            rows, columns = np.nonzero(
                scores >= (self._floor - self._tolerance)[query_idx, None]
            )
            self._pending.append((query_idx[rows], block[columns]))
            if sum(len(rows) for rows, _ in self._pending) > self._k * len(self._floor):
                self._settle()
            start += len(block)

    def table(self) -> pa.Table:
        self._settle()
        query_idx, vector_idx, scores = self._kept
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._ids[vector_idx],
                "score": scores,
            }
        )

    def _settle(self) -> None:
        candidates = [self._kept]
        for query_idx, vector_idx in self._pending:
            mask = self._query_ids[query_idx] != self._ids[vector_idx]
            candidates.append(
                (
                    query_idx[mask],
                    vector_idx[mask],
                    self._scores(query_idx[mask], vector_idx[mask]),
                )
            )
        query_idx, vector_idx, scores = (
            np.concatenate(column) for column in zip(*candidates)
        )
        order = np.lexsort((-scores, self._ids[vector_idx], query_idx))
        order = order[run_bounds(query_idx[order], self._ids[vector_idx[order]])[:-1]]
        order = order[np.lexsort((-scores[order], query_idx[order]))]
        rank = rank_in_run(query_idx[order])
        kth_idx = order[rank == self._k - 1]
        order = order[rank < self._k]
        self._floor[query_idx[kth_idx]] = scores[kth_idx]
        self._kept, self._pending = (
            query_idx[order],
            vector_idx[order],
            scores[order],
        ), []

    def _scores(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(query_idx))
        for chunk in (
            slice(start, start + 2048) for start in range(0, len(query_idx), 2048)
        ):
            scores[chunk] = np.cumsum(
                self._queries[query_idx[chunk]] * self._vectors[vector_idx[chunk]],
                axis=1,
            )[:, -1]
        return scores


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
