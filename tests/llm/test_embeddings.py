"""Test nearest-neighbour search and near-duplicate detection against brute-force matrix products."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_embeddings_df, collect_sorted
from tests.llm.graphs import reference_component_ids
from tidewatt.llm import jobs, neighbours
from tidewatt.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tidewatt.llm.cover_tree import CoverTree, find_candidate_pairs
from tidewatt.llm.embedding_dedup import near_duplicate_vectors
from tidewatt.llm.vectors import chord_distance, normalize_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_clustered_vectors(
    n_vectors: int, n_clusters: int, noise_std: float, width: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(n_vectors)
    centres = rng.normal(size=(n_clusters, width))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    points = (centres + noise_std * rng.normal(size=centres.shape)) * rng.uniform(
        0.7, 1.5, (n_vectors, 1)
    )
    return points.astype(np.float32).astype(float)


def measure_recall(rows, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k, and assert that each query's results are correctly scored and ranked."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        query_results = sorted(row[1:] for row in rows if row.query_id == query_id)
        ids = [vec_id for _, vec_id, _ in query_results]
        assert query_results == [
            (rank, i, scores[i])
            for rank, i in enumerate(sorted(ids, key=lambda i: (-scores[i], i)), 1)
        ]
        assert len(set(ids) - {query_id}) == k
        scores[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-scores, kind="stable")[:k], ids).mean())
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, data_root):
    sf_dir = data_root / "sf0.1"
    vectors = np.array(
        pq.read_table(sf_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        measure_recall(
            jobs.nearest_embeddings(spark, str(sf_dir)).collect(), vectors, 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_split_posting_lists_and_duplicates(spark):
    vectors = make_clustered_vectors(3000, 40, 0.4)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors.tolist())
    index = neighbours.build_index(
        embeddings_df, neighbours.IndexSettings(list_size=30, rows_per_task=400)
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    ratio, tuned_recall = neighbours.tune_ratio(index, queries_df, 10, recall=0.95)
    assert index.postings.select("vec_id").distinct().count() == len(vectors)
    assert index.postings.selectExpr("sum(size(lists))").first()[0] > len(vectors)
    results = neighbours.search(index, queries_df, 10, ratio).collect()
    assert measure_recall(results, vectors, 10) == pytest.approx(tuned_recall)
    assert tuned_recall >= 0.95
    assert (
        measure_recall(
            neighbours.search(index, queries_df, 10, np.inf).collect(), vectors, 10
        )
        == 1
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 5.0],
        [2.0, -1.0],
        [2.0, -1.0],
        [-3.0],
        [9.0, 9.0],
        *INVALID_EMBEDDINGS,
    ]
    embeddings_df = make_embeddings_df(
        spark, vectors, ids=[0, 2, 1, 1, 3, None, 20, 40, 60, 80, 100, 120]
    )
    result_df = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -3.0),
    ]


def test_centroids_are_balanced_and_graph_search_finds_nearest():
    points = normalize_rows(make_clustered_vectors(6000, 12, 0.8))
    graph = CentroidGraph.build(fit_balanced_centroids(points, 200))
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() <= 2 * 6000 / 200
    assert (graph.search(points, beam=8)[1][::8] == nearest).mean() > 0.98


def test_cover_tree_levels_are_nested_and_halve_their_radii():
    tree = CoverTree(
        normalize_rows(make_clustered_vectors(800, 10, 0.3, width=4)), finest=0.1
    )
    for depth, (level, next_level) in enumerate(zip(tree.levels, tree.levels[1:])):
        centres = tree.points[np.repeat(level.centres, np.diff(level.bounds))]
        assert (
            chord_distance((tree.points[tree.order] * centres).sum(axis=1)).max()
            <= 0.5**depth
        )
        assert set(level.centres) <= set(next_level.centres) and set(
            level.bounds
        ) <= set(next_level.bounds)


@pytest.mark.parametrize(
    "width, min_cosine", [(3, 0.99), (16, 0.93), (16, 0.2), (64, 0.9)]
)
def test_dual_tree_traversal_returns_each_similar_pair_once(width, min_cosine):
    left, right = np.split(
        normalize_rows(make_clustered_vectors(1200, 30, 0.3, width)), [500]
    )
    pairs = sorted(
        pair
        for block in find_candidate_pairs(left, right, min_cosine)
        for pair in zip(*block)
    )
    assert pairs == list(zip(*np.nonzero(left @ right.T >= min_cosine)))


@pytest.mark.parametrize("label, cell_size", [("label", 60), (None, 4096)])
def test_edge_counts_and_components_match_brute_force(spark, label, cell_size):
    vectors = make_clustered_vectors(1200, 25, 0.3)
    vectors[::3] = vectors[0]
    labels = np.arange(len(vectors)) % 7 // 5
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        (labels[:, None] == labels) | (label is None)
    )
    embeddings_df = make_embeddings_df(spark, vectors.tolist(), labels.tolist())
    expected = [
        (i, adjacency[i].sum() - 1, root_id, i == root_id)
        for i, root_id in enumerate(reference_component_ids(adjacency))
    ]
    assert (
        collect_sorted(near_duplicate_vectors(embeddings_df, 0.93, label, cell_size))
        == expected
    )


def test_invalid_vectors_null_labels_and_mismatched_dimensions_have_no_duplicates(
    spark,
):
    vectors = [
        [1.0, 1.0],
        [1.0, 1.0],
        [2.0, 2.1],
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
        *INVALID_EMBEDDINGS * 2,
    ]
    ids = [1, 1, None, *range(3, len(vectors))]
    rows = collect_sorted(
        near_duplicate_vectors(
            make_embeddings_df(spark, vectors, [0, 0, 0, None, None] + [0] * 13, ids)
        )
    )
    assert rows == [(1, 2, 1, True)] * 2 + [(i, 0, i, True) for i in ids[3:]] + [
        (None, 2, 1, False)
    ]
