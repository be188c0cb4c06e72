"""Tests for SimHash grouping, the covering code and their helpers against an all-pairs reference."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_documents,
    collect_sorted,
    generate_words,
)
from tests.llm.graphs import reference_component_ids
from tidewatt.llm import components, jobs, simhash
from tidewatt.llm.components import connected_components
from tidewatt.llm.covering_code import CodewordEnumerator, nearest_codewords, syndromes
from tidewatt.llm.tiles import CogroupSide, cogroup_in_tiles
from tidewatt.operators.skew import lookup_join


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_hamming_groups(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, dtype=np.uint64)
    return reference_component_ids(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def test_fingerprints_and_groups_match_reference(spark, tmp_path):
    base_words = generate_words(1, 400)
    texts = [
        " ".join(
            [*base_words[: 3 * n], *generate_words(n, n % 9), *base_words[3 * n :]]
        )
        for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        "Ä b",
        "ä b",
        *(" ".join(generate_words(n, n)) for n in range(2, 30)),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    rows = collect_sorted(jobs.simhash_groups(spark, write_documents(tmp_path, texts)))
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_hamming_groups(
        fingerprints, 4
    )


@pytest.mark.parametrize("distance", [0, 3, 4, 5])
def test_linked_groups_match_reference_for_any_split_of_bit_flips_across_halves(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    for low_flips, high_flips in [
        (low, high) for low in range(7) for high in range(7 - low)
    ] * 12:
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(32), low_flips) + rng.sample(
            range(32, 64), high_flips
        )
        fingerprints |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(300)
    }
    nodes = np.sort(np.array(list(fingerprints), dtype=np.uint64).view(np.int64))
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame(pa.table({"node": nodes})), distance, 20_000
    )
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=bool)
    for edge in edges_df.collect():
        adjacency[tuple(np.searchsorted(nodes, edge))] = True
    assert reference_component_ids(adjacency | adjacency.T) == reference_hamming_groups(
        nodes.view(np.uint64), distance
    )


def test_covering_radius_is_one_and_enumerator_returns_only_nearby_codewords():
    words = np.random.default_rng(0).integers(0, 2**32, 2000, dtype=np.uint32)
    codewords = nearest_codewords(words)
    assert (
        not syndromes(codewords).any()
        and np.bitwise_count(codewords ^ words).max() == 1
    )
    word_indices, neighbours = CodewordEnumerator(3).around(words[:50])
    assert (
        not syndromes(neighbours).any()
        and np.bitwise_count(neighbours ^ words[word_indices]).max() == 3
    )


def test_dedup_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    texts = ["a b c", "a b c", "A B C", "a b c", "other words", None, " "]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, texts, [3, 3, 8, None, None, 5, 6])
    )
    assert collect_sorted(deduplicated_df) == [
        (3, "a b c"),
        (5, None),
        (None, "other words"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_connected_components_on_long_chain_and_star_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        components,
        "lookup_join",
        partial(lookup_join, max_broadcast_bytes=broadcast_bytes),
    )
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    assert sorted(roots) == [(n, 0) for n in range(1, 100)] + [
        (n, 1000) for n in (*range(1001, 1300), 5000)
    ]


def test_tiles_split_skewed_group_and_cover_each_pair_once(spark):
    skewed_df = spark.range(900).selectExpr(
        "id", "IF(id < 600, 0, id % 30 + 1) AS group"
    )

    def count_tile_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"left": [len(left)], "right": [len(right)]})

    tiles_df = cogroup_in_tiles(
        CogroupSide(skewed_df, 100, ["id"]),
        CogroupSide(skewed_df, 200, ["id"]),
        count_tile_rows,
        "left long, right long",
    )
    left_counts, right_counts = np.array(tiles_df.collect()).T
    assert left_counts @ right_counts == 600**2 + 30 * 10**2
    assert left_counts.max() < 150 and right_counts.max() < 260
