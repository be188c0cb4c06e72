"""SimHash near-duplicate detection using an exact Hamming distance join on covering code anchor points.

Each binary word has a nearest anchor within the covering radius. Any word within ``t`` bits of it is
therefore within the radius plus ``t`` of that anchor. The build side of the join assigns each word to its
nearest anchor, the probe side replicates each word to all anchors within the extended radius, and the
two sides are compared per anchor (Afrati et al., 2012).

A code over all 64 bits would replicate a fingerprint to about 130,000 anchors for a distance of 4, so the
code is applied to each half instead. Fingerprints within 4 bits differ by at most 2 in the low half or by
at most 1 in the high half, which takes 188 probes and still finds every matching pair.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatt.llm.arrays import (
    lengths_to_offsets,
    columns_to_numpy,
    list_array,
    concat_ranges,
    run_bounds,
    slice_by_size,
)
from tidewatt.llm.components import SpanningForest, with_component_id
from tidewatt.llm.covering_code import (
    COVERING_RADIUS,
    WORD_BITS,
    CodewordEnumerator,
    nearest_codewords,
)
from tidewatt.llm.texts import TextBatch, document_key, join_words, map_text_batches
from tidewatt.llm.tiles import CogroupSide, cogroup_in_tiles
from tidewatt.operators.skew import salted_join
from tidewatt.workspace import materialize

HASH_SEED = 42

# Larger distances would replicate each fingerprint to thousands of anchors.
MAX_DISTANCE = 7

_FINGERPRINT_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 1_000_000


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. ASCII
    letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_simhash(texts: TextBatch) -> pa.Array:
        words = texts.lower().words()
        joined_text = join_words(words.spellings(), np.array([0, len(words)]))[
            0
        ].as_py()
        word_starts = lengths_to_offsets(words.ends - words.starts + 1)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
        shingle_ends = shingle_starts + np.repeat(
            np.minimum(word_counts, shingle_words), shingle_counts
        )
        spans = zip(
            word_starts[shingle_starts].tolist(),
            (word_starts[shingle_ends] - 1).tolist(),
        )
        hashes = np.array(
            [
                xxh64_intdigest(joined_text[start:end], HASH_SEED)
                for start, end in spans
            ],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts = np.array(
            [
                bits[a:b].sum(axis=0, dtype=np.uint32)
                for a, b in pairwise(lengths_to_offsets(shingle_counts))
            ]
        )
        return pa.array(
            np.packbits(bit_counts > shingle_counts[:, None] // 2).view("<i8")
        )

    return map_text_batches(lambda: compute_simhash, "long", text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    probes_per_task: int = 2_000_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and the ``document_key`` columns for
    each row. Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the component. Null texts and texts without words all
    match each other. ``kept`` is true for the first document of each component in ``document_key``
    order, including all duplicate rows of that document.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    fingerprinted = materialize(
        documents.select(
            "doc_id", *document_key(), fingerprint("text", shingle_words).alias("node")
        )
    )
    first_document = F.min(F.struct("doc", "variant", "doc_id"))
    nodes = materialize(
        fingerprinted.groupBy("node").agg(
            first_document.alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = link_fingerprints(nodes.select("node"), max_distance, probes_per_task)
    components = with_component_id(nodes, edges).select(
        "node", "copies", F.col("component_id").alias("first")
    )
    return salted_join(
        fingerprinted, components, ["node"], size="copies", spread_by="doc"
    ).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        F.expr("doc = first.doc AND variant = first.variant").alias("kept"),
        "doc",
        "variant",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    Rows with the same ID and text count as one document, and any one of them may be returned.
    """
    representatives = near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("kept")
    # Duplicate rows are reduced map-side, and the join reuses the deduplication shuffle's partitioning.
    deduplicated = documents.select(
        *document_key(), F.struct("*").alias("row")
    ).dropDuplicates(["doc", "variant"])
    return deduplicated.join(
        representatives.select("doc", "variant").distinct(),
        ["doc", "variant"],
        "left_semi",
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, probes_per_task: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect distinct near-duplicate fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    Anchors are hashed into groups, and each group's probes are shuffled together as arrays. Oversized
    groups are split into tiles. Each tile returns a spanning forest rather than all matching pairs.
    """
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    enumerators = [
        CodewordEnumerator(COVERING_RADIUS + threshold)
        for threshold in thresholds
        if threshold >= 0
    ]
    probes_per_node = sum(enumerator.mean_size for enumerator in enumerators)
    n_groups = int(1.25 * fingerprints.count() * probes_per_node / probes_per_task) + 1

    def find_nearest_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(words)), nearest_codewords(words)

    def make_side(anchor_fns: list, limit: int) -> CogroupSide:
        schema = "group long, anchors array<int>, nodes array<long>"
        df = fingerprints.mapInArrow(
            lambda batches: _assign_anchor_groups(batches, anchor_fns, n_groups), schema
        )
        return CogroupSide(df, limit, [F.get("nodes", 0)], F.size("nodes"))

    build_side = make_side(
        [find_nearest_anchors] * len(enumerators),
        int(4 * probes_per_task / probes_per_node) + 1,
    )
    probe_side = make_side(
        [enumerator.around for enumerator in enumerators], probes_per_task
    )
    return cogroup_in_tiles(
        build_side,
        probe_side,
        lambda *tile: _link_group(*tile, max_distance),
        "node long, other long",
    )


def _assign_anchor_groups(
    batches: Iterator[pa.RecordBatch], anchor_fns: list, n_groups: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            (nodes,) = columns_to_numpy(
                batch.slice(start, _FINGERPRINT_BATCH_SIZE), "node"
            )
            for half, anchor_fn in enumerate(anchor_fns):
                node_indices, anchors = anchor_fn(
                    (nodes >> WORD_BITS * half).astype(np.uint32)
                )
                # Flipping bit 1 yields a non-codeword, so anchors from the two halves cannot collide.
                anchors = anchors ^ np.uint32(2 * half)
                group_ids = (
                    (anchors * np.uint64(0x9E3779B97F4A7C15) >> 32) % n_groups
                ).astype(np.min_scalar_type(n_groups))
                order = np.argsort(group_ids, kind="stable")
                bounds = run_bounds(group_ids[order])
                yield pa.record_batch(
                    {
                        "group": group_ids[order[bounds[:-1]]].astype(np.int64),
                        "anchors": list_array(bounds, anchors[order].view(np.int32)),
                        "nodes": list_array(bounds, nodes[node_indices[order]]),
                    }
                )


def _link_group(
    build_table: pa.Table, probe_table: pa.Table, max_distance: int
) -> pa.Table:
    build_anchors, build_nodes, probe_anchors, probe_nodes = (
        table[name].combine_chunks().flatten().to_numpy()
        for table in (build_table, probe_table)
        for name in ("anchors", "nodes")
    )
    matched = pc.is_in(probe_anchors, pa.array(build_anchors)).to_numpy(
        zero_copy_only=False
    )
    order = np.argsort(build_anchors)
    build_anchors = build_anchors[order]
    build_nodes = build_nodes[order]
    probe_anchors = probe_anchors[matched]
    probe_nodes = probe_nodes[matched]
    starts = np.searchsorted(build_anchors, probe_anchors)
    counts = np.searchsorted(build_anchors, probe_anchors, side="right") - starts
    forest = SpanningForest(np.concatenate([build_nodes, probe_nodes]))
    for batch in slice_by_size(counts, _PAIR_BATCH_SIZE):
        left = concat_ranges(starts[batch], counts[batch])
        right = np.repeat(np.r_[batch], counts[batch])
        within_distance = (
            np.bitwise_count((build_nodes[left] ^ probe_nodes[right]).view(np.uint64))
            <= max_distance
        )
        forest.link(left[within_distance], len(build_nodes) + right[within_distance])
    return pa.table(list(forest.links()), names=["node", "other"])
