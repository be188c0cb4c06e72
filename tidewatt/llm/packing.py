"""Pack documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost. With cross-document
attention masked, a piece of ``n`` tokens costs ``n**2``. Pieces are assigned longest first, each to the
best-scoring open sequence where it fits within all three limits.

Pieces are hash-partitioned into shards, so each shard reflects the corpus's length distribution
regardless of skew from sources or duplicates. Partially filled sequences are then repacked across
shards, again in shards of bounded size.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatt.llm.arrays import (
    lengths_to_offsets,
    list_array,
    rank_in_run,
    offsets_to_row_indices,
    struct_array,
)
from tidewatt.llm.chunks import TOKEN_ID_DTYPE, ChunkCache, ids_to_bytes
from tidewatt.llm.texts import TextBatch, map_text_batches
from tidewatt.llm.tokenizer import ChunkTokenizer, read_tokenizer_json
from tidewatt.workspace import materialize

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"

# Number of low bits in a sequence id for its index within the originating shard. The high bits hold the shard id.
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingRule:
    """Sequence capacity limits and the scoring heuristic used to assign pieces to sequences.

    ``max_attention`` defaults to the cost of one full-length piece. ``weights`` apply to tokens,
    documents and attention, each normalized by its capacity. ``residual-norm`` picks the sequence with
    the least weighted residual capacity after assignment, which packs most tightly. ``dot-product``
    picks the one whose residual capacity best aligns with the piece's demand, which balances sequences.
    """

    max_tokens: int = 1024
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    score: Literal["residual-norm", "dot-product"] = "residual-norm"

    def __post_init__(self) -> None:
        if self.capacity().min() < 1 or self.score not in (
            "residual-norm",
            "dot-product",
        ):
            raise ValueError(f"Not a usable packing rule: {self}")

    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention], dtype=float)


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian unsigned
    32-bit integers). Only a document's first piece can be shorter than ``max_tokens``. Null or empty
    text produces one piece containing only ``end_id``. Duplicate rows and rows with a null id are kept.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def make_batch_tokenizer():
        tokenizer = ChunkTokenizer(tokenizer_json)
        cache = ChunkCache(
            lambda chunks: ids_to_bytes(map(tokenizer.encode, chunks)),
            tokenizer.special_strings,
        )
        return lambda texts: _split_token_ids(
            *cache.token_ids(texts), end_id, max_tokens
        )

    return documents.select(
        "doc_id",
        F.inline_outer(map_text_batches(make_batch_tokenizer, _PIECES_SCHEMA, "text")),
    )


def _split_token_ids(
    token_ids: np.ndarray, bounds: np.ndarray, end_id: int, max_tokens: int
) -> pa.Array:
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    piece_bounds = lengths_to_offsets(piece_counts)
    doc_idx = offsets_to_row_indices(piece_bounds)
    piece_idx = rank_in_run(doc_idx)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    data = TextBatch(
        np.insert(token_ids, bounds[1:], end_id).tobytes(),
        lengths_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize,
    )
    pieces = struct_array(
        piece=piece_idx,
        start=starts,
        length=ends - starts,
        ids=data.cut_at(data.bounds),
    )
    return list_array(piece_bounds, pieces)


def pack_pieces(
    pieces: DataFrame, rule: PackingRule = PackingRule(), pieces_per_shard: int = 25_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Offsets start at 0 and leave no gaps. Pieces of equal length are ordered by ``doc_id`` and ``piece``,
    and score ties go to the sequence that was opened first. Duplicate rows are each packed. A piece that
    exceeds a capacity limit on its own gets a separate sequence, and a null length is treated as 0.

    Sequences with capacity for another piece are repacked across shards until they have all been packed
    in a single shard or the shard count stops decreasing. Repacking never increases the sequence count.
    """
    # The row id spreads duplicate rows across shards, and the checkpoint keeps it stable on task retries.
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    n_pieces, min_length = rows.agg(
        F.count("*"), F.min(F.coalesce("row.length", F.lit(0)))
    ).first()
    n_shards = max(1, -(-n_pieces // pieces_per_shard))
    schema = StructType(
        [
            rows.schema["row"],
            *StructType.fromDDL("sequence_id long, offset long, room long"),
        ]
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_rows, sequence_idx, offsets, free_capacity = _pack_shard(
            shard["row"].combine_chunks(), rule
        )
        base_id = shard["shard"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            [sorted_rows, base_id + sequence_idx, offsets, free_capacity], schema.names
        )

    def repack_shard(shard: pa.Table) -> pa.Table:
        sorted_rows, sequence_idx, offsets, free_capacity = _pack_shard(
            shard["row"].combine_chunks(), rule
        )
        sequence_ids = np.unique(shard["sequence_id"].to_numpy())
        # Best fit is a heuristic, so keep the existing assignment if repacking needs more sequences.
        if sequence_idx.max() >= len(sequence_ids):
            return shard.select(schema.names)
        return pa.table(
            [sorted_rows, sequence_ids[sequence_idx], offsets, free_capacity],
            schema.names,
        )

    sharded_df = rows.select(
        "row", F.pmod(F.xxhash64("number"), F.lit(n_shards)).alias("shard")
    )
    packed_df = sharded_df.groupBy("shard").applyInArrow(pack_shard, schema)
    completed_dfs = []
    while n_shards > 1:
        packed_df = materialize(packed_df, free_shuffles=True)
        has_capacity = F.col("room") >= min_length
        sharded_df, next_n_shards = _reshard_by_free_capacity(
            packed_df.filter(has_capacity), pieces_per_shard
        )
        if not next_n_shards or (completed_dfs and next_n_shards >= n_shards):
            break
        completed_dfs.append(packed_df.filter(~has_capacity))
        packed_df = sharded_df.groupBy("shard").applyInArrow(repack_shard, schema)
        n_shards = next_n_shards
    return reduce(lambda a, b: a.union(b), completed_dfs, packed_df).select(
        "row.*", "sequence_id", "offset"
    )


def _pack_shard(
    rows: pa.StructArray, rule: PackingRule
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Pack one shard's pieces into sequences.

    Returns the pieces sorted by descending length, with each one's sequence index, its offset, and the
    maximum piece length that still fits in its sequence.
    """
    table = pa.table(
        {name: rows.field(name) for name in ("length", "doc_id", "piece")}
        | {"row": rows}
    )
    sorted_table = table.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = sorted_table["length"].fill_null(0).to_pylist()
    sequence_idx, offsets = vector_best_fit(lengths, rule)
    usage = [
        np.bincount(sequence_idx, demand)
        for demand in (lengths, None, np.square(lengths, dtype=float))
    ]
    free_capacity = np.array(
        [
            _max_piece_length(*residual)
            for residual in (rule.capacity() - np.column_stack(usage)).tolist()
        ]
    )
    return (
        sorted_table["row"].combine_chunks(),
        sequence_idx,
        offsets,
        free_capacity[sequence_idx],
    )


def _reshard_by_free_capacity(
    packed_df: DataFrame, pieces_per_shard: int
) -> tuple[DataFrame, int]:
    """Assign each whole sequence to a ``shard``, colocating those with the most free capacity.

    Returns the sharded DataFrame and the number of shards.
    """
    # Safe to collect: one row per free capacity value, so at most max_tokens + 1 rows.
    histogram = sorted(packed_df.groupBy("room").count().collect(), reverse=True)
    *starts, n_pieces = accumulate((count for _, count in histogram), initial=0)
    ranges = packed_df.sparkSession.createDataFrame(
        [(*bucket, start) for bucket, start in zip(histogram, starts)],
        "room long, count long, first long",
    )
    position = F.col("first") + F.pmod(F.xxhash64("sequence_id"), F.col("count"))
    shard = F.floor(position / pieces_per_shard).alias("shard")
    sharded_df = packed_df.join(F.broadcast(ranges), "room").select(
        *packed_df.columns, shard
    )
    return sharded_df, -(-n_pieces // pieces_per_shard)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def vector_best_fit(
    lengths: list[int], rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. ``lengths`` must be sorted in descending order."""
    capacity = rule.capacity()
    weights = np.array(rule.weights) / capacity**2
    residual = np.tile(capacity, (len(lengths), 1))
    sequence_idx, offsets = np.zeros((2, len(lengths)), dtype=np.int64)
    # Sequences keyed by the maximum piece length they can fit, deferred until the pieces are that short.
    deferred: dict[int, list[int]] = defaultdict(list)
    candidates = np.empty(0, dtype=np.int64)
    n_sequences, prev_length = 0, None
    for i, length in enumerate(lengths):
        if length != prev_length:
            eligible = [
                deferred.pop(max_length)
                for max_length in list(deferred)
                if max_length >= length
            ]
            candidates = np.sort(np.concatenate([candidates, *eligible]))
            demand = np.array([length, 1, length**2], dtype=float)
            prev_length = length
        if not len(candidates):
            candidates = np.array([n_sequences])
            n_sequences = n_sequences + 1
        if rule.score == "dot-product":
            best_idx = np.argmax(
                (residual[candidates] * (demand * weights)).sum(axis=1)
            )
        else:
            best_idx = np.argmin(
                ((residual[candidates] - demand) ** 2 * weights).sum(axis=1)
            )
        best_sequence = candidates[best_idx]
        sequence_idx[i], offsets[i] = (
            best_sequence,
            rule.max_tokens - residual[best_sequence, 0],
        )
        residual[best_sequence] -= demand
        max_length = _max_piece_length(*residual[best_sequence].tolist())
        if max_length < length:
            candidates = np.delete(candidates, best_idx)
            deferred[max_length].append(best_sequence)
    return sequence_idx, offsets


def _max_piece_length(tokens: float, documents: float, attention: float) -> int:
    """Return the maximum piece length that fits all three residual capacities, or -1 if nothing fits."""
    return (
        -1
        if documents < 1 or min(tokens, attention) < 0
        else int(min(tokens, attention**0.5))
    )
