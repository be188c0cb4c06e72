"""Find candidate passages with duplicate word windows, and the earlier passages they may duplicate.

A full corpus is too large to match with automata, and very little of it is duplicated. Two hash joins
prefilter it with no false negatives:

1. A window's *anchor* is the minimum hash among its n-grams of half the window length (winnowing).
   Identical windows have identical anchors and adjacent windows usually share one, so only a sixth of
   the positions are shuffled. Windows whose anchor occurs more than once form the candidate passages.
2. Each candidate window is hashed in full, and its passage is linked to the first passage with that hash.

Each task emits a hash once per batch and resolves the other occurrences locally. This limits skew: even
a hash shared by a third of all documents adds at most one row per batch to its shuffle key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidewatt.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
    run_bounds,
    struct_array,
)
from tidewatt.llm.texts import (
    TextBatch,
    Words,
    iter_batch_slices,
    join_words,
    map_text_batches,
)

DOCUMENT_KEY_COLUMNS = ["doc", "variant"]

# A passage's position in the corpus: its document key and the index of its first word.
POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
POSITION_SCHEMA = "doc long, variant long, start long"

# A passage covers the anchors whose windows start in one block of this many words, regardless of text length.
BLOCK_WORDS = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Rows with a null hash were already resolved within their batch, so partition them by position instead.
_HASH_KEY_EXPR = "coalesce(hash, xxhash64(doc, variant, start))"


def find_candidate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``POSITION_COLUMNS``, ``n_words`` and ``text`` for passages covering every duplicate window.

    ``texts`` must have the ``DOCUMENT_KEY_COLUMNS`` and a binary ``text`` column.
    """
    anchors = texts.mapInArrow(
        lambda batches: _extract_anchors(batches, window_size),
        f"{POSITION_SCHEMA}, stop long, hash long",
    )
    spans = (
        anchors.withColumn(
            "holders", F.count("*").over(Window.partitionBy(F.expr(_HASH_KEY_EXPR)))
        )
        .filter("hash IS NULL OR holders > 1")
        .groupBy(*DOCUMENT_KEY_COLUMNS, F.expr(f"start DIV {BLOCK_WORDS}"))
        .agg(
            F.min("start").alias("start"),
            (F.max("stop") - F.min("start") + window_size - 1).alias("n_words"),
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "n_words")).alias("stretches"))
    )
    passages_schema = "array<struct<start: long, n_words: long, text: binary>>"
    passages = map_text_batches(
        lambda: _extract_passages, passages_schema, "text", F.col("stretches")
    )
    return texts.join(spans.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS).select(
        *DOCUMENT_KEY_COLUMNS, F.inline_outer(passages)
    )


def find_earlier_occurrences(passages: DataFrame, window_size: int) -> DataFrame:
    """Pair each passage's ``POSITION_COLUMNS`` with the ``source`` positions where its window hashes occur earlier."""
    schema = f"{POSITION_SCHEMA}, hash long, source struct<{POSITION_SCHEMA}>"
    hashes = passages.select(*POSITION_COLUMNS, "text").mapInArrow(
        lambda batches: _hash_windows(batches, window_size), schema
    )
    first_position = F.min(F.struct(*POSITION_COLUMNS)).over(
        Window.partitionBy(F.expr(_HASH_KEY_EXPR))
    )
    source = F.coalesce(
        "source", F.when(first_position != F.struct(*POSITION_COLUMNS), first_position)
    )
    return (
        hashes.select(*POSITION_COLUMNS, source.alias("source"))
        .filter("source IS NOT NULL")
        .distinct()
    )


def _rolling_hashes(words: Words, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Hashes of n-grams that cross the end of a text are invalid."""
    vocabulary, word_ids = words.distinct()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids]
    word_hashes = np.pad(word_hashes, (0, ngram_size))
    ngram_hashes = np.zeros(len(words), np.uint64)
    for i in range(ngram_size):
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> 29
        ) * _HASH_MULTIPLIER + word_hashes[i : i + len(words)]
    return ngram_hashes.view(np.int64)


def _window_starts(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window."""
    window_counts = np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    return offsets_to_row_indices(lengths_to_offsets(window_counts)), concat_ranges(
        words.bounds[:-1], window_counts
    )


def _first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first_idx = np.full(len(hashes), len(hashes))
    np.minimum.at(first_idx, codes, np.arange(len(hashes)))
    return first_idx[codes]


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = (window_size + 1) // 2
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        words = TextBatch.of(rows["text"]).words()
        text_idx, word_idx = _window_starts(words, window_size)
        if not len(word_idx):
            continue
        hashes = _rolling_hashes(words, ngram_size)
        anchor_idx = (
            word_idx
            + sliding_window_view(hashes, window_size - ngram_size + 1).argmin(axis=1)[
                word_idx
            ]
        )
        starts = word_idx - words.bounds[text_idx]
        bounds = run_bounds(anchor_idx)
        text_idx, starts, anchor_idx = (
            text_idx[bounds[:-1]],
            starts[bounds[:-1]],
            anchor_idx[bounds[:-1]],
        )
        first_idx = _first_occurrences(hashes[anchor_idx])
        distinct_idx = np.flatnonzero(first_idx == np.arange(len(anchor_idx)))
        duplicate_idx = np.flatnonzero(np.bincount(first_idx)[first_idx] > 1)
        output_idx = np.concatenate([distinct_idx, duplicate_idx])
        yield pa.record_batch(
            {
                name: rows[name].take(text_idx[output_idx])
                for name in DOCUMENT_KEY_COLUMNS
            }
            | {
                "start": starts[output_idx],
                "stop": (starts + np.diff(bounds))[output_idx],
                "hash": pa.array(
                    hashes[anchor_idx[output_idx]],
                    mask=np.arange(len(output_idx)) >= len(distinct_idx),
                ),
            }
        )


def _extract_passages(texts: TextBatch, stretches: pa.ListArray) -> pa.Array:
    words = texts.words()
    bounds = lengths_to_offsets(stretches.value_lengths().to_numpy())
    starts, lengths = (field.to_numpy() for field in stretches.flatten().flatten())
    passage_words = words.spellings().take(
        concat_ranges(words.bounds[offsets_to_row_indices(bounds)] + starts, lengths)
    )
    return list_array(
        bounds,
        struct_array(
            start=starts,
            n_words=lengths,
            text=join_words(passage_words, lengths_to_offsets(lengths)),
        ),
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        rows = rows.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
        words = TextBatch.of(rows["text"]).words()
        passage_idx, word_idx = _window_starts(words, window_size)
        hashes = _rolling_hashes(words, window_size)[word_idx]
        first_idx = _first_occurrences(hashes)
        is_first = first_idx == np.arange(len(hashes))
        duplicate_idx, source_idx = np.divmod(
            np.unique((passage_idx * len(rows) + passage_idx[first_idx])[~is_first]),
            len(rows),
        )
        positions = rows.select(POSITION_COLUMNS)
        sources = positions.take(source_idx).to_struct_array()
        yield (
            positions.take(np.concatenate([passage_idx[is_first], duplicate_idx]))
            .append_column(
                "hash",
                pa.concat_arrays(
                    [
                        pa.array(hashes[is_first]),
                        pa.nulls(len(duplicate_idx), pa.int64()),
                    ]
                ),
            )
            .append_column(
                "source",
                pa.concat_arrays([pa.nulls(is_first.sum(), sources.type), sources]),
            )
        )
