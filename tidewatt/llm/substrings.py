"""Exact word-level substring deduplication using suffix automata over reference shards.

The reference set consists of the passages where repeated windows first occur (see ``passages``). It is
hash-partitioned into shards, and a suffix automaton is built for each. Candidate passages are streamed
through the automata they may match. A window is a duplicate if the matching statistic reaches the window
length and the match's first occurrence ends earlier in the corpus. Hashes only select candidates: the
automata compare the actual words, so a hash collision never causes a removal.

The automata are broadcast if the reference set is small enough. Otherwise, the reference set stays on
the executors and the candidates are shuffled to its shards. Both strategies produce the same spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.llm.arrays import (
    lengths_to_offsets,
    find_flagged_runs,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    struct_array,
)
from tidewatt.llm.passages import (
    BLOCK_WORDS,
    DOCUMENT_KEY_COLUMNS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    find_candidate_passages,
    find_earlier_occurrences,
)
from tidewatt.llm.suffix_automaton import UNKNOWN_SYMBOL, SuffixAutomaton
from tidewatt.llm.texts import (
    TextBatch,
    iter_batch_slices,
    document_key,
    text_bytes,
    map_text_batches,
    with_struct_fields,
)
from tidewatt.llm.tiles import CogroupSide, cogroup_in_tiles
from tidewatt.operators.skew import MAX_BROADCAST_BYTES
from tidewatt.workspace import materialize

_SPANS_SCHEMA = f"{POSITION_SCHEMA}, stop long"
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"

# Upper bound per word: two states of three 4-byte fields, three 12-byte transitions and a vocabulary offset.
_AUTOMATON_BYTES_PER_WORD = 2 * 12 + 3 * 12 + 8


def remove_repeated_substrings(
    documents: DataFrame,
    window: int = 20,
    words_per_shard: int = 100_000,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are separated by ASCII whitespace. An occurrence is earlier if it has a smaller ``document_key``
    or starts earlier in the same text. Windows are matched against the original input. Each span is
    removed with its trailing whitespace, and the remaining text is unchanged. Adds ``n_words``,
    ``n_removed`` and ``removed``, which lists the maximal spans as word indices with exclusive ends.

    Null text stays null and has zero words. Rows with the same ID and text count as one document: they
    get the same result and are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = documents.select(*document_key(), text_bytes().alias("text"))
    spans = find_repeated_spans(texts, window, words_per_shard, max_broadcast_bytes)
    spans = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    added_columns = ("n_words", "n_removed", "removed")
    keyed = documents.drop(*added_columns).select(
        *document_key(), F.struct("*").alias("row")
    )
    joined = keyed.join(
        materialize(spans, free_shuffles=True).hint("shuffle_hash"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    deduplicated = with_struct_fields(
        joined,
        map_text_batches(
            lambda: _remove_spans, _RESULT_SCHEMA, "row.text", F.col("spans")
        ),
    )
    text = F.when(F.isnotnull("row.text"), F.col("text").cast("string"))
    return deduplicated.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*", *added_columns
    )


def find_repeated_spans(
    texts: DataFrame, window: int, words_per_shard: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return word spans (``DOCUMENT_KEY_COLUMNS``, ``start``, ``stop``) covering exactly the repeated windows."""
    passages = materialize(find_candidate_passages(texts, window), free_shuffles=True)
    occurrences = materialize(
        find_earlier_occurrences(passages, window), free_shuffles=True
    )
    passages = passages.dropDuplicates(POSITION_COLUMNS)
    reference = materialize(
        passages.join(occurrences.select("source.*").distinct(), POSITION_COLUMNS),
        free_shuffles=True,
    )
    n_words, n_bytes = reference.agg(
        F.zeroifnull(F.sum("n_words")), F.zeroifnull(F.sum(F.length("text")))
    ).first()

    def get_shard_id(prefix: str) -> Column:
        # Colocate adjacent passages so that a duplicate overlapping two of them is streamed only once.
        range_hash = F.expr(
            f"xxhash64({prefix}doc, {prefix}variant, {prefix}start DIV {8 * BLOCK_WORDS})"
        )
        return F.pmod(range_hash, F.lit(n_words // words_per_shard + 1)).alias("group")

    shards = reference.select(get_shard_id(""), *POSITION_COLUMNS, "text", "n_words")
    probes = (
        occurrences.select(get_shard_id("source."), *POSITION_COLUMNS)
        .distinct()
        .join(passages, POSITION_COLUMNS)
    )
    if n_words * _AUTOMATON_BYTES_PER_WORD + n_bytes <= max_broadcast_bytes:
        return _match_by_broadcast(shards, probes, window)
    return cogroup_in_tiles(
        CogroupSide(shards, 2 * words_per_shard, POSITION_COLUMNS, F.col("n_words")),
        CogroupSide(probes, 20 * words_per_shard, POSITION_COLUMNS, F.col("n_words")),
        lambda shard, shard_probes: _match_tile(shard, shard_probes, window),
        _SPANS_SCHEMA,
    )


class ReferenceShard:
    """A suffix automaton over passages in corpus order, each followed by a separator."""

    def __init__(self, passages: pa.Table) -> None:
        passages = passages.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
        words = TextBatch.of(passages["text"].combine_chunks()).words()
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._places = _places(passages)
        self._offsets = lengths_to_offsets(np.diff(words.bounds) + 1)
        symbols = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], len(self._vocabulary)
        )
        self._automaton = SuffixAutomaton.build(symbols)

    def repeats(
        self, passages: pa.RecordBatch, window: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the maximal spans of ``passages`` whose windows all have an earlier occurrence in this shard."""
        for batch in (
            passages[batch_slice] for batch_slice in iter_batch_slices(passages["text"])
        ):
            words = TextBatch.of(batch["text"]).words()
            symbols = (
                pc.index_in(words.spellings(), self._vocabulary)
                .fill_null(UNKNOWN_SYMBOL)
                .to_numpy()
            )
            lengths, first_ends = self._automaton.matching_statistics(
                symbols, words.bounds, window
            )
            is_repeated = (lengths == window) & (
                first_ends < self._positions(batch, words.bounds)
            )
            run_starts, run_ends, bounds = find_flagged_runs(is_repeated, words.bounds)
            row_indices = offsets_to_row_indices(bounds)
            shift = batch["start"].to_numpy()[row_indices] - words.bounds[row_indices]
            spans = {"start": run_starts - window + 1 + shift, "stop": run_ends + shift}
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS}
                | spans
            )

    def _positions(self, passages: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        """For each word in ``passages``, count the shard's symbols that precede it in corpus order."""
        position_keys = _places(passages)
        row_indices = offsets_to_row_indices(bounds)
        n_earlier = np.searchsorted(self._places, position_keys)
        in_shard = (
            np.searchsorted(self._places, position_keys, side="right") > n_earlier
        )
        return self._offsets[n_earlier][row_indices] + in_shard[row_indices] * (
            np.arange(len(row_indices)) - bounds[row_indices]
        )


def _places(passages: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays(
        [passages[name].to_numpy() for name in POSITION_COLUMNS], names=POSITION_COLUMNS
    )


def _match_by_broadcast(shards: DataFrame, probes: DataFrame, window: int) -> DataFrame:
    def build_shard(passages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "group": passages["group"][:1],
                "shard": [cloudpickle.dumps(ReferenceShard(passages))],
            }
        )

    serialized_shards = shards.groupBy("group").applyInArrow(
        build_shard, "group long, shard binary"
    )
    automata = shards.sparkSession.sparkContext.broadcast(
        {group: bytes(data) for group, data in serialized_shards.collect()}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in pc.unique(batch["group"]):
                shard = cloudpickle.loads(automata.value[group.as_py()])
                yield from shard.repeats(
                    batch.filter(pc.equal(batch["group"], group)), window
                )

    return probes.mapInArrow(match_batches, _SPANS_SCHEMA)


def _match_tile(shard: pa.Table, probes: pa.Table, window: int) -> pa.Table:
    schema = pa.schema([(name, pa.int64()) for name in (*POSITION_COLUMNS, "stop")])
    if not len(shard) or not len(probes):
        return schema.empty_table()
    (passages,) = probes.combine_chunks().to_batches()
    return pa.Table.from_batches(
        ReferenceShard(shard).repeats(passages, window), schema
    )


def _remove_spans(texts: TextBatch, spans: pa.ListArray) -> pa.Array:
    words = texts.words()
    word_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    is_removed = np.zeros(len(words), dtype=bool)
    is_removed[concat_ranges(word_offsets + starts, stops - starts)] = True

    run_starts, run_ends, bounds = find_flagged_runs(is_removed, words.bounds)
    row_indices = offsets_to_row_indices(bounds)
    byte_starts = words.starts[run_starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(texts.data))[run_ends],
            texts.bounds[row_indices + 1],
        )
        - byte_starts
    )
    deduplicated = TextBatch(
        np.delete(
            np.frombuffer(texts.data, np.uint8),
            concat_ranges(byte_starts, byte_lengths),
        ).tobytes(),
        texts.bounds - lengths_to_offsets(byte_lengths)[bounds],
    )
    return struct_array(
        text=deduplicated.cut_at(deduplicated.bounds),
        n_words=np.diff(words.bounds),
        n_removed=row_sums(is_removed, words.bounds),
        removed=list_array(
            bounds,
            struct_array(
                start=run_starts - words.bounds[row_indices],
                stop=run_ends - words.bounds[row_indices],
            ),
        ),
    )
