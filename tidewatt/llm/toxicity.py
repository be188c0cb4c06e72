"""Toxic span detection and document-level toxicity scoring with a conditional random field (CRF).

The tagger predicts each word's probability of being in a toxic span, and consecutive high-probability
words form the spans. A logistic regression on the expected count and proportion of toxic words gives the
document score. Training uses a bounded sample; scoring is a single scan with no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.llm.arrays import (
    columns_to_numpy,
    find_flagged_runs,
    list_array,
    offsets_to_row_indices,
    slice_by_size,
    struct_array,
)
from tidewatt.llm.crf import CrfTagger, fit_tagger
from tidewatt.llm.cues import label_words
from tidewatt.llm.texts import (
    TextBatch,
    Words,
    build_byte_mask,
    text_bytes,
    map_text_batches,
    with_struct_fields,
)
from tidewatt.workspace import materialize

THRESHOLD = 0.3

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WORD_BYTES = build_byte_mask(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
_CONTINUATION_BYTES = build_byte_mask(range(0x80, 0xC0))

# UTF-8 (lead byte, sequence length) for Latin-1 symbols and for general punctuation and symbols.
_PUNCTUATION = ((0xC2, 2), (0xE2, 3))

_TRAINING_BATCH_BYTES = 256 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the logistic coefficients that map its marginals to a document score."""

    tagger: CrfTagger
    coefficients: np.ndarray

    def column(self, text: Column | str = "text") -> Column:
        """Return a struct column with the toxicity ``score`` and toxic ``spans`` of ``text``."""
        return map_text_batches(
            lambda: self._judge, f"score double, spans {_SPANS_TYPE}", text
        )

    def _judge(self, texts: TextBatch) -> pa.Array:
        words = _words(texts)
        marginals = self.tagger.marginals(words)
        run_starts, run_ends, span_offsets = find_flagged_runs(
            marginals >= 0.5, words.bounds
        )
        starts, ends = _to_code_point_offsets(
            texts,
            offsets_to_row_indices(span_offsets),
            words.starts[run_starts],
            words.ends[run_ends - 1],
        )
        score = _sigmoid(
            (_build_document_features(marginals, words.bounds) * self.coefficients).sum(
                axis=1
            )
        )
        return struct_array(
            score=score,
            spans=list_array(span_offsets, struct_array(start=starts, end=ends)),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 16 * 1024 * 1024,
) -> ToxicityModel:
    """Train a toxicity model from ``labels``: ``doc_id``, ``toxic`` (0 or 1) and optional ``spans``.

    Without a ``spans`` column, word labels come from ``cues.label_words``. Training uses a hash-based
    sample of distinct, untruncated texts, with each class capped at half of ``max_documents`` and
    ``max_bytes``. Null labels are ignored, and conflicting labels resolve to toxic. If there are no
    toxic labels, every text scores close to 0.
    """
    sample, toxic_rate = _sample_training_data(
        documents, labels, max_documents // 2, max_bytes // 2
    )
    toxic, sizes = columns_to_numpy(sample, "toxic", "size")
    if not toxic.any():
        return ToxicityModel(fit_tagger([]), np.array([-20.0, 0, 0]))
    batch_slices = list(slice_by_size(sizes, _TRAINING_BATCH_BYTES))
    batches = [
        _words(TextBatch.of(sample["text"][rows].combine_chunks()))
        for rows in batch_slices
    ]
    if "spans" in labels.columns:
        tags = [
            _tag_words_in_spans(words, sample["spans"][rows])
            for words, rows in zip(batches, batch_slices)
        ]
    else:
        tags = label_words(batches, toxic)
    pa.default_memory_pool().release_unused()
    tagger = fit_tagger(list(zip(batches, tags)))
    features = np.concatenate(
        [
            _build_document_features(tagger.marginals(words), words.bounds)
            for words in batches
        ]
    )
    # The sample is stratified by class, so reweight it to restore the original class proportions.
    weights = np.where(
        toxic, toxic_rate / toxic.mean(), (1 - toxic_rate) / max(1 - toxic.mean(), 1e-9)
    )
    return ToxicityModel(tagger, _fit_logistic(features, toxic, weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and toxic ``spans`` as end-exclusive code point offsets.

    Null or empty text has no spans and scores the same as text with no toxic words. The result depends
    only on the text, so duplicate texts get identical results.
    """
    return with_struct_fields(documents, model.column())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    return documents.filter(model.column()["score"] < threshold)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Table, float]:
    """Return a sample capped at ``max_rows`` and ``max_bytes`` per class, and the overall toxic rate."""
    spans = (
        F.col("spans") if "spans" in labels.columns else F.lit(None).cast(_SPANS_TYPE)
    )
    label_aggs = [F.max("toxic").alias("toxic"), F.max("spans").alias("spans")]
    doc_labels = materialize(
        labels.select("doc_id", F.col("toxic").cast("boolean"), spans.alias("spans"))
        .dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        for label in (False, True)
    )
    texts = materialize(
        documents.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(non_toxic.unionByName(toxic)), "doc_id")
        .groupBy("text")
        .agg(*label_aggs)
        .withColumns({"order": F.xxhash64("text"), "size": F.length("text") + 1})
        .filter(F.col("size") <= max_bytes)
    )
    in_sample = F.lit(False)
    for label in (False, True):
        in_class = F.col("toxic") == label
        candidates = (
            texts.filter(in_class)
            .select("order", "size")
            .orderBy("order")
            .limit(max_rows)
            .toArrow()
        )
        hashes, sizes = columns_to_numpy(candidates, "order", "size")
        if len(hashes):
            in_sample |= in_class & (
                F.col("order") <= int(hashes[np.cumsum(sizes) <= max_bytes][-1])
            )
    (toxic_rate,) = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()
    return texts.filter(in_sample).toArrow().sort_by("order"), toxic_rate


def _words(texts: TextBatch) -> Words:
    """Tokenize texts into runs of letters and digits."""
    is_word_byte = texts.flags(_WORD_BYTES).copy()
    for lead_byte, length in _PUNCTUATION:
        symbol_starts = np.flatnonzero(texts.flags(build_byte_mask([lead_byte])))
        is_word_byte[
            np.minimum(
                symbol_starts[:, None] + np.arange(length), len(is_word_byte) - 1
            )
        ] = False
    return Words(texts, *find_flagged_runs(is_word_byte, texts.bounds))


def _to_code_point_offsets(
    texts: TextBatch, text_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets in the batch to code point offsets relative to the start of each text."""
    continuations = np.flatnonzero(texts.flags(_CONTINUATION_BYTES))
    text_starts, *offsets = (
        pos - np.searchsorted(continuations, pos)
        for pos in (texts.bounds[text_indices], *byte_offsets)
    )
    return [offset - text_starts for offset in offsets]


def _tag_words_in_spans(words: Words, spans: pa.ChunkedArray) -> np.ndarray:
    starts, ends = _to_code_point_offsets(
        words.texts, offsets_to_row_indices(words.bounds), words.starts, words.ends
    )
    tags = np.zeros(len(words), dtype=bool)
    for text_index, text_spans in enumerate(spans.to_pylist()):
        word_slice = slice(*words.bounds[text_index : text_index + 2])
        for span in text_spans or []:
            if span and None not in span.values():
                tags[word_slice] |= (starts[word_slice] < span["end"]) & (
                    ends[word_slice] > span["start"]
                )
    return tags


def _build_document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept and log-scaled expected toxic words, total and per 100 words."""
    expected_counts = np.bincount(
        offsets_to_row_indices(offsets), marginals, len(offsets) - 1
    )
    rate_per_100 = 100 * expected_counts / (np.diff(offsets) + 100)
    return np.column_stack(
        [
            np.ones(len(expected_counts)),
            np.log1p(expected_counts),
            np.log1p(rate_per_100),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 0.05
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method, damping large steps."""
    coefficients = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - penalty * coefficients
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + penalty * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(features @ step).max()
        if max_logit_change < 1e-7:
            return coefficients
        coefficients += step * np.log1p(max_logit_change) / max_logit_change
