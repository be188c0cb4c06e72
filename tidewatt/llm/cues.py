"""Derive word labels from document labels, for corpora without word-level annotations.

A cue is a word or prefix that occurs in many toxic documents and very few clean ones. Cues are selected
greedily, and each selection halves the weight of the documents that contain it. Words that only co-occur
with a cue, such as the rest of a heavily duplicated toxic page, then have little remaining evidence and
stay unlabelled.
"""

from collections.abc import Sequence

import numpy as np

from tidewatt.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_bounds
from tidewatt.llm.crf import FEATURES_PER_WORD, NO_FEATURE, extract_word_features
from tidewatt.llm.texts import Words

# Minimum ratio of a cue's frequency among toxic documents to its frequency among clean ones.
MIN_LIFT = 12

# Minimum log-likelihood gain for a cue. Below this, a large vocabulary would yield cues by chance.
MIN_EVIDENCE = 7.0

# A feature is scored once per threshold, over the documents that contain it at least that many times.
OCCURRENCE_THRESHOLDS = (1, 2, 3)


def label_words(batches: Sequence[Words], is_toxic: np.ndarray) -> list[np.ndarray]:
    """Return a mask per batch of the cue words in toxic documents.

    ``is_toxic`` has one entry per document, across all batches.
    """
    batch_offsets = lengths_to_offsets([len(words.texts) for words in batches])
    candidates = [
        _candidates(*_count_occurrences(batches, batch_offsets, feature_type), is_toxic)
        for feature_type in range(FEATURES_PER_WORD)
    ]
    doc_lengths = np.concatenate([np.diff(words.bounds) for words in batches])
    toxic_fraction = np.clip(
        doc_lengths[is_toxic].sum() / max(doc_lengths.sum(), 1), 1e-6, 0.5
    )
    cues = _greedy_cover(
        *(np.concatenate(column) for column in zip(*candidates)),
        len(is_toxic),
        -np.log(toxic_fraction)
    )
    tags = []
    for offset, words in zip(batch_offsets, batches):
        features, rows = extract_word_features(words)
        tags.append(
            np.isin(features, cues).any(axis=1)[rows]
            & is_toxic[offset + offsets_to_row_indices(words.bounds)]
        )
    return tags


def _count_occurrences(
    batches: Sequence[Words], batch_offsets: np.ndarray, feature_type: int
) -> list[np.ndarray]:
    """Return (feature, document index, count) arrays for one feature type, sorted by feature.

    Processing one feature type at a time reduces memory use.
    """
    batch_counts = []
    for offset, words in zip(batch_offsets, batches):
        features, rows = extract_word_features(words)
        present_idx = np.flatnonzero(features[rows, feature_type] != NO_FEATURE)
        order = present_idx[
            np.argsort(features[rows[present_idx], feature_type], kind="stable")
        ]
        hashes = features[rows[order], feature_type]
        doc_idx = offset + offsets_to_row_indices(words.bounds)[order]
        bounds = run_bounds(hashes, doc_idx)
        starts = bounds[:-1]
        batch_counts.append(
            (
                hashes[starts],
                doc_idx[starts].astype(np.int32),
                np.diff(bounds).astype(np.int32),
            )
        )
    columns = [np.concatenate(column) for column in zip(*batch_counts)]
    batch_counts.clear()
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _candidates(
    features: np.ndarray,
    doc_idx: np.ndarray,
    occurrences: np.ndarray,
    is_toxic: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (feature, toxic document index, score) arrays for the features that meet ``MIN_LIFT``.

    A word that is harmless once can indicate toxicity when repeated, so each of
    ``OCCURRENCE_THRESHOLDS`` is scored separately.
    """
    bounds = run_bounds(features)
    distinct = features[bounds[:-1]]
    feature_idx = offsets_to_row_indices(bounds)
    scores = np.zeros(len(features))
    for meets_threshold in (
        occurrences >= threshold for threshold in OCCURRENCE_THRESHOLDS
    ):
        n_toxic = np.bincount(
            feature_idx[meets_threshold & is_toxic[doc_idx]], minlength=len(distinct)
        )
        n_clean = np.bincount(
            feature_idx[meets_threshold & ~is_toxic[doc_idx]], minlength=len(distinct)
        )
        has_lift = (n_toxic >= 2) & (
            n_toxic * (~is_toxic).sum() >= MIN_LIFT * n_clean * is_toxic.sum()
        )
        scores += (
            meets_threshold
            * (has_lift * n_toxic / np.maximum(n_toxic + n_clean, 1))[feature_idx]
        )
    is_candidate = (scores > 0) & is_toxic[doc_idx]
    return (
        distinct[feature_idx[is_candidate]],
        doc_idx[is_candidate],
        scores[is_candidate],
    )


def _greedy_cover(
    features: np.ndarray,
    doc_idx: np.ndarray,
    scores: np.ndarray,
    n_documents: int,
    surprisal: float,
):
    """Repeatedly select the feature with the most weighted evidence until none reaches ``MIN_EVIDENCE``."""
    doc_weights, cues = np.ones(n_documents), []
    distinct, feature_idx = np.unique(features, return_inverse=True)
    while len(feature_idx):
        evidence = surprisal * np.bincount(feature_idx, scores * doc_weights[doc_idx])
        best = np.argmax(evidence)
        if evidence[best] >= MIN_EVIDENCE:
            cues.append(distinct[best])
            doc_weights[doc_idx[feature_idx == best]] /= 2
        remaining = (evidence[feature_idx] >= MIN_EVIDENCE) & (feature_idx != best)
        feature_idx = feature_idx[remaining]
        doc_idx = doc_idx[remaining]
        scores = scores[remaining]
    return np.array(cues, dtype=np.uint64)
