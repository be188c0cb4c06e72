"""A linear-chain conditional random field (CRF) that tags each word as flagged or unflagged.

The score of a tag sequence is the sum of its flagged words' feature weights, plus ``coupling`` for each
pair of adjacent flagged words. With two tags and unflagged start and end states, any transition matrix
can be expressed in this form.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidewatt.llm.texts import Words

_SHORTEST_PREFIX, _LONGEST_PREFIX = 3, 12
FEATURES_PER_WORD = _LONGEST_PREFIX - _SHORTEST_PREFIX + 2

# Prime and offset basis of the 64-bit FNV hash.
_FNV_PRIME = np.uint64(0x100000001B3)
_FNV_BASIS = np.uint64(0xCBF29CE484222325)

NO_FEATURE = np.uint64(0)


def extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of feature hashes with one row per distinct word, and each word's row index.

    The features are the lowercased word's prefixes in order of length, followed by the whole word.
    """
    distinct_words, rows = words.distinct()
    lowercased = (
        b" ".join(distinct_words)
        .decode(errors="replace")
        .lower()
        .encode()
        .split(b" ")[: len(distinct_words)]
    )
    prefix_bytes = (
        np.array(lowercased, dtype=f"S{_LONGEST_PREFIX}")
        .view(np.uint8)
        .reshape(-1, _LONGEST_PREFIX)
    )
    prefix_hashes = np.full(len(lowercased), _FNV_BASIS)
    columns = []
    for byte_column in prefix_bytes.T:
        prefix_hashes = (prefix_hashes ^ byte_column) * _FNV_PRIME
        columns.append(np.where(byte_column > 0, prefix_hashes, NO_FEATURE))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
    )
    return np.column_stack([*columns[_SHORTEST_PREFIX - 1 :], word_hashes]), rows


def forward_backward(
    scores: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word, and each pair of adjacent words, is flagged."""
    odds = np.exp(np.clip(scores, -40, 40))
    factors = np.full(len(odds) + 1, np.exp(coupling))
    factors[bounds] = 1
    factors = factors[1:-1]
    forward = odds * _propagate_messages(odds, factors)
    backward = odds * _propagate_messages(odds[::-1], factors[::-1])[::-1]
    marginal_odds = forward * backward / odds
    pair_weights = factors * forward[:-1] * backward[1:]
    return marginal_odds / (1 + marginal_odds), pair_weights / (
        1 + forward[:-1] + backward[1:] + pair_weights
    )


def _propagate_messages(odds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute the forward messages: the factor by which all preceding words scale each word's odds.

    The recurrence is vectorized over all positions, then reapplied after each position that changed.
    A word's influence decays geometrically, so a few iterations converge to the sequential result.
    """
    messages = np.ones(len(odds))
    active_idx = np.arange(len(odds) - 1)
    while len(active_idx):
        forward_odds = odds[active_idx] * messages[active_idx]
        updated = (1 + factors[active_idx] * forward_odds) / (1 + forward_odds)
        next_idx = active_idx + 1
        has_changed = np.abs(updated - messages[next_idx]) > 1e-12 * updated
        messages[next_idx] = updated
        active_idx = next_idx[has_changed & (next_idx < len(factors))]
    return messages


@dataclass(frozen=True)
class CrfTagger:
    """A binary CRF word tagger.

    ``weights`` holds one entry per feature in ``features``, followed by a 0 for unknown features, the
    bias and the coupling.
    """

    features: np.ndarray
    weights: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is flagged, conditioned on its full text."""
        return self.posteriors(*self.slots(words), words.bounds)[0]

    def slots(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the output of ``extract_word_features`` with hashes mapped to indices into ``weights``."""
        features, rows = extract_word_features(words)
        weight_idx = pc.index_in(features.ravel(), pa.array(self.features)).fill_null(
            len(self.features)
        )
        return weight_idx.to_numpy().reshape(features.shape), rows

    def posteriors(
        self, weight_idx: np.ndarray, rows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bias, coupling = self.weights[-2:]
        return forward_backward(
            (self.weights[weight_idx].sum(axis=1) + bias)[rows], coupling, bounds
        )


def fit_tagger(
    batches: Sequence[tuple[Words, np.ndarray]],
    l2_penalty: float = 0.3,
    epochs: int = 4,
    min_steps: int = 120,
) -> CrfTagger:
    """Fit a tagger by maximising the L2-regularised likelihood of labelled words with mini-batch AdaGrad.

    Only features of flagged words get a weight, which keeps the model small.
    """
    flagged_features = [np.empty(0, np.uint64)]
    for words, tags in batches:
        features, rows = extract_word_features(words)
        flagged_features.append(features[rows[tags]].ravel())
    features = np.setdiff1d(np.concatenate(flagged_features), [NO_FEATURE])
    tagger = CrfTagger(features, np.zeros(len(features) + 3))
    n_flagged = sum(tags.sum() for _, tags in batches)
    n_words = sum(len(tags) for _, tags in batches)
    tagger.weights[-2] = np.log((n_flagged + 1e-9) / (n_words - n_flagged + 1))
    if not n_flagged:
        return tagger

    encoded_batches = [
        (*tagger.slots(words), words.bounds, tags) for words, tags in batches
    ]
    squared_grad_sum = np.ones(len(tagger.weights))
    for step in range(max(min_steps, epochs * len(encoded_batches))):
        gradient = _gradient(tagger, *encoded_batches[step % len(encoded_batches)])
        gradient[:-2] -= l2_penalty / len(encoded_batches) * tagger.weights[:-2]
        squared_grad_sum += gradient**2
        tagger.weights[:] += gradient / np.sqrt(squared_grad_sum)
    return tagger


def _gradient(
    tagger: CrfTagger,
    weight_idx: np.ndarray,
    rows: np.ndarray,
    bounds: np.ndarray,
    tags: np.ndarray,
):
    """Return the log-likelihood gradient: observed minus expected feature counts."""
    word_probs, pair_probs = tagger.posteriors(weight_idx, rows, bounds)
    residuals = np.bincount(rows, tags - word_probs, len(weight_idx))
    gradient = np.bincount(
        weight_idx.ravel(),
        np.repeat(residuals, weight_idx.shape[1]),
        len(tagger.weights),
    ).astype(float)
    same_text = np.ones(len(tags) + 1, dtype=bool)
    same_text[bounds] = False
    gradient[-3:] = (
        0,
        residuals.sum(),
        ((tags[:-1] & tags[1:]) - pair_probs)[same_text[1:-1]].sum(),
    )
    return gradient
