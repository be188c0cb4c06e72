"""Training for the licence classifier: multinomial logistic regression on sparse word n-grams.

The training data consists of the templates, augmented with masked words, alternative prefixes and
surrounding text, plus an optional bounded sample of labelled paragraphs from the corpus. An L1 penalty
keeps the weights sparse. A temperature and a bias offset for the unknown class are then fitted on
held-out examples to calibrate the probabilities.
"""

import random
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.llm.licence_texts import (
    STOP_WORDS,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    TEMPLATES,
)

UNKNOWN = "unknown"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

_PLACEHOLDER_WORD = "xxx"

# Maximum number of n-grams that labelled paragraphs add to the template vocabulary, to bound model size.
MAX_LEARNED_NGRAMS = 2000


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier.

    ``weights`` has one row per n-gram and one column per family, with ``UNKNOWN`` first. ``templates``
    holds each template's family, its text, and the n-gram indices of its invariant wording.
    """

    families: tuple[str, ...]
    ngrams: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray
    templates: tuple[tuple[str, str, list[int]], ...]

    def telling_words(self) -> list[str]:
        """Return the vocabulary's content words, sorted. Every n-gram contains at least one of them."""
        return sorted(
            {
                word
                for ngram in self.ngrams
                for word in ngram.split()
                if _is_content_word(word)
            }
        )


def tokenize_words(text: str) -> list[str]:
    return [word for word in regex.split(WORD_SEPARATOR_PATTERN, text.lower()) if word]


def extract_ngrams(words: Sequence[str]) -> set[str]:
    """Return the set of unigrams and bigrams."""
    return {*words, *map(" ".join, zip(words, words[1:]))}


def fit_licence_model(
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    n_variants: int = 24,
    l1_penalty: float = 2e-5,
    steps: int = 150,
    labelled: DataFrame | None = None,
    max_paragraphs: int = 3000,
    max_characters: int = 5000,
) -> LicenceModel:
    """Fit the classifier on ``n_variants`` variants of each template and hard negative.

    ``hard_negatives`` are labelled ``UNKNOWN``. ``labelled`` optionally provides paragraphs in ``text``
    with their ``family``, which may be ``UNKNOWN``. Up to ``max_paragraphs`` distinct rows no longer than
    ``max_characters`` are sampled by hash: two thirds for training and one third for calibration. Rows
    that contain a null or whose family has no templates are ignored.
    """
    families = (UNKNOWN, *templates)
    texts = [
        (family, text)
        for family, family_texts in {UNKNOWN: hard_negatives, **templates}.items()
        for text in family_texts
    ]
    sample = (
        []
        if labelled is None
        else _sample_paragraphs(labelled, families, max_paragraphs, max_characters)
    )
    training_set = sample[0::3] + sample[1::3]
    calibration_set = sample[2::3]
    candidate_ngrams = _shared_ngrams(training_set).union(
        *(extract_ngrams(tokenize_words(text)) for _, text in texts)
    )
    ngrams = tuple(
        sorted(
            ngram
            for ngram in candidate_ngrams
            if any(map(_is_content_word, ngram.split()))
        )
    )
    ngram_to_idx = {ngram: idx for idx, ngram in enumerate(ngrams)}

    def encode_ngrams(words: list[str]) -> list[int]:
        return sorted(
            ngram_to_idx[ngram]
            for ngram in extract_ngrams(words)
            if ngram in ngram_to_idx
        )

    def build_dataset(
        seed: int, paragraphs: list[tuple[str, list[str]]]
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = random.Random(seed)
        rows = [
            (family, words)
            for family, text in texts
            for words in _augment_text(text, n_variants, rng)
        ]
        rows += [
            (UNKNOWN, rng.sample(ngrams, min(i % 3, len(ngrams))))
            for i in range(len(rows) // 5)
        ]
        rows += paragraphs
        inputs = np.zeros((len(rows), len(ngrams) + 1), dtype=np.float32)
        for row_idx, (_, words) in enumerate(rows):
            inputs[row_idx, [*encode_ngrams(words), -1]] = 1
        return inputs, np.array([families.index(family) for family, _ in rows])

    raw_weights = _fit_softmax(
        *build_dataset(seed=1, paragraphs=training_set),
        len(families),
        l1_penalty,
        steps
    )
    weights = _calibrate(
        raw_weights, *build_dataset(seed=2, paragraphs=calibration_set)
    )
    encoded_templates = tuple(
        (family, text, encode_ngrams(_extract_invariant_words(text)))
        for family, text in texts
        if family != UNKNOWN
    )
    return LicenceModel(families, ngrams, weights[:-1], weights[-1], encoded_templates)


def _sample_paragraphs(
    labelled: DataFrame,
    families: Sequence[str],
    max_paragraphs: int,
    max_characters: int,
) -> list[tuple[str, list[str]]]:
    eligible = labelled.filter(
        F.col("family").isin(*families) & (F.length("text") <= max_characters)
    )
    ordered = (
        eligible.select("family", "text")
        .distinct()
        .orderBy(F.xxhash64("text", "family"))
    )
    return [
        (family, tokenize_words(text)) for family, text in ordered.take(max_paragraphs)
    ]


def _shared_ngrams(paragraphs: list[tuple[str, list[str]]]) -> set[str]:
    """Return the most frequent n-grams that occur in more than one licence notice."""
    counts = Counter(
        ngram
        for family, words in paragraphs
        if family != UNKNOWN
        for ngram in sorted(extract_ngrams(words))
    )
    return {
        ngram for ngram, count in counts.most_common(MAX_LEARNED_NGRAMS) if count > 1
    }


def _is_content_word(word: str) -> bool:
    return word not in STOP_WORDS and not word.isdigit()


def _get_notice_prefix(text: str) -> str:
    return next((prefix for prefix in NOTICE_PREFIXES if text.startswith(prefix)), "")


def _extract_invariant_words(template: str) -> list[str]:
    """Tokenize a template, dropping its prefix and masking "version", since both vary between notices."""
    words = tokenize_words(template.removeprefix(_get_notice_prefix(template)))
    return [_PLACEHOLDER_WORD if word == "version" else word for word in words]


def _augment_text(
    text: str, n_variants: int, rng: random.Random
) -> Iterator[list[str]]:
    prefix = _get_notice_prefix(text)
    yield tokenize_words(text)
    for _ in range(n_variants - 1):
        words = tokenize_words(
            text.replace(prefix, rng.choice(NOTICE_PREFIXES), 1) if prefix else text
        )
        if len(words) > 5 and rng.random() < 0.3:
            words[rng.randrange(len(words))] = _PLACEHOLDER_WORD
        # This copyright line often precedes a licence grant, in which case the grant determines the label.
        header = (
            tokenize_words("Copyright. All rights reserved.")
            if prefix and rng.random() < 0.2
            else []
        )
        yield [*header, *words]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _fit_softmax(
    inputs: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    l1_penalty: float,
    steps: int,
) -> np.ndarray:
    """Fit softmax regression with proximal AdaGrad. The last input column is the unpenalised intercept."""
    weights = np.zeros((inputs.shape[1], n_classes), dtype=np.float32)
    squared_grad_sum = np.full_like(weights, 1e-5)
    targets = np.eye(n_classes, dtype=np.float32)[labels]
    for _ in range(steps):
        gradient = (
            inputs.T @ (np.exp(_log_softmax(inputs @ weights)) - targets) / len(inputs)
        )
        squared_grad_sum += gradient**2
        step_size = 1 / np.sqrt(squared_grad_sum)
        weights -= step_size * gradient
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(
            np.abs(weights[:-1]) - step_size[:-1] * l1_penalty, 0
        )
    return weights.astype(float)


def _calibrate(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Scale the weights and shift the unknown class's bias, using a grid search to minimise log loss."""
    logits = inputs @ weights
    unknown_one_hot = np.eye(weights.shape[1])[0]

    def log_loss(params: tuple[float, float]) -> float:
        return -_log_softmax(params[0] * logits + params[1] * unknown_one_hot)[
            np.arange(len(labels)), labels
        ].mean()

    scale, offset = min(
        product(np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 17)), key=log_loss
    )
    calibrated = scale * weights
    calibrated[-1] += offset * unknown_one_hot
    return calibrated
