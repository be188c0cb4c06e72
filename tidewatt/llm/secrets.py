"""Secret scanning by fixed patterns and by how badly a string tokenizes.

A BPE vocabulary covers ordinary words and names with few, long tokens, while a random string falls
into tokens of one or two characters. Long strings that are no known kind of digest are therefore
tokenized, and reported if they have few characters per token. Capitals, digits and separators can break
up an identifier as badly, so a string is spared if its letter runs by themselves tokenize like words.
Scanning and redacting are single scans without a shuffle.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.llm.texts import TextBatch, build_byte_mask, map_text_batches
from tidewatt.llm.vocabulary import SPLIT_PATTERN, read_ranks

SECRET_TYPES = ("assign", "access", "hex", "random")

# Kind, pattern, the group that is measured and its least length. Shorter matches are dropped.
_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_MIN_BARE_SECRET_LENGTH = 20

_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"

# Random by design, but no credentials.
_DIGEST_PATTERNS = (
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",  # MD5, SHA
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUID
    r"sha(?:1|256|384|512)-[a-z0-9+/]+",  # subresource integrity
    r"(?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})",  # ULID
)

# The letter runs that names and paths are made of: a word or an acronym.
_NAME_PART = r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"

# Random letters have about 1.7 to a token, and words more than this.
_MIN_LETTERS_PER_WORD_TOKEN = 2.25

# A number may carry this many letters, like the T and Z of a timestamp.
_LETTERS_IN_NUMBER = 2

# A string of fewer different characters is a filler or a mask, however badly it tokenizes.
_MIN_DISTINCT = 8

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class RandomnessCriteria:
    """A string of ``min_length`` key characters or more is random below ``max_characters_per_token``.

    Random base64 has about 1.4 characters per token, random hexadecimal 1.8 and prose 4.
    """

    min_length: int = 20
    max_characters_per_token: float = 2.0


def find_secrets(
    documents: DataFrame,
    ranks_path: str,
    test: RandomnessCriteria = RandomnessCriteria(),
    word_ranks_paths: Sequence[str] = (),
) -> DataFrame:
    """Add ``secrets``: ``kind``, ``start`` and exclusive ``end`` in code points, by start and then ``KINDS``.

    The patterns match leftmost and without overlap within a kind, and a span is the whole match. The
    token test, under the tiktoken file ``ranks_path``, adds ``random`` spans that no such span contains.
    ``word_ranks_paths`` are further tiktoken files that only serve to recognise words of other languages.
    A null or empty text has none. Every row is scanned by itself, also if it is repeated or has no id.
    """
    ranks = read_ranks(ranks_path)
    word_ranks = [read_ranks(path) for path in word_ranks_paths]
    spans = "array<struct<kind: string, start: long, end: long>>"
    return documents.withColumn(
        "secrets",
        map_text_batches(
            lambda: SecretScanner(ranks, test, word_ranks).scan, spans, "text"
        ),
    )


def redact_secrets(
    documents: DataFrame,
    ranks_path: str,
    test: RandomnessCriteria = RandomnessCriteria(),
    placeholder: str = "[SECRET]",
    word_ranks_paths: Sequence[str] = (),
) -> DataFrame:
    """Put ``placeholder`` in ``text`` for each span of ``find_secrets``, once where spans overlap.

    All rows stay. Texts without secrets, null ones too, are unchanged.
    """
    ranks = read_ranks(ranks_path)
    word_ranks = [read_ranks(path) for path in word_ranks_paths]

    def prepare():
        scanner = SecretScanner(ranks, test, word_ranks)
        return lambda texts: scanner.redact(texts, placeholder)

    return documents.withColumn(
        "text", F.coalesce(map_text_batches(prepare, "string", "text"), "text")
    )


class SecretScanner:
    """Scans one task's texts."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        test: RandomnessCriteria,
        word_ranks: Sequence[dict[bytes, int]] = (),
    ) -> None:
        self._test = test
        self._encoding = _build_encoding(ranks)
        self._word_encodings = [self._encoding, *map(_build_encoding, word_ranks)]
        self._patterns = [
            (kind, re.compile(pattern), *rule) for kind, pattern, *rule in _PATTERNS
        ]
        self._candidates = re.compile(
            f"([{re.escape(_KEY_CHARACTERS)}]{{{test.min_length},}})={{0,2}}"
        )
        self._digest = re.compile(
            f"(?<![a-z0-9])(?:{'|'.join(_DIGEST_PATTERNS)})(?![a-z0-9])", re.IGNORECASE
        )
        self._name_part = re.compile(_NAME_PART)

    def scan(self, texts: TextBatch) -> pa.Array:
        return pa.array(
            [self.spans(text) if text else [] for text in self._suspects(texts)],
            pa.list_(_SPAN_TYPE),
        )

    def redact(self, texts: TextBatch, placeholder: str) -> pa.Array:
        """The redacted texts; null where there is nothing to redact."""
        found = (
            (text, self.spans(text) if text else []) for text in self._suspects(texts)
        )
        return pa.array(
            [_replace(*pair, placeholder) if pair[1] else None for pair in found],
            pa.string(),
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = [
            (kind, *match.span())
            for kind, pattern, group, length in self._patterns
            for match in pattern.finditer(text)
            if len(match[group]) >= length
        ]
        covered = np.zeros(len(text), dtype=bool)
        for _, start, end in spans:
            covered[start:end] = True
        spans += [
            ("random", *match.span())
            for match in self._candidates.finditer(text)
            if not covered[slice(*match.span(1))].all() and self._is_random(match[1])
        ]
        return sorted(spans, key=lambda span: (span[1], SECRET_TYPES.index(span[0])))

    def _is_random(self, candidate: str) -> bool:
        rest = self._digest.sub("", candidate)
        if len(rest) < self._test.min_length or len(set(rest)) < _MIN_DISTINCT:
            return False
        n_tokens = len(self._encoding.encode_ordinary(rest))
        return len(
            rest
        ) < self._test.max_characters_per_token * n_tokens and not self._is_identifier(
            rest
        )

    def _is_identifier(self, text: str) -> bool:
        """A number, or made of letter runs that tokenize like words in one of the vocabularies."""
        runs = self._name_part.findall(text)
        n_letters = sum(map(len, runs))
        return n_letters <= _LETTERS_IN_NUMBER or any(
            n_letters
            >= _MIN_LETTERS_PER_WORD_TOKEN
            * sum(_count_word_tokens(run, encoding) for run in runs)
            for encoding in self._word_encodings
        )

    def _suspects(self, texts: TextBatch) -> Iterator[str | None]:
        """Each text, or None if it has neither a keyword nor a run of key characters that could match."""
        runs = texts.words(build_byte_mask(_KEY_CHARACTERS.encode()))
        long_runs = np.flatnonzero(
            runs.ends - runs.starts
            >= min(self._test.min_length, _MIN_BARE_SECRET_LENGTH)
        )
        has_long_run = np.diff(np.searchsorted(long_runs, runs.bounds)) > 0
        for text, lowered, suspect in zip(texts, texts.lower(), has_long_run):
            yield (
                text.decode(errors="replace")
                if suspect or any(k in lowered for k in _KEYWORDS)
                else None
            )


def _build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_word_tokens(run: str, encoding: tiktoken.Encoding) -> int:
    """The tokens that letters take in prose: after a space, in lower case or, like an acronym, as written."""
    return min(
        len(encoding.encode_ordinary(f" {spelling}")) for spelling in {run, run.lower()}
    )


def _replace(text: str, spans: list[tuple[str, int, int]], placeholder: str) -> str:
    pieces, copied = [], 0
    for _, start, end in spans:
        if start >= copied:
            pieces += [text[copied:start], placeholder]
        copied = max(copied, end)
    return "".join([*pieces, text[copied:]])
