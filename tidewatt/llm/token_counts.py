"""Exact token counts with a shortcut for pre-tokens that are whole vocabulary entries.

That a string is in a BPE vocabulary does not mean that the merges arrive at it. So each entry is
merged once, before the job starts. Those that come out as one token are counted by lookup, and only
the other pre-tokens are merged. The job is one scan without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidewatt.llm.arrays import row_sums, struct_array
from tidewatt.llm.chunks import ChunkCache
from tidewatt.llm.texts import TextBatch, map_text_batches, with_struct_fields
from tidewatt.llm.tokenizer import ChunkTokenizer, read_tokenizer_json


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` under a byte-level BPE in the format of the tokenizers library.

    No special tokens are added, and one that is spelled out in a text counts as one token. A null or
    empty text has 0 of both. Every row is counted by itself, also if it is repeated or has no id.
    """
    definition = read_tokenizer_json(tokenizer_path)
    whole_tokens = find_single_token_strings(Tokenizer.from_str(definition))
    counts = "n_bytes long, n_tokens long"
    return with_struct_fields(
        documents,
        map_text_batches(
            lambda: TokenCounter(definition, whole_tokens), counts, "text"
        ),
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that the merges turn into exactly one token."""
    entries = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(
        entry for entry in entries if len(tokenizer.model.tokenize(entry)) == 1
    )


class TokenCounter:
    """Counts the bytes and tokens of one task's texts."""

    def __init__(self, definition: str, whole_tokens: frozenset[str]) -> None:
        self._tokenizer = ChunkTokenizer(definition)
        self._whole_tokens = whole_tokens
        self._chunks = ChunkCache(
            lambda new: list(map(self._count, new)), self._tokenizer.special_strings
        )

    def __call__(self, texts: TextBatch) -> pa.Array:
        counts, chunks, bounds = self._chunks.look_up(texts)
        n_tokens = row_sums(np.array(counts, np.int64)[chunks], bounds)
        return struct_array(n_bytes=np.diff(texts.bounds), n_tokens=n_tokens)

    def _count(self, chunk: str) -> int:
        pre_tokens = self._tokenizer.pre_tokens(chunk)
        if pre_tokens is None:
            return len(self._tokenizer.encode(chunk))
        return sum(
            1 if p in self._whole_tokens else len(self._tokenizer.merge(p))
            for p in pre_tokens
        )
