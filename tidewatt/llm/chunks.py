"""Chunk-level caching, so that each task tokenizes each distinct word only once.

A byte-level BPE pre-token never crosses the position before a space or newline that is followed by a
visible character, or the boundary from a letter to punctuation. Texts are split at these positions into
chunks, typically a word with its leading space, so a text's tokens are the concatenation of its chunks'
tokens. Chunks repeat heavily in a corpus, which makes them worth caching.
"""

import string
import struct
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from tidewatt.llm.arrays import lengths_to_offsets, concat_ranges
from tidewatt.llm.texts import TextBatch, build_byte_mask

TOKEN_ID_DTYPE = np.dtype("<u4")

# Control characters, the space, and the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

_LETTERS = build_byte_mask(string.ascii_letters.encode())
_SPACE = build_byte_mask(b" ")
_LINE_BREAK = build_byte_mask(b"\n")

_CACHE_BYTES = 96 * 1024 * 1024
_BYTES_PER_ENTRY = 150


class ChunkCache:
    """Memoizes ``compute`` per chunk. The cache is cleared when it exceeds its size limit.

    Texts are never split inside or directly before ``special_strings``, because the tokenizer matches
    those before pre-tokenization.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        special_strings: Sequence[str] = (),
    ) -> None:
        self._compute = compute
        ambiguous_bytes = {
            *_WHITESPACE_LEAD_BYTES,
            *(special.encode()[0] for special in special_strings),
        }
        self._visible = build_byte_mask(set(range(256)) - ambiguous_bytes)
        self._marks = build_byte_mask(
            set(string.punctuation.encode()) - set("".join(special_strings).encode())
        )
        self._known: dict[bytes, object] = {}
        self._size = 0

    def look_up(self, texts: TextBatch) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the distinct chunks' values, each chunk's index into them, and per-text chunk offsets."""
        split_offsets = self._cuts(texts)
        chunks = texts.cut_at(split_offsets).dictionary_encode()
        values = self._values(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        return (
            values,
            chunks.indices.to_numpy(),
            np.searchsorted(split_offsets, texts.bounds),
        )

    def token_ids(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. ``compute`` must return ``TOKEN_ID_DTYPE`` bytes."""
        encoded, indices, offsets = self.look_up(texts)
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_ID_DTYPE.itemsize
        )
        chunk_lengths = lengths[indices]
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[indices], chunk_lengths)],
            lengths_to_offsets(chunk_lengths)[offsets],
        )

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        next_is_visible = texts.flags(self._visible)[1:]
        line_break = texts.flags(_LINE_BREAK)[:-1] & next_is_visible
        is_boundary = np.zeros(len(texts.data) + 1, dtype=bool)
        is_boundary[:-2] = line_break | (texts.flags(_SPACE)[:-1] & next_is_visible)
        is_boundary[1:-1] |= line_break | (
            texts.flags(_LETTERS)[:-1] & texts.flags(self._marks)[1:]
        )
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _values(self, chunks: list[bytes]) -> list:
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        misses = [chunk for chunk in chunks if chunk not in self._known]
        values = self._compute([chunk.decode(errors="replace") for chunk in misses])
        self._known.update(zip(misses, values, strict=True))
        self._size += _BYTES_PER_ENTRY * len(misses) + (
            1 + TOKEN_ID_DTYPE.itemsize
        ) * sum(map(len, misses))
        return list(map(self._known.__getitem__, chunks))


def is_plain_word(chunk: str) -> bool:
    """Return whether a chunk is only letters after an optional space, and thus a single pre-token."""
    return chunk.removeprefix(" ").isalpha()


def ids_to_bytes(id_lists: Iterable[Sequence[int]]) -> list[bytes]:
    """Serialize each list of token ids as ``TOKEN_ID_DTYPE`` bytes."""
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]
