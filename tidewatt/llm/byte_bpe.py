"""Byte-level BPE through a sentencepiece model that is written straight from a rank file.

Sentencepiece's BPE joins the adjacent pair whose concatenation has the highest score, and a rank file
asks for the lowest rank. With one character per byte, the score ``-rank`` and no normalisation, both
make the same merges. Nothing is trained. Encoding and decoding are scans without a shuffle.
"""

import codecs
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tidewatt.llm.arrays import (
    lengths_to_offsets,
    list_array,
    slice_by_size,
    struct_array,
)
from tidewatt.llm.chunks import ChunkCache, ids_to_bytes, is_plain_word
from tidewatt.llm.texts import TextBatch, map_text_batches, with_struct_fields
from tidewatt.llm.vocabulary import SPLIT_PATTERN, read_ranks

# Byte b is written as the letter U+0100 + b, so no piece holds a space or a control character.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))

# Values of the enumerations in sentencepiece's model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2

_MAX_IDS_PER_BATCH = 1_000_000


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids``, the ids that tiktoken gives ``text`` under a rank file, without special tokens.

    A null or empty text has no ids. Every row is encoded by itself, also if it is repeated or has no id.
    """
    ranks = read_ranks(ranks_path)
    model = build_sentencepiece_model(ranks)
    return documents.withColumn(
        "token_ids",
        map_text_batches(lambda: Encoder(model, ranks), "array<int>", "text"),
    )


def decode_ids(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for. They need not end on a whole character.

    It is null if the list is null, or holds a null or an id that the vocabulary lacks.
    """
    bytes_by_id = _invert_ranks(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for part in slice_by_size(
                lists.value_lengths().fill_null(0).to_numpy(), _MAX_IDS_PER_BATCH
            ):
                yield _decode(lists[part], bytes_by_id)

    return rows.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``decode_ids`` after ``encode_texts``, with one Python process per task instead of two."""
    ranks = read_ranks(ranks_path)
    model = build_sentencepiece_model(ranks)

    def prepare():
        encode = Encoder(model, ranks)
        bytes_by_id = _invert_ranks(ranks)

        def there_and_back(texts: TextBatch) -> pa.Array:
            ids = encode(texts)
            return struct_array(token_ids=ids, decoded=_decode(ids, bytes_by_id))

        return there_and_back

    return with_struct_fields(
        documents,
        map_text_batches(prepare, "token_ids array<int>, decoded binary", "text"),
    )


def build_sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks. The unknown piece comes last."""
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([b]) not in ranks for b in range(256)
    ):
        raise ValueError(
            "A byte-level vocabulary needs all 256 bytes, and ranks from 0 without gaps."
        )
    pieces = [
        _serialise_piece(
            _bytes_to_unicode(token) or "<empty>", -ranks[token], _NORMAL_PIECE
        )
        for token in sorted(ranks, key=ranks.get)
    ]
    model_type = _serialise_field(3, _BPE_MODEL)
    # No dummy prefix (3), no removal of extra white space (4) and no escaping of it (5).
    identity = (
        _serialise_field(1, b"identity")
        + _serialise_field(3, 0)
        + _serialise_field(4, 0)
        + _serialise_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            _serialise_piece("<unk>", 0, _UNKNOWN_PIECE),
            _serialise_field(2, model_type),
            _serialise_field(3, identity),
        ]
    )


class Encoder:
    """Encodes one task's texts."""

    def __init__(self, model: bytes, ranks: dict[bytes, int]) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._ranks = ranks
        # This engine has the same Unicode tables as tiktoken's. The regex module knows newer letters.
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        self._chunks = ChunkCache(self._encode_chunks)

    def __call__(self, texts: TextBatch) -> pa.Array:
        ids, bounds = self._chunks.token_ids(texts)
        return list_array(bounds, ids.astype(np.int32))

    def _split(self, chunk: str) -> list[str]:
        return (
            [chunk]
            if is_plain_word(chunk)
            else [part for part, _ in self._splitter.pre_tokenize_str(chunk)]
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [
            [pre_token.encode() for pre_token in self._split(chunk)] for chunk in chunks
        ]
        distinct = list({pre_token for pre_tokens in split for pre_token in pre_tokens})
        encoded = self._processor.encode(
            [_bytes_to_unicode(pre_token) for pre_token in distinct], num_threads=1
        )
        # A rank file takes a pre-token that it lists as one token, even if no merges lead there.
        ids = {
            pre_token: (
                [self._ranks[pre_token]]
                if len(merged) > 1 and pre_token in self._ranks
                else merged
            )
            for pre_token, merged in zip(distinct, encoded)
        }
        return ids_to_bytes(
            [i for pre_token in pre_tokens for i in ids[pre_token]]
            for pre_tokens in split
        )


def _invert_ranks(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode(lists: pa.ListArray, bytes_by_id: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    pieces = bytes_by_id.take(pa.array(ids, mask=(ids < 0) | (ids >= len(bytes_by_id))))
    bounds = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        lists.is_valid(), pc.binary_join(list_array(bounds, pieces), b""), None
    )


def _bytes_to_unicode(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _serialise_piece(text: str, score: float, kind: int) -> bytes:
    return _serialise_field(
        1,
        _serialise_field(1, text.encode())
        + _serialise_field(2, float(score))
        + _serialise_field(3, kind),
    )


def _serialise_field(number: int, value: int | float | bytes) -> bytes:
    """One field in the wire format of protocol buffers."""
    if isinstance(value, bytes):
        return (
            _serialise_varint(number << 3 | 2) + _serialise_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _serialise_varint(number << 3 | 5) + struct.pack("<f", value)
    return _serialise_varint(number << 3) + _serialise_varint(value)


def _serialise_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _serialise_varint(value >> 7)
    )
