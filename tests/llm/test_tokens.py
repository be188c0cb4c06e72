"""Tests for token counts, byte-level BPE and packing against tokenizer libraries run on whole texts."""

import hashlib
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents_df,
    write_documents,
    collect_sorted,
    read_sample_texts,
    edge_case_text_strategy,
)
from tidewatt.llm import byte_bpe, jobs, packing, token_counts
from tidewatt.llm.packing import PackingRule
from tidewatt.llm.tokenizer import read_tokenizer_json
from tidewatt.llm.vocabulary import SPLIT_PATTERN, read_ranks, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER))


@pytest.fixture(scope="module")
def counter(tokenizer):
    definition = read_tokenizer_json(tokenizer_path(jobs.TOKENIZER))
    return token_counts.TokenCounter(
        definition, token_counts.find_single_token_strings(tokenizer)
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path(jobs.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(byte_bpe.build_sentencepiece_model(ranks), ranks)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (1022, 1023, 1024, 2047)),
        *read_sample_texts(sample_dir)[:300],
    ]


def test_token_counts_match_tokenizers_library(spark, tmp_path, tokenizer, texts):
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    rows = collect_sorted(
        jobs.document_token_counts(spark, write_documents(tmp_path, texts))
    )
    assert [row[1:] for row in rows] == [
        (len((t or "").encode()), n, n > 512) for t, n in zip(texts, counts)
    ]


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert token_counts.find_single_token_strings(tokenizer) == vocabulary.keys() - {
        "abc"
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tokenizer_path("word_bpe_49k.json"))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(batch=st.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_chunking_does_not_change_tokenization(
    counter, tokenizer, encoder, encoding, batch
):
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for text in batch]
    assert counter(make_text_batch(batch)).field("n_tokens").to_pylist() == counts
    assert encoder(make_text_batch(batch)).to_pylist() == [
        encoding.encode_ordinary(text) for text in batch
    ]


def test_encoding_matches_tiktoken_and_round_trips(spark, tmp_path, encoding, texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_texts = [encoding.encode_ordinary(text or "") for text in texts]
    expected = [
        (len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for ids, text in zip(encoded_texts, texts)
    ]
    assert [
        row[1:]
        for row in collect_sorted(
            jobs.byte_bpe_digests(spark, write_documents(tmp_path, texts))
        )
    ] == expected


def test_separate_encode_and_decode_match_combined_step(spark):
    path = tokenizer_path(jobs.MULTILINGUAL_RANKS)
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    rows = collect_sorted(
        byte_bpe.decode_ids(byte_bpe.encode_texts(documents_df, path), path)
    )
    assert rows == collect_sorted(byte_bpe.encode_and_decode(documents_df, path))


def test_serialised_model_scores_pieces_by_negative_rank(ranks):
    processor = SentencePieceProcessor(
        model_proto=byte_bpe.build_sentencepiece_model(ranks)
    )
    assert processor.unk_id() == len(ranks)
    assert [processor.get_score(rank) for rank in (0, 300, len(ranks) - 1)] == [
        0,
        -300,
        1 - len(ranks),
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.build_sentencepiece_model({b"a": 0})


def test_encoder_looks_up_only_entries_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"xyz": 257}
    model = byte_bpe.build_sentencepiece_model(ranks)
    texts = ["ab", "xyz", "xyzab"]
    encoding = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # Give a reachable entry the wrong ID so that looking it up would fail the assertion.
    encoder = byte_bpe.Encoder(model, ranks | {b"ab": 999})
    assert encoder(make_text_batch(texts)).to_pylist() == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        [ranks[b"a"], ranks[b"\xc3"]],
        [],
        None,
        [None],
        [-1],
        [len(ranks)],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "id int, token_ids array<int>"
    )
    decoded_rows = collect_sorted(
        byte_bpe.decode_ids(encoded_df, tokenizer_path(jobs.MULTILINGUAL_RANKS))
    )
    assert [row.decoded for row in decoded_rows] == [
        b"a\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_packing_preserves_all_tokens_and_leaves_no_gaps(
    spark, tmp_path, tokenizer, texts
):
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = list(range(len(ids), 0, -1024))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, piece_index, start, end - start, checksum))
    rows = jobs.packed_sequences(spark, write_documents(tmp_path, texts)).collect()
    assert sorted(row[:5] for row in rows) == expected

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= 1.03 * sum(sequence_lengths.values()) / 1024


def brute_force_best_fit(lengths, rule):
    capacity = rule.capacity()
    residual_capacities = []
    assignments = []
    weights = np.array(rule.weights) / capacity**2
    for length in lengths:
        demand = np.array([length, 1, length**2])
        costs = {
            sequence_id: (
                -(residual * (demand * weights)).sum()
                if rule.score == "dot-product"
                else ((residual - demand) ** 2 * weights).sum()
            )
            for sequence_id, residual in enumerate(residual_capacities)
            if (residual >= demand).all()
        }
        assignments.append(min(costs, key=costs.get, default=len(residual_capacities)))
        if not costs:
            residual_capacities.append(capacity.copy())
        residual_capacities[assignments[-1]] -= demand
    return assignments


@pytest.mark.parametrize("score", ["residual-norm", "dot-product"])
@pytest.mark.parametrize("documents, attention", [(64, None), (3, None), (64, 1500)])
def test_vector_best_fit_matches_brute_force(score, documents, attention):
    lengths = sorted(random.Random(1).choices(range(45), k=300), reverse=True)
    rule = PackingRule(64, documents, attention, (1.0, 0.5, 0.25), score)
    sequence_ids, _ = packing.vector_best_fit(lengths, rule)
    assert sequence_ids.tolist() == brute_force_best_fit(lengths, rule)


def test_duplicate_rows_are_distributed_across_shards_and_assembled_into_sequences(
    spark, tokenizer
):
    documents_df = make_documents_df(spark, ["one two three"] * 200, [7] * 200)
    pieces_df = packing.tokenize_and_split(
        documents_df, tokenizer_path(jobs.TOKENIZER), end_id=9, max_tokens=16
    )
    packed_df = packing.pack_pieces(
        pieces_df, PackingRule(max_tokens=16, max_documents=3), pieces_per_shard=50
    )
    sequences = packing.assemble_sequences(packed_df).collect()
    encoded_document = struct.pack("<4I", *tokenizer.encode("one two three").ids, 9)
    assert all(
        row.ids == encoded_document * len(row.doc_ids) and len(row.doc_ids) <= 3
        for row in sequences
    )
    assert sum(len(row.lengths) for row in sequences) == 200
    assert len({row.sequence_id >> 32 for row in sequences}) == 4


def pack_and_validate(spark, lengths, rule, pieces_per_shard):
    """Pack pieces, assert each is placed once with contiguous offsets, and return their lengths per sequence."""
    pieces_rdd = spark.sparkContext.parallelize(
        [(n, 0, length) for n, length in enumerate(lengths)], 1
    )
    pieces_df = spark.createDataFrame(pieces_rdd, "doc_id long, piece int, length long")
    packed_rows = packing.pack_pieces(pieces_df, rule, pieces_per_shard).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    return sorted(sequences.values())


@pytest.mark.parametrize(
    "lengths, rule, expected",
    [
        ([10] * 200, PackingRule(100), [[10] * 10] * 20),
        ([10] * 200, PackingRule(100, max_documents=5), [[10] * 5] * 40),
        (
            [10] * 200,
            PackingRule(100, max_attention=800, score="dot-product"),
            [[10] * 8] * 25,
        ),
        ([None] * 200, PackingRule(100, max_documents=10), [[0] * 10] * 20),
        ([100] * 59 + [101], PackingRule(100), [[100]] * 59 + [[101]]),
        ([60] * 60, PackingRule(130), [[60, 60]] * 30),
    ],
)
def test_repacks_partially_filled_sequences_across_shards(
    spark, lengths, rule, expected
):
    assert pack_and_validate(spark, lengths, rule, pieces_per_shard=25) == expected
