"""Tests for substring deduplication against a reference that stores every word window in a set."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_words,
)
from tidewatt.llm.arrays import lengths_to_offsets
from tidewatt.llm.substrings import remove_repeated_substrings
from tidewatt.llm.suffix_automaton import SuffixAutomaton


def reference_substring_dedup(texts, window):
    seen, results = set(), []
    for text in texts:
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                len(words),
                len(removed_indices),
                [w for i, w in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def make_repetitive_texts():
    rng = random.Random(5)
    passage = generate_words(1, 60)
    long_passage = generate_words(2, 1500)
    texts = [
        " ".join(
            [
                *generate_words(100 + n, n % 30),
                *passage[n % 7 : 60 - n % 43],
                *generate_words(n, 9),
            ]
        )
        for n in range(80)
    ]
    texts += [
        " ".join(word if rng.random() > 0.03 else "edit" for word in long_passage)
        for _ in range(6)
    ]
    texts += [" ".join(rng.choices("ab", weights=[9, 1], k=400)) for _ in range(4)]
    texts += [
        "la " * 20,
        "na " * 21,
        "ta da " * 300,
        " ".join(generate_words(3, 300) * 3),
        "\n".join(long_passage),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        " ".join(passage).upper(),
        " ".join(long_passage[:10]),
        " ".join(long_passage[10:20]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "window, broadcast_bytes", [(20, 10**8), (20, 0), (5, 0), (1, 10**8)]
)
def test_removes_exactly_the_words_in_repeated_windows(spark, window, broadcast_bytes):
    texts = make_repetitive_texts()
    rows = collect_sorted(
        remove_repeated_substrings(
            make_documents_df(spark, texts), window, 700, broadcast_bytes
        )
    )
    results = [
        (row.n_words, row.n_removed, (row.text or "").encode().split()) for row in rows
    ]
    assert results == reference_substring_dedup(texts, window)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" a b c\n", "x\n\na  b\tc y\nz", "p a b c", None]
    rows = collect_sorted(
        remove_repeated_substrings(make_documents_df(spark, texts), window=3)
    )
    assert [row.text for row in rows] == [" a b c\n", "x\n\ny\nz", "p ", None]
    assert [row.removed for row in rows] == [[], [(1, 4)], [(1, 4)], []]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    documents_df = make_documents_df(
        spark, ["a b c"] * 3 + ["d e f", "d e f g"], [5, 5, None, 9, 9]
    )
    removed_counts = sorted(
        (str(row.doc_id), row.n_removed)
        for row in remove_repeated_substrings(documents_df, window=3).collect()
    )
    assert removed_counts == [("5", 0), ("5", 0), ("9", 0), ("9", 3), ("None", 3)]


@settings(max_examples=300, deadline=None)
@given(
    reference=st.lists(st.integers(0, 2), min_size=1, max_size=30),
    queries=st.lists(st.lists(st.integers(-1, 2), max_size=15), min_size=1, max_size=3),
    max_length=st.integers(1, 8),
)
def test_matching_statistics_match_brute_force_suffix_search(
    reference, queries, max_length
):
    first_end_positions = {(): -1}
    for end in range(len(reference)):
        for start in range(end + 1):
            first_end_positions.setdefault(tuple(reference[start : end + 1]), end)
    expected = []
    for query in queries:
        for stop in range(1, len(query) + 1):
            suffixes = (
                tuple(query[start:stop])
                for start in range(max(stop - max_length, 0), stop + 1)
            )
            longest_match = next(
                suffix for suffix in suffixes if suffix in first_end_positions
            )
            expected.append((len(longest_match), first_end_positions[longest_match]))
    symbols = np.array(
        [symbol for query in queries for symbol in query], dtype=np.int32
    )
    automaton = SuffixAutomaton.build(np.array(reference))
    assert (
        list(
            zip(
                *automaton.matching_statistics(
                    symbols, lengths_to_offsets(list(map(len, queries))), max_length
                )
            )
        )
        == expected
    )
