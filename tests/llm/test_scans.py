"""Tests for secret and licence scanning on hand-labelled texts. All credentials are fake."""

import hashlib
import random
import re
import string

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents_df,
    write_documents,
    collect_sorted,
    generate_words,
    read_sample_texts,
)
from tidewatt.llm import jobs, licences, secrets
from tidewatt.llm.licence_model import fit_licence_model
from tidewatt.llm.vocabulary import read_ranks, tokenizer_path

# Fake credentials, for testing only.
RANDOM_KEY = "q7ZxK2vP9mWd4RtY8bNc3LfH6sJg"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


@pytest.fixture(scope="module")
def scanner():
    return secrets.SecretScanner(
        read_ranks(tokenizer_path(jobs.TOKENIZER_RANKS)), secrets.RandomnessCriteria()
    )


@pytest.mark.parametrize(
    "text, spans",
    [
        ("é🙂 PassWord : 'abc123' x", [("assign", 3, 21)]),
        ("token=abcde", []),
        ("ſecret=abcdefgh", []),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:-1]}", [("access", 1, 21)]),
        ("apikey=" + "0f" * 12, [("assign", 0, 31), ("hex", 7, 31)]),
        ("0f" * 11 + "a", []),
        (f"use {RANDOM_KEY}== here", [("random", 4, 34)]),
        (f"secret={RANDOM_KEY}", [("assign", 0, 35)]),
        (
            "3f2b8c1e-9d4a-4b7e-a6c5-0e1f2a3b4c5d and 9E107D9D372BB6826BD81D3542A419D6",
            [],
        ),
        (f"sha256-{RANDOM_KEY}", []),
        (
            "AbstractHTTPRequestHandlerFactory max_retry_count_per_host /usr/lib/python3/site-packages",
            [],
        ),
        ("2025-03-30T17-00-00Z_000123456 Donaudampfschifffahrtsgesellschaft", []),
        (
            "SSL_OP_NO_TLS_V1_2_OR_OLD get_x_y_of_row_2_by_key_name 0000-1357-2468-9090-17",
            [],
        ),
    ],
)
def test_scanner_returns_expected_spans(scanner, text, spans):
    (detected_spans,) = scanner.scan(make_text_batch([text])).to_pylist()
    assert [tuple(span.values()) for span in detected_spans] == spans


def test_detects_random_keys_with_high_recall(scanner):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(500)
    ]
    assert sum(scanner.spans(key) == [("random", 0, 32)] for key in keys) >= 0.97 * len(
        keys
    )


@pytest.mark.parametrize(
    "alphabet, recall",
    [
        (string.ascii_uppercase + "234567", 0.99),
        (string.ascii_lowercase + string.digits, 0.99),
        (string.ascii_uppercase, 0.99),
        (string.ascii_lowercase, 0.95),
    ],
)
def test_detects_single_case_random_keys(scanner, alphabet, recall):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(2000)]
    assert sum(
        scanner.spans(key) == [("random", 0, 32)] for key in keys
    ) >= recall * len(keys)


def test_detects_and_redacts_single_case_keys_but_not_long_words(
    spark, tmp_path, data_root
):
    # The keys and the two compound words are synthetic.
    keys = [
        "seed KRUGKZDPNZ4GQZLSMVXHI3DFOJWWC5DB",
        "seed qzxkvpmwdrtybnclfhsjgxwqkzvjdpfm",
    ]
    long_words = re.findall(
        r"\b[A-Za-z][a-z]{19,}\b", " ".join(read_sample_texts(str(data_root / "sf0.1")))
    )
    clean_texts = [*long_words, "enschungkeitenpfzusch", "einpfschschheitpfkeit"]
    data_dir = write_documents(tmp_path, keys + clean_texts)
    findings = collect_sorted(jobs.secret_findings(spark, data_dir))
    assert long_words and [row.spans for row in findings] == ["random:5:37"] * 2 + [
        ""
    ] * len(clean_texts)
    redacted_df = corpus_pipeline.redact_secrets(
        spark, jobs.read_table(spark, data_dir, "documents"), data_dir
    )
    assert [row.text for row in collect_sorted(redacted_df)] == [
        "seed [SECRET]"
    ] * 2 + clean_texts


def test_base_spans_match_reference_regexes(spark, tmp_path, sample_dir):
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts(sample_dir)]
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = collect_sorted(jobs.secret_findings(spark, write_documents(tmp_path, texts)))
    for text, row in zip(texts, rows, strict=True):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, _, span in spans]
        assert list(row[1:4]) == [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert any(row.spans for row in rows)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"ä token={'0f' * 12}, then {RANDOM_KEY}.", *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        secrets.redact_secrets(
            make_documents_df(spark, texts), tokenizer_path(jobs.TOKENIZER_RANKS)
        )
    )
    assert [row.text for row in rows] == [
        "ä [SECRET], then [SECRET].",
        *EDGE_CASE_TEXTS,
    ]


# These notices are worded differently from every training example.
HELD_OUT_NOTICES = {
    "The code in this folder is provided under the MIT license; see the file COPYING.": "MIT",
    "Our tools are available under the Apache License 2.0": "Apache",
    "You can share it under the GNU General Public License (version 2 or newer).": "GPL",
    "This server is covered by the GNU Affero General Public License.": "AGPL",
    "The library falls under the\nGNU Lesser General Public License.": "LGPL",
    "Photo: A. Person, under CC BY-SA 4.0": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 license.": "CC-BY-NC",
    "Copyright (c) 2031 Example Ltd. All rights reserved.": "proprietary",
    "Copyright Example Ltd. All rights reserved. Licensed under the MIT License.": "MIT",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    f"{' '.join(generate_words(1, 400))} released under the BSD license {' '.join(generate_words(2, 400))}": "BSD",
    "Licensed under the Imaginary Widget License, version 9.": "unknown",
    "She renewed her driving license at the public office.": "unknown",
    "Wir fahren mit dem Zug, und MIT ist weit.": "unknown",
    "Tables are reserved for all guests with the rights to them.": "unknown",
}


@pytest.fixture(scope="module")
def licence_model():
    return fit_licence_model()


def test_classifies_held_out_notices_by_family_and_other_texts_as_unknown(
    spark, licence_model
):
    rows = collect_sorted(
        licences.scan_licences(
            make_documents_df(spark, [*HELD_OUT_NOTICES, *EDGE_CASE_TEXTS]),
            licence_model,
        )
    )
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.licence for row in rows))) == HELD_OUT_NOTICES
    )
    assert all(row[1:] == ("unknown", [], []) for row in rows[len(HELD_OUT_NOTICES) :])
    assert (licence_model.weights == 0).mean() > 0.5


def test_licence_scan_reports_findings_per_paragraph_and_preserves_duplicate_rows(
    spark, licence_model
):
    text = "Some words.\nReleased under the MIT License.\r\nMore words\n\nLicensed under CC BY-NC 4.0."
    first, second = licences.scan_licences(
        make_documents_df(spark, [text] * 2, [None] * 2), licence_model
    ).collect()
    assert first == second and first.licences == ["CC-BY-NC", "MIT"]
    assert [(f.paragraph, f.overlap, f.confirmed) for f in first.findings] == [
        (1, 1.0, True),
        (3, 1.0, True),
    ]


def test_model_learns_non_template_wording_from_labelled_paragraphs(
    spark, licence_model
):
    # Synthetic example texts.
    text_by_family = {
        "MIT": "Frei nutzbar gemäß der Expat-Lizenz",
        "proprietary": "Alle Rechte vorbehalten, Nachdruck verboten",
        "unknown": "Alle Gäste kennen ihre Rechte gemäß der Hausordnung",
    }
    rows = [
        (family, " ".join([text, *generate_words(n, 6)]))
        for n in range(70)
        for family, text in text_by_family.items()
    ]
    edge_case_rows = [
        (None, "a"),
        ("MIT", None),
        ("unknown", ""),
        ("unheard of", "b"),
        ("GPL", "Rechte " * 999),
    ]
    labelled_df = spark.createDataFrame(
        (rows[30:] + edge_case_rows) * 2, "family string, text string"
    )
    families, texts = zip(*rows[:30])
    documents_df = make_documents_df(spark, [*texts, *HELD_OUT_NOTICES])
    results = collect_sorted(
        licences.scan_licences(documents_df, fit_licence_model(labelled=labelled_df))
    )

    assert (
        tuple(
            row.findings[0].family if row.findings else "unknown"
            for row in results[:30]
        )
        == families
    )
    assert [row.licence for row in results] == ["unknown"] * 30 + list(
        HELD_OUT_NOTICES.values()
    )
    assert (
        fit_licence_model(labelled=labelled_df.limit(0)).weights
        == licence_model.weights
    ).all()


def test_detects_sample_licences_without_python_udfs(spark, sample_dir):
    family_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "proprietary",
    }
    findings_df = jobs.licence_findings(spark, sample_dir)
    expected = [
        [family for notice, family in family_by_notice.items() if notice in text]
        for text in read_sample_texts(sample_dir)
    ]
    assert [row.licences for row in collect_sorted(findings_df)] == expected and any(
        expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
