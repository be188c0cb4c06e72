"""Tests for the CRF tagger against brute-force enumeration, and for toxicity scores on held-out rows."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_words,
)
from tidewatt.llm import jobs, toxicity
from tidewatt.llm.crf import forward_backward

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 4.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-1, 2, 11)
    offsets = np.array([0, 6, 6, 7, 11])
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(
        tag_sequences @ scores + coupling * pairs @ ~np.isin(np.arange(1, 11), offsets)
    )
    marginals, pairwise_marginals = forward_backward(scores, coupling, offsets)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def make_toxic_texts():
    """Made up for the test: every fifth text calls somebody a "wuxful grazzle"."""
    rng, texts = random.Random(0), []
    for doc_id in range(200):
        words = generate_words(doc_id, 60)
        if doc_id % 5 == 0:
            words.insert(rng.randrange(60), "wuxful grazzle")
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("marked", [False, True])
def test_learns_spans_from_span_annotations_or_document_labels(spark, marked):
    texts = make_toxic_texts()
    starts = [text.find("wuxful") for text in texts]
    rows = [
        (n, int(start >= 0), [(start, start + 14)] if start >= 0 else None)
        for n, start in enumerate(starts)
    ]
    labels_df = spark.createDataFrame(
        [*rows, rows[0], (1, None, None), (None, 1, None)],
        f"{LABEL_SCHEMA}, spans array<struct<start: long, end: long>>",
    )
    model = toxicity.fit_toxicity(
        make_documents_df(spark, texts),
        labels_df if marked else labels_df.drop("spans"),
    )
    unseen_df = make_documents_df(
        spark,
        [
            "Bäbä 🙂 “Wuxful GRAZZLE”, kota.",
            " ".join(generate_words(999, 50)),
            *EDGE_CASE_TEXTS,
        ],
    )
    toxic_row, *clean_rows = collect_sorted(toxicity.score_toxicity(unseen_df, model))
    assert toxic_row.score > 0.5 and toxic_row.spans == [(8, 22)]
    assert all(0 <= row.score < 0.1 and not row.spans for row in clean_rows)
    assert (
        collect_sorted(toxicity.drop_toxic(unseen_df, model))
        == collect_sorted(unseen_df)[1:]
    )


def test_learns_rare_insult_repeated_in_three_toxic_texts(spark):
    # Synthetic data: three toxic texts repeat "zwyxel", and three clean texts each contain it once.
    texts = make_toxic_texts()
    labels = [int("wuxful" in text) for text in texts] + [1, 1, 1, 0, 0, 0]
    texts += [
        " zwyxel ".join(generate_words(500 + n, repeats + 1))
        for n, repeats in enumerate([4, 3, 3, 1, 1, 1])
    ]
    labels_df = spark.createDataFrame(list(enumerate(labels)), LABEL_SCHEMA)
    model = toxicity.fit_toxicity(make_documents_df(spark, texts), labels_df)
    unseen_df = make_documents_df(spark, [" zwyxel ".join(generate_words(999, 7))])
    assert toxicity.score_toxicity(unseen_df, model).first().score >= toxicity.THRESHOLD


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents_df = make_documents_df(spark, make_toxic_texts())
    weights = []
    for name, should_flip in (("true", F.lit(False)), ("flipped", jobs.is_held_out())):
        label_col = (
            ((F.col("doc_id") % 5 == 0) != should_flip).cast("int").alias("toxic")
        )
        documents_df.select("doc_id", label_col).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        model = jobs.train_toxicity_model(spark, documents_df, str(tmp_path / name))
        weights.append([*model.tagger.weights, *model.coefficients])
    assert weights[0] == weights[1]


@pytest.mark.parametrize(
    "rows, toxic", [([], False), ([(0, 0), (4, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_single_class_or_empty_labels_give_constant_prediction(spark, rows, toxic):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = toxicity.fit_toxicity(
        documents_df, spark.createDataFrame(rows, LABEL_SCHEMA)
    )
    assert {
        row.score >= 0.3
        for row in toxicity.score_toxicity(documents_df, model).collect()
    } == {toxic}
