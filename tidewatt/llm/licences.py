"""Detect licence notices with a trained paragraph classifier, using only built-in Spark functions.

Each paragraph's word n-grams are joined to the model weights, and a softmax over the summed weights
predicts its licence family. A prediction is confirmed if the paragraph has enough n-gram overlap with
one of that family's templates. The model size is bounded regardless of corpus size, so it is broadcast.
Only paragraphs containing a vocabulary word are shuffled, each as a few n-gram ids.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.llm.licence_model import UNKNOWN, WORD_SEPARATOR_PATTERN, LicenceModel
from tidewatt.llm.texts import document_key
from tidewatt.operators.columns import with_column_once

# Match a blank line or a line break after the end of a sentence, so line-wrapped sentences are not split.
PARAGRAPH_SEPARATOR_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.6,
) -> DataFrame:
    """Detect licences and return ``doc_id``, ``licence``, ``licences`` and ``findings`` for each row.

    ``findings`` lists the paragraphs that ``classify_paragraphs`` assigns to a licence family with at
    least ``min_probability``. A finding is ``confirmed`` if its overlap is at least ``min_overlap``.
    ``licences`` holds the confirmed families sorted by name, and ``licence`` is the most probable one,
    with ties going to the name that sorts last. It is ``unknown`` if no finding is confirmed, including
    for null or empty text. Duplicate input rows each produce an output row.
    """
    finding = F.struct(
        "paragraph",
        "family",
        "probability",
        "template",
        "overlap",
        (F.col("overlap") >= min_overlap).alias("confirmed"),
    )
    findings_df = (
        classify_paragraphs(documents, model)
        .filter(
            (F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability)
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.array_sort(F.collect_list(finding)).alias("findings"))
    )
    findings = F.coalesce("findings", F.array())
    confirmed = F.filter(findings, lambda x: x["confirmed"])
    top_finding = F.array_max(
        F.transform(
            confirmed, lambda x: F.struct(x["probability"], x["family"].alias("f"))
        )
    )
    return (
        documents.select("doc_id", *document_key())
        .join(findings_df, _DOCUMENT_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.coalesce(top_finding["f"], F.lit(UNKNOWN)).alias("licence"),
            F.array_sort(F.array_distinct(confirmed["family"])).alias("licences"),
            findings.alias("findings"),
        )
    )


def classify_paragraphs(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict the licence family of each paragraph.

    Returns the ``document_key`` columns, the zero-based ``paragraph`` index, the predicted ``family`` and
    its ``probability``, that family's closest ``template``, and ``overlap``, the fraction of the
    template's n-grams found in the paragraph.

    Paragraphs with no vocabulary n-grams are omitted, as they would all get the same unknown prediction.
    """
    paragraphs = documents.select(
        *document_key(),
        F.split(F.col("text").cast("string"), PARAGRAPH_SEPARATOR_PATTERN).alias(
            "paragraphs"
        )
    ).select(
        *_DOCUMENT_KEY_COLUMNS,
        F.posexplode_outer("paragraphs").alias("paragraph", "text")
    )
    keywords = model.telling_words()
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    ngrams = (
        with_column_once(
            paragraphs, "words", F.split(F.lower("text"), WORD_SEPARATOR_PATTERN)
        )
        .filter(F.exists("words", lambda word: word.isin(keywords)))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "paragraph",
            F.explode_outer(F.concat("words", bigrams)).alias("ngram")
        )
    )
    vocabulary = documents.sparkSession.range(1).select(
        F.posexplode(_nested_literal(model.ngrams, "array<string>")).alias(
            "number", "ngram"
        )
    )
    features = (
        ngrams.join(F.broadcast(vocabulary), "ngram")
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "paragraph")
        .agg(F.array_sort(F.collect_set("number")).alias("numbers"))
    )

    weights = _nested_literal(model.weights.tolist(), "array<array<double>>")
    logits = F.aggregate(
        "numbers",
        _nested_literal(model.biases.tolist(), "array<double>"),
        lambda acc, ngram_id: F.zip_with(
            acc, F.get(weights, ngram_id), lambda a, b: a + b
        ),
    )
    scored_df = with_column_once(features, "logits", logits).withColumn(
        "top", F.array_max("logits")
    )
    family = F.get(
        _nested_literal(model.families, "array<string>"),
        (F.array_position("logits", F.col("top")) - 1).cast("int"),
    )
    probability = 1 / F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("top"))
    )
    return (
        scored_df.withColumns({"family": family, "probability": probability})
        .withColumn("closest", _closest_template(model))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "paragraph",
            "family",
            "probability",
            "closest.template",
            "closest.overlap"
        )
    )


def _closest_template(model: LicenceModel) -> Column:
    templates = _nested_literal(
        [
            {"family": family, "text": text, "numbers": ngram_ids}
            for family, text, ngram_ids in model.templates
        ],
        "array<struct<family: string, text: string, numbers: array<int>>>",
    )

    def score_template(template: Column) -> Column:
        n_shared = F.size(F.array_intersect(template["numbers"], "numbers"))
        overlap = F.try_divide(n_shared, F.size(template["numbers"]))
        return F.struct(overlap.alias("overlap"), template["text"].alias("template"))

    return F.array_max(
        F.transform(
            F.filter(templates, lambda x: x["family"] == F.col("family")),
            score_template,
        )
    )


def _nested_literal(value, data_type: str) -> Column:
    """Encode a nested value as a single literal, since ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
