"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``documents``. Each stage's output is written as Parquet to shared
storage, so losing an executor requires recomputing at most part of one stage.

Null texts are treated as empty, an empty table produces no sequences, and other columns pass through
unchanged. If present, ``n_chars`` is updated whenever a stage modifies the text.
"""

from pyspark.sql import DataFrame, SparkSession

from tidewatt.llm import jobs, secrets, simhash, substrings, toxicity
from tidewatt.llm.texts import rewrite_texts
from tidewatt.llm.vocabulary import tokenizer_path
from tidewatt.workspace import new_run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that duplicate earlier text, and drop documents whose words are all removed."""

    def deduplicate_substrings(texts_df: DataFrame) -> DataFrame:
        deduplicated_df = substrings.remove_repeated_substrings(
            texts_df, jobs.REPEAT_WINDOW
        )
        return deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")

    return rewrite_texts(docs, deduplicate_substrings)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No documents are dropped."""
    ranks_path = tokenizer_path(jobs.TOKENIZER_RANKS)
    word_ranks_paths = [tokenizer_path(jobs.MULTILINGUAL_RANKS)]
    return rewrite_texts(
        docs,
        lambda df: secrets.redact_secrets(
            df, ranks_path, word_ranks_paths=word_ranks_paths
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    run_dir = new_run_path(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{run_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
