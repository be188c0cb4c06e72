"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tidewatt.llm.texts import TextBatch

# Synthetic texts covering whitespace variants, special tokens, non-Latin scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two  words\n",
    "it's we'll I'M 12345 3.14 a,b;c\n\n\nend  ",
    "a \u00a0 b\u2003\n c\u3000 \u0085d \x1c e\x00f",
    "<|endoftext|>",
    "before\n\n <|endoftext|>  after<|endoftext|><|endoftext",
    "Ünï çödé ẞ İstanbul Привет 世界 🙂👍🏽 e\u0301",
    "a\u088f's letter is newer than the tokenizers",
    "x" * 3000,
]

FRAGMENTS = [
    *" \n\t\r\u00a0\u2028\x1f'.,!<|é世1aZ",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouä"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def make_embeddings_df(
    spark: SparkSession, vectors: list, labels: list | None = None, ids=None
) -> DataFrame:
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_text_batch(texts: list[str]) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.string()))


def write_documents(data_dir: Path, texts: list) -> str:
    """Write ``texts`` as a documents table with IDs starting at 0, and return the data directory."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_texts(sample_dir: str) -> list[str]:
    return pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
