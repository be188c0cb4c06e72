"""Jobs that run each operator on a data directory with its production settings.

The directory contains the ``documents``, ``labels`` and ``embeddings`` tables as ``<name>.parquet``.
When an operator returns text or token ids, its job returns digests instead so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm import (
    byte_bpe,
    embedding_dedup,
    licence_model,
    licences,
    neighbours,
    packing,
    secrets,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from tidewatt.llm.vocabulary import tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
TOKENIZER_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
REPEAT_WINDOW = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "toxic")
    )
    return toxicity.fit_toxicity(documents, labels)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece with its position in a sequence and a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        documents, tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(
        with_checksums, packing.PackingRule(max_tokens=SEQUENCE_TOKENS)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, toxicity score, predicted label and toxic spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        documents, train_toxicity_model(spark, documents, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return substrings.remove_repeated_substrings(documents, REPEAT_WINDOW).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and the paragraphs in which they were detected."""
    return licences.scan_licences(
        read_table(spark, data_dir, "documents"), licence_model.fit_licence_model()
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its component id."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups = simhash.near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(documents, tokenizer_path(TOKENIZER))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all secret spans.

    The spans also include random-looking strings.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    ranks_path = tokenizer_path(TOKENIZER_RANKS)
    word_ranks_paths = [tokenizer_path(MULTILINGUAL_RANKS)]
    return secrets.find_secrets(
        documents, ranks_path, word_ranks_paths=word_ranks_paths
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's multilingual token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks_path = tokenizer_path(MULTILINGUAL_RANKS)
    return byte_bpe.encode_and_decode(documents, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
