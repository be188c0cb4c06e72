"""Test all jobs and pipeline stages on empty and edge-case tables, and against reference SQL if available."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    collect_sorted,
    generate_words,
)
from tidewatt.llm import (
    byte_bpe,
    jobs,
    secrets,
    statements,
    substrings,
    token_counts,
    toxicity,
)
from tidewatt.llm.__main__ import main
from tidewatt.llm.vocabulary import tokenizer_path

PER_DOCUMENT_JOBS = [
    jobs.toxicity_scores,
    jobs.repeated_substrings,
    jobs.licence_findings,
    jobs.simhash_groups,
    jobs.document_token_counts,
    jobs.secret_findings,
    jobs.byte_bpe_digests,
]
OTHER_JOBS = [
    jobs.packed_sequences,
    jobs.nearest_embeddings,
    jobs.duplicate_embeddings,
    corpus_pipeline.run,
]

CONFLICTING_COLUMNS = (
    "doc variant row node group start spans Score kept removed n_words n_tokens secrets token_ids length "
    "offset toxic content copies lists rank family words old_length a.b"
).split()


def write_tables(data_dir, texts, ids, labels, vectors):
    tables = {
        "documents": {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(
                [len(text) if text else None for text in texts], pa.int64()
            ),
        },
        "labels": {
            "doc_id": pa.array(ids, pa.int64()),
            "toxic": pa.array(labels, pa.int32()),
        },
        "embeddings": {
            "vec_id": pa.array([i // 2 * 20 for i in range(len(vectors))], pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array([i % 3 or None for i in range(len(vectors))], pa.int32()),
        },
    }
    for name, columns in tables.items():
        n_rows = len(next(iter(columns.values())))
        extra_columns = {
            col: pa.array(["x"] * n_rows, pa.string())
            for col in CONFLICTING_COLUMNS
            if col not in columns
        }
        pq.write_table(pa.table(columns | extra_columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    words = generate_words(0, 5000)
    long_text = " ".join(words[i * i % 4999] + words[i % 7] for i in range(170_000))
    texts = [*EDGE_CASE_TEXTS, long_text, "twice", "twice", "same id", "no id", None]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, 50, None, None]
    labels = [
        1 if text == "one" else (0, 0, None)[i % 3] for i, text in enumerate(texts)
    ]
    vectors = [[1.0, 2.0]] * 5 + [None, [], [0.0], [None, 1.0], [float("nan")], [3.0]]
    return write_tables(tmp_path_factory.mktemp("odd"), texts, ids, labels, vectors)


@pytest.mark.parametrize(
    "job", PER_DOCUMENT_JOBS + OTHER_JOBS, ids=lambda job: job.__name__
)
def test_job_handles_edge_case_and_empty_tables_with_same_schema(
    spark, tmp_path, odd_folder, job
):
    edge_case_df = job(spark, odd_folder)
    empty_df = job(spark, write_tables(tmp_path, [], [], [], []))
    rows = collect_sorted(edge_case_df)
    assert rows and empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes
    if job in PER_DOCUMENT_JOBS:
        assert [row.doc_id for row in rows] == pq.read_table(
            f"{odd_folder}/documents.parquet"
        )[0].to_pylist()


def test_operators_overwrite_only_their_output_columns(spark, odd_folder):
    docs = jobs.read_table(spark, odd_folder, "documents").filter("doc_id = 4")
    ranks_path = tokenizer_path(jobs.TOKENIZER_RANKS)
    results = {
        "spans Score": toxicity.score_toxicity(
            docs, jobs.train_toxicity_model(spark, docs, odd_folder)
        ),
        "removed n_words": substrings.remove_repeated_substrings(docs),
        "n_tokens": token_counts.count_tokens(docs, tokenizer_path(jobs.TOKENIZER)),
        "secrets": secrets.find_secrets(docs, ranks_path),
        "token_ids": byte_bpe.encode_texts(docs, ranks_path),
    }
    for overwritten_columns, result_df in results.items():
        row = result_df.first().asDict()
        assert [
            name for name in CONFLICTING_COLUMNS if row.get(name) != "x"
        ] == overwritten_columns.split()
        assert len(row) == len(result_df.columns)


def test_cli_saves_job_output(spark, tmp_path):
    data_dir = write_documents(tmp_path, ["two words"])
    main(
        [
            "document_token_counts",
            "--data-dir",
            data_dir,
            "--save",
            f"{data_dir}/counts",
        ],
        spark,
    )
    assert spark.read.parquet(f"{data_dir}/counts").collect() == [(0, 9, 2, False)]


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    # The toxic word and the password are synthetic test data.
    clean_texts = [" ".join(generate_words(i, 80)) for i in range(60)]
    toxic_texts = [
        " ".join(
            [
                *generate_words(100 + i, 40),
                "grazzle",
                *generate_words(200 + i, 9),
                "grazzle",
            ]
        )
        for i in range(15)
    ]
    partial_duplicate = " ".join([*generate_words(300, 90), *generate_words(1, 30)])
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[0].upper().replace("Ä", "ä"),
        partial_duplicate,
        " ".join(generate_words(2, 25)),
        "password=abcdef",
    ]
    data_dir = write_tables(
        tmp_path,
        texts,
        range(len(texts)),
        [int(text in toxic_texts) for text in texts],
        [],
    )
    after_simhash = dict(enumerate(clean_texts)) | {i: texts[i] for i in (76, 77, 78)}
    after_substrings = dict(enumerate(clean_texts)) | {
        76: " ".join(generate_words(300, 90)) + " ",
        78: texts[78],
    }
    expected_by_stage = [
        after_simhash | {75: texts[75]},
        after_simhash,
        after_substrings,
        after_substrings | {78: "[SECRET]"},
    ]

    docs = input_docs = jobs.read_table(spark, data_dir, "documents")
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert {row[0]: row[1:] for row in docs.collect()} == {
            doc_id: (text, len(text), *"x" * len(CONFLICTING_COLUMNS))
            for doc_id, text in expected_texts.items()
        }
    chunks = corpus_pipeline.pack(spark, docs, data_dir).collect()
    assert {row.doc_id for row in chunks} == after_substrings.keys()


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.repeated_substrings, statements.REPEATED_SUBSTRINGS_SQL),
        (jobs.duplicate_embeddings, statements.DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["substrings", "embeddings"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
            )
        assert collect_sorted(job(spark, sample_dir)) == sorted(
            connection.execute(sql).fetchall()
        )
