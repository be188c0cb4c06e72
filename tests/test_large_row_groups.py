"""Tests that a large, unsplittable Parquet row group is never sorted by a single task. All data is synthetic."""

import re
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    event,
    make_dataframe,
    append_parquet_file,
    to_naive_datetime,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.costs import measure_max_stage_tasks, measure_shuffle_bytes
from tidewatt.analytics.revisions import as_known_at
from tidewatt.operators.latest import latest_per_key
from tidewatt.operators.skew import aggregate_by_key
from tidewatt.plans.catalog import get_jobs
from tidewatt.quality.merges import batch_metrics, reconcile, stale_overwrites
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA, SILVER_SCHEMA
from tidewatt.sources.dataset import BRONZE_EVENTS

KEYS, FETCHES = 300_000, 4


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a single row group with one fetch per key per minute. The last fetch sets the actual to null."""
    folder = tmp_path_factory.mktemp("row_group")
    fetch_index = F.expr(f"id div {KEYS}")
    column_overrides = {
        "event_id": (F.col("id") % KEYS).cast("string"),
        "fetched_at": F.format_string("2025-03-30T12:%02d:00+00:00", fetch_index),
        ACTUAL: F.when(fetch_index < FETCHES - 1, fetch_index.cast("double")),
    }
    df = spark.range(KEYS * FETCHES, numPartitions=1).crossJoin(
        make_dataframe(spark, BRONZE_SCHEMA, [event()])
    )
    df.withColumns(column_overrides).drop("id").write.parquet(
        BRONZE_EVENTS.path(folder)
    )
    assert [
        pq.read_metadata(file).num_row_groups for file in folder.glob("*/part-*")
    ] == [1]
    return folder


def count_with_small_sorts(spark, job_name: str, folder, *columns: str) -> list[tuple]:
    """Assert that the job repartitions before sorting and return its row counts grouped by ``columns``."""
    result_df = get_jobs()[job_name](spark, str(folder))
    rows = []
    operators = re.findall(
        r"^\(\d+\) (Scan|Sort|Exchange)\b", get_physical_plan(result_df), re.MULTILINE
    )
    assert ("Scan", "Sort") not in pairwise(operators)
    assert (
        measure_max_stage_tasks(
            spark, lambda: rows.extend(result_df.groupBy(*columns).count().collect())
        )
        >= 10
    )
    return sorted(map(tuple, rows))


def test_latest_per_key_repartitions_before_sorting(spark, folder):
    counts = count_with_small_sorts(
        spark, "latest_per_key", folder, "fetched_at", ACTUAL
    )
    assert counts == [(at(FETCHES - 1).isoformat(), None, KEYS)]


@pytest.mark.parametrize(
    ("size", "tasks"), [(60, 8), (500, 50), (5_000, 200), (15_000, 300)]
)
def test_sort_task_count_scales_with_input_size(spark, size, tasks):
    df = spark.range(size)
    result_df = aggregate_by_key(
        df, ["id"], F.max(F.struct("id")), rows_per_task=10, max_sorted_rows=50
    )
    assert re.findall(
        r"hashpartitioning\(id#\w+, (\d+)\)", get_physical_plan(result_df)
    ) == [str(tasks)]


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_hot_key_in_large_input_is_preaggregated_before_shuffle(spark, hot_key):
    df = spark.range(100_000).selectExpr(
        f"if(id < 300, string(id % 100), {hot_key}) AS key",
        "sha2(string(id), 256) AS value",
    )
    max_value, rows = F.max("value"), []
    result_df = aggregate_by_key(
        df, ["key"], max_value, rows_per_task=1_000, max_sorted_rows=10_000
    )
    assert (
        measure_shuffle_bytes(spark, lambda: rows.extend(result_df.collect())) < 100_000
    )
    assert_same_rows(rows, df.groupBy("key").agg(max_value).collect())


def test_latest_per_key_supports_streaming_input_and_empty_key_list(spark, folder):
    assert latest_per_key(
        BRONZE_EVENTS.stream(spark, folder), ["event_id"], ["fetched_at"]
    ).isStreaming
    assert latest_per_key(spark.range(KEYS * FETCHES), [], ["id"]).collect() == [
        (KEYS * FETCHES - 1,)
    ]


def test_reconcile_silver_repartitions_before_sorting(spark, folder):
    silver_rows = [
        event(event_id="0", fetched=at(0)),
        event(event_id="1", fetched=at(FETCHES)),
        event(event_id="2", fetched=at(FETCHES - 1)),
        event(event_id="3", actual=None),
        event(event_id="unseen"),
    ]
    append_parquet_file(folder / "silver_intervals.parquet", SILVER_SCHEMA, silver_rows)
    single_row_statuses = [
        "conflict",
        "same",
        "silver_ahead",
        "silver_behind",
        "silver_only",
    ]
    counts = count_with_small_sorts(spark, "reconcile_silver", folder, "status")
    assert counts == [
        ("bronze_only", KEYS - 4),
        *((status, 1) for status in single_row_statuses),
    ]

    plan = get_physical_plan(get_jobs()["reconcile_silver"](spark, str(folder)))
    silver_tasks, bronze_tasks = map(
        int, re.findall(r"hashpartitioning\(event_id#\d+, (\d+)\)", plan)
    )
    assert silver_tasks == bronze_tasks >= 10


@pytest.mark.parametrize("partitions", [8, 16])
def test_reconcile_handles_hot_key_alongside_repartitioned_keys(
    spark, folder, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    skewed_key = F.expr("if(int(event_id) % 2 = 0, 'hot', event_id)")
    bronze_df = BRONZE_EVENTS.read(session, folder).withColumn("event_id", skewed_key)
    silver_df = make_dataframe(
        session,
        SILVER_SCHEMA,
        [event(event_id=event_id, fetched=at(0)) for event_id in ("hot", "1")],
    )
    counts = dict(reconcile(silver_df, bronze_df).groupBy("status").count().collect())
    assert counts == {"silver_behind": 2, "bronze_only": KEYS // 2 - 1}


@pytest.mark.parametrize(
    ("key", "stored", "tasks"),
    [
        ("if(int(event_id) % 2 = 0, 'hot', event_id)", 1, 12),
        ("event_id", 5_000_000, 50),
    ],
)
def test_reconcile_task_count_scales_with_larger_table(
    spark, folder, key, stored, tasks
):
    bronze_df = BRONZE_EVENTS.read(spark, folder).withColumn("event_id", F.expr(key))
    template_df = make_dataframe(spark, SILVER_SCHEMA, [event()]).drop("event_id")
    silver_df = (
        spark.range(stored).selectExpr("string(id) AS event_id").crossJoin(template_df)
    )
    plan = get_physical_plan(reconcile(silver_df, bronze_df))
    assert re.findall(r"hashpartitioning\(event_id#\d+, (\d+)\)", plan)[-1] == str(
        tasks
    )


def test_withdrawn_actuals_repartitions_before_sorting(spark, folder):
    counts = count_with_small_sorts(
        spark, "withdrawn_actuals", folder, "last_actual", "newest_fetch_ts"
    )
    assert counts == [(FETCHES - 2, to_naive_datetime(at(FETCHES - 1)), KEYS)]


@pytest.mark.parametrize(
    ("report", "columns", "counts"),
    [
        (stale_overwrites, ["stored_actual", "best_actual"], [(0.0, None, KEYS)]),
        (
            partial(as_known_at, moment=at(0)),
            [ACTUAL, "revised_since"],
            [(None, False, KEYS)],
        ),
        (
            batch_metrics,
            ["inserted", "stale_updates"],
            [(0, KEYS, FETCHES - 1), (KEYS, 0, 1)],
        ),
    ],
)
def test_reports_on_out_of_order_fetches_repartition_before_sorting(
    spark, folder, report, columns, counts
):
    reversed_ingested_at = F.col("ingested_at") - F.make_dt_interval(
        days=F.minute("fetched_at")
    )
    result_df = report(
        BRONZE_EVENTS.read(spark, folder).withColumn(
            "ingested_at", reversed_ingested_at
        )
    )
    operators = re.findall(
        r"^\(\d+\) (Scan|Sort|Exchange)\b", get_physical_plan(result_df), re.MULTILINE
    )
    assert operators[:3] == ["Scan", "Exchange", "Sort"]
    assert sorted(map(tuple, result_df.groupBy(*columns).count().collect())) == counts
