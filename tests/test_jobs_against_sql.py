"""Tests that every job with a reference SQL query returns the same result as that query."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.building import append_parquet_file
from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.running import run_ahead
from tidewatt.plans.catalog import has_sql, get_jobs, get_job_sql
from tidewatt.sources.dataset import INPUT_TABLES

JOBS_WITH_SQL = [name for name in get_jobs() if has_sql(name)]
SORTED_JOBS = {"sort_by_interval", "trend_series", "index_distribution"}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_parquet_file(Path(table.path(empty_dir)), table.schema, [])
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": str(empty_dir),
    }


def assert_no_slow_operator(df: DataFrame) -> None:
    assert not set(SLOW_OPERATORS) & set(get_physical_plan(df).split())


@pytest.fixture(scope="module")
def guarded_writes(spark):
    """Check for slow operators in every intermediate DataFrame that a job writes or checkpoints."""
    dataframe_cls = type(spark.range(0))
    write = dataframe_cls.write.fget
    checkpoint = dataframe_cls.checkpoint

    def with_plan_check(action):
        def wrapper(df: DataFrame):
            assert_no_slow_operator(df)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(with_plan_check(write)))
        patch.setattr(dataframe_cls, "checkpoint", with_plan_check(checkpoint))
        yield


@pytest.fixture(scope="module")
def results(request, spark, folders, guarded_writes):
    def run_job(name: str, tables: str) -> tuple[DataFrame, list]:
        result_df = get_jobs()[name](spark, folders[tables])
        return result_df, result_df.collect()

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(request, results, folders, name, tables):
    expected = run_sql(get_job_sql(name), folders[tables])
    expected_rows = expected.fetchall()
    result_df, rows = results[request.node.nodeid].result()

    assert result_df.columns == expected.columns
    assert_same_rows(rows, expected_rows)
    assert_no_slow_operator(result_df)
    if name in SORTED_JOBS:
        assert [row[0] for row in rows] == [row[0] for row in expected_rows]
    if tables == "awkward":
        assert rows, "the made-up tables should give every job something to return"


@pytest.mark.parametrize("name", [name for name in get_jobs() if not has_sql(name)])
@pytest.mark.parametrize("tables", ["empty"])
def test_job_without_sql_accepts_empty_tables(request, results, name, tables):
    _, rows = results[request.node.nodeid].result()
    always_one_row = name in ("live_serving", "approx_distinct_keys")
    assert len(rows) == (1 if always_one_row else 0)
