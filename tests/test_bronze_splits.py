"""Tests that Bronze is read in small input splits to limit per-task sort size. All rows are synthetic."""

import pytest

from tests.building import at, event, append_parquet_file
from tests.costs import measure_max_stage_tasks
from tidewatt.plans.catalog import get_jobs
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA, SILVER_SCHEMA
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.dataset import BRONZE_EVENTS

# Spark counts each file as at least 4 MB, so these files form 3 splits of 128 MB or 12 of 32 MB.
FILES, SMALL_SPLITS = 96, 12


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a Bronze table with one fetch of the same key per file. The last fetch sets the actual to null."""
    data_dir = tmp_path_factory.mktemp("splits")
    for file_index in range(FILES):
        actual = float(file_index) if file_index < FILES - 1 else None
        append_parquet_file(
            data_dir / "bronze_events.parquet",
            BRONZE_SCHEMA,
            [event(fetched=at(file_index), actual=actual)],
        )
    return data_dir


@pytest.fixture
def session(spark):
    """Create a session that uses full-size splits, as Spark does when tables are large relative to core count."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Avoid parallel file listing, which would add a stage with one task per file to streaming queries.
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", FILES)
    return session


def run_with_small_splits(session, job_name: str, data_dir) -> list:
    rows = []
    max_stage_tasks = measure_max_stage_tasks(
        session,
        lambda: rows.extend(get_jobs()[job_name](session, str(data_dir)).collect()),
    )
    assert max_stage_tasks == SMALL_SPLITS
    return rows


def test_bootstrap_silver_uses_small_splits(session, folder):
    assert [
        row[ACTUAL]
        for row in run_with_small_splits(session, "bootstrap_silver", folder)
    ] == [None]


def test_selects_latest_row_across_small_splits(session, folder):
    (row,) = run_with_small_splits(session, "latest_per_key", folder)
    assert row.fetched_at == at(FILES - 1).isoformat()


@pytest.mark.parametrize(
    ("setting", "splits"), [("1GB", SMALL_SPLITS), ("16m", 2 * SMALL_SPLITS)]
)
def test_read_preserves_session_config_and_respects_smaller_split_size(
    session, folder, setting, splits
):
    session.conf.set("spark.sql.files.maxPartitionBytes", setting)
    bronze_df = BRONZE_EVENTS.read(session, str(folder))
    assert (
        bronze_df.rdd.getNumPartitions() == splits and bronze_df.sparkSession is session
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == setting


def test_reconcile_silver_uses_small_splits(session, folder):
    append_parquet_file(
        folder / "silver_intervals.parquet", SILVER_SCHEMA, [event(fetched=at(0))]
    )
    (row,) = run_with_small_splits(session, "reconcile_silver", folder)
    assert row.status == "silver_behind"


def test_replay_silver_uses_small_splits(session, folder):
    assert [
        row[ACTUAL] for row in run_with_small_splits(session, "replay_silver", folder)
    ] == [None]


def test_bronze_table_read_uses_small_splits(session, folder):
    assert (
        BronzeTable(BRONZE_EVENTS.path(folder)).read(session).rdd.getNumPartitions()
        == SMALL_SPLITS
    )


def test_gold_stream_processes_backlog_in_small_splits(session, folder):
    (row,) = run_with_small_splits(session, "stream_gold_daily", folder)
    assert (row.intervals, row.actual_intervals) == (1, 0)


def test_silver_upsert_processes_backlog_in_small_splits(session, folder):
    assert [
        row[ACTUAL] for row in run_with_small_splits(session, "upsert_silver", folder)
    ] == [None]


def test_detects_withdrawn_actual_across_small_splits(session, folder):
    (row,) = run_with_small_splits(session, "withdrawn_actuals", folder)
    assert row.last_actual == FILES - 2
