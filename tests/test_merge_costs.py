"""Large merges shuffle only the incoming batch, not the target table. All test data is synthetic."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import (
    at,
    event,
    make_dataframe,
    append_parquet_file,
    make_event_series,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.costs import capture_file_scans, measure_shuffle_bytes
from tidewatt.maintenance.silver import merge_batch
from tidewatt.operators.merge import MergePolicy
from tidewatt.operators.sieve import KeySieve
from tidewatt.plans.catalog import get_job_sql
from tidewatt.plans.upserts import upsert_newer_only
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA, SILVER_SCHEMA
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.published import current_folders
from tidewatt.sources.silver import SilverTable
from tidewatt.streaming.runner import finish
from tidewatt.streaming.upsert import (
    Batching,
    change_feed_table,
    start_upsert,
    start_upsert_with_change_feed,
)

STORED_ROW_COUNT = 300_000

# Lower bound on the size of a shuffle of the stored rows, since each key is 256 random bits.
STORED_KEY_BYTES = STORED_ROW_COUNT * 32


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled, to simulate batches too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def silver(session, tmp_path) -> SilverTable:
    table = SilverTable(session, str(tmp_path / "silver"))
    table.overwrite(make_keyed_events(session, SILVER_SCHEMA, 0, STORED_ROW_COUNT))
    return table


@pytest.fixture
def always_sieved(monkeypatch) -> None:
    """Force small tables to use the KeySieve rewrite path intended for large tables."""
    monkeypatch.setattr("tidewatt.sources.silver._SMALL_REWRITE_BYTES", 0)


def make_keyed_events(spark, schema, start_id: int, end_id: int, **fields) -> DataFrame:
    """Return a copy of one event for each ID in [start_id, end_id), keyed by the ID's SHA-256 hash."""
    literals = {name: F.lit(value) for name, value in event(**fields).items()}
    key = F.sha2(F.col("id").cast("string"), 256)
    return (
        spark.range(start_id, end_id)
        .withColumns(literals | {"event_id": key})
        .select(*schema.names)
    )


def count_by_column(df: DataFrame, column: str) -> dict:
    return dict(df.groupBy(column).count().collect())


@pytest.mark.parametrize("words", [1, 16, 2**20])
def test_key_sieve_has_no_false_negatives_or_lost_rows_at_any_saturation(spark, words):
    df = spark.range(1000).select(F.nullif("id", F.lit(1)).alias("id"))
    sieve = KeySieve(spark.range(0, 1000, 4), "id", words)
    candidates, others = (
        [key for (key,) in filter_fn(df).collect()]
        for filter_fn in (sieve.candidates, sieve.others)
    )
    assert set(candidates) >= set(range(0, 1000, 4))
    assert sorted(candidates + others, key=str) == sorted(
        [0, None, *range(2, 1000)], key=str
    )


def test_change_feed_does_not_shuffle_unchanged_rows(session, silver, tmp_path):
    make_keyed_events(
        session, BRONZE_SCHEMA, STORED_ROW_COUNT - 30, STORED_ROW_COUNT + 20, actual=1.0
    ).write.parquet(f"{tmp_path}/bronze")
    bronze_df = BronzeTable(f"{tmp_path}/bronze").read_stream(session)
    change_feed = change_feed_table(session, f"{tmp_path}/feed")

    def run_upsert() -> None:
        finish(
            start_upsert_with_change_feed(
                bronze_df, silver, change_feed, f"{tmp_path}/checkpoint"
            )
        )

    assert measure_shuffle_bytes(session, run_upsert) < STORED_KEY_BYTES
    assert count_by_column(change_feed.read(), "change_type") == {
        "update": 30,
        "insert": 20,
    }
    assert count_by_column(silver.read(), ACTUAL) == {
        110.0: STORED_ROW_COUNT - 30,
        1.0: 50,
    }


@pytest.mark.usefixtures("always_sieved")
def test_small_merges_do_not_accumulate_files(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path))
    for row in make_event_series([1.0] * 4):
        silver.merge(make_dataframe(spark, SILVER_SCHEMA, [row]))
    (folder,) = current_folders(spark, str(tmp_path))
    assert silver.read().count() == 4 and len(list(Path(folder).glob("*.parquet"))) <= 2


def test_merge_replaces_duplicate_target_keys_with_one_row(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path))
    silver.overwrite(
        make_dataframe(
            spark, SILVER_SCHEMA, [event(), event(), event(event_id=None, actual=2.0)]
        )
    )
    silver.merge(make_dataframe(spark, SILVER_SCHEMA, [event(actual=1.0)]))
    assert count_by_column(silver.read(), ACTUAL) == {1.0: 1, 2.0: 1}


def test_newer_fetch_merge_does_not_shuffle_unchanged_rows(session, silver):
    older_df = make_keyed_events(
        session, SILVER_SCHEMA, 0, 30, fetched=at(1), actual=1.0
    )
    newer_df = make_keyed_events(
        session, SILVER_SCHEMA, 30, 50, fetched=at(99), actual=2.0
    )
    shuffle_bytes = measure_shuffle_bytes(
        session, lambda: silver.merge(older_df.union(newer_df), MergePolicy.NEWER_FETCH)
    )
    assert shuffle_bytes < STORED_KEY_BYTES
    assert count_by_column(silver.read(), ACTUAL) == {
        110.0: STORED_ROW_COUNT - 20,
        2.0: 20,
    }


@pytest.mark.usefixtures("always_sieved")
def test_key_sieve_rewrites_of_late_batches_match_reference_sql(spark, awkward_dir):
    assert_matches_sql(
        upsert_newer_only(spark, awkward_dir),
        get_job_sql("upsert_newer_only"),
        awkward_dir,
    )


@pytest.mark.parametrize(("chosen", "used"), [(None, "zstd"), ("snappy", "snappy")])
def test_silver_uses_zstd_unless_session_sets_codec(session, tmp_path, chosen, used):
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    SilverTable(session, str(tmp_path)).overwrite(
        make_dataframe(session, SILVER_SCHEMA, [event()])
    )
    assert [file.suffixes[-2] for file in tmp_path.rglob("*.parquet")] == [f".{used}"]


def test_daily_batching_adds_no_extra_shuffle(session, tmp_path):
    make_keyed_events(session, BRONZE_SCHEMA, 0, 20_000).write.parquet(
        f"{tmp_path}/bronze"
    )
    bronze_df = BronzeTable(f"{tmp_path}/bronze").read_stream(session)
    silver = SilverTable(session, f"{tmp_path}/silver")

    def run_upsert() -> None:
        finish(
            start_upsert(
                bronze_df, silver, f"{tmp_path}/checkpoint", batching=Batching.DAILY
            )
        )

    # Expect two shuffles at 80 to 100 bytes per row: one to find the latest rows, one to lay out Silver's files.
    assert measure_shuffle_bytes(session, run_upsert) < 2 * 100 * 20_000
    assert silver.read().count() == 20_000


def test_untouched_rows_are_labelled_without_being_shuffled(session, silver):
    batch_df = make_keyed_events(
        session, BRONZE_SCHEMA, STORED_ROW_COUNT - 30, STORED_ROW_COUNT + 20
    )
    action_counts = {}
    shuffle_bytes = measure_shuffle_bytes(
        session,
        lambda: action_counts.update(
            count_by_column(merge_batch(batch_df, silver), "action")
        ),
    )
    assert shuffle_bytes < STORED_KEY_BYTES
    assert action_counts == {
        "untouched": STORED_ROW_COUNT - 30,
        "updated": 30,
        "inserted": 20,
    }


@pytest.mark.parametrize("policy", [MergePolicy.LAST_BATCH, MergePolicy.NEWER_FETCH])
def test_small_batch_scans_silver_once_to_compare_and_once_to_copy(
    session, silver, tmp_path, policy
):
    batch_df = make_keyed_events(
        session,
        SILVER_SCHEMA,
        STORED_ROW_COUNT - 30,
        STORED_ROW_COUNT + 20,
        fetched=at(99),
        actual=1.0,
    )
    scans = capture_file_scans(session, lambda: silver.merge(batch_df, policy))
    assert sum(f"{tmp_path}/silver/" in scan for scan in scans) == 2
    assert count_by_column(silver.read(), ACTUAL) == {
        110.0: STORED_ROW_COUNT - 30,
        1.0: 50,
    }


@pytest.mark.usefixtures("always_sieved")
@pytest.mark.parametrize("policy", [MergePolicy.LAST_BATCH, MergePolicy.NEWER_FETCH])
def test_saturated_key_sieve_does_not_drop_or_duplicate_edge_case_rows(
    spark, tmp_path, monkeypatch, policy
):
    monkeypatch.setattr("tidewatt.sources.silver.KeySieve", partial(KeySieve, words=1))
    yesterday = at(-24 * 60)
    ten_days_ago = at(-240 * 60)
    redelivered_row = event(yesterday, event_id="same")
    edge_case_rows = [
        event(event_id=None),
        event(event_id=None),
        {},
        {"event_id": ""},
        redelivered_row,
    ]
    unchanged_df = make_keyed_events(spark, SILVER_SCHEMA, 60, 3000).union(
        make_keyed_events(spark, SILVER_SCHEMA, 3000, 4000, start=yesterday)
    )
    unchanged_df = unchanged_df.union(
        make_dataframe(spark, SILVER_SCHEMA, edge_case_rows)
    )
    earliest, middle, latest = (
        event(fetched=at(minute), event_id="twice") for minute in (1, 5, 9)
    )
    replaced_df = make_dataframe(
        spark,
        SILVER_SCHEMA,
        [earliest, event(ten_days_ago, event_id="moves"), {"event_id": "bare"}],
    )
    replaced_df = replaced_df.union(make_keyed_events(spark, SILVER_SCHEMA, 0, 60))
    silver = SilverTable(spark, str(tmp_path))
    silver.overwrite(
        unchanged_df.union(replaced_df).union(
            make_dataframe(spark, SILVER_SCHEMA, [latest])
        )
    )

    incoming_df = make_dataframe(
        spark,
        SILVER_SCHEMA,
        [event(event_id="moves"), {"event_id": "bare", ACTUAL: float("nan")}, {}],
    )
    incoming_df = incoming_df.union(
        make_keyed_events(spark, SILVER_SCHEMA, 0, 60, actual=1.0)
    )
    silver.merge(
        incoming_df.union(
            make_dataframe(spark, SILVER_SCHEMA, [redelivered_row, middle])
        ).coalesce(1),
        policy,
    )

    expected_revision_df = make_dataframe(
        spark, SILVER_SCHEMA, [middle if policy is MergePolicy.LAST_BATCH else latest]
    )
    assert_same_rows(
        silver.read().collect(),
        unchanged_df.union(incoming_df).union(expected_revision_df).collect(),
    )


def test_merge_finds_changed_partitions_without_rereading_changes(session, tmp_path):
    silver = SilverTable(session, str(tmp_path))
    silver.overwrite(
        make_dataframe(session, SILVER_SCHEMA, make_event_series([1.0, 2.0]))
    )
    scans = capture_file_scans(
        session,
        lambda: silver.merge(
            make_dataframe(session, SILVER_SCHEMA, make_event_series([1.0]))
        ),
    )
    assert scans and not [scan for scan in scans if "stored#" in scan]


def test_change_feed_handles_null_duplicate_and_empty_rows(session, tmp_path):
    day_1, day_2, day_3 = ({"ingested_at": at(day * 24 * 60)} for day in (0, 1, 2))
    duplicate_row = event(event_id="twice")
    undated_row = {"event_id": "undated"}
    silver = SilverTable(session, f"{tmp_path}/silver")
    change_feed = change_feed_table(session, f"{tmp_path}/feed")
    silver.overwrite(
        make_dataframe(
            session, SILVER_SCHEMA, [duplicate_row, duplicate_row, undated_row, {}]
        )
    )
    silver.merge(make_dataframe(session, SILVER_SCHEMA, []))
    revised_rows = [
        duplicate_row | {ACTUAL: None} | day_1,
        {"event_id": ""} | day_1,
        event(event_id="undated") | day_3,
    ]
    append_parquet_file(
        tmp_path / "bronze",
        BRONZE_SCHEMA,
        [*revised_rows, *revised_rows, day_1, undated_row | day_2],
    )
    bronze_df = BronzeTable(f"{tmp_path}/bronze").read_stream(session)
    finish(
        start_upsert_with_change_feed(
            bronze_df, silver, change_feed, f"{tmp_path}/cp", batching=Batching.DAILY
        )
    )

    assert_same_rows(
        change_feed.read()
        .select("event_id", "change_type", "old_actual", "new_actual")
        .collect(),
        [("twice", "update", 110.0, None)] * 2
        + [("", "insert", None, None), ("undated", "update", None, 110.0)],
    )
    assert_same_rows(
        silver.read().collect(),
        make_dataframe(session, SILVER_SCHEMA, [*revised_rows, {}]).collect(),
    )
