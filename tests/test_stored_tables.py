"""Tests for Silver merges, repair jobs and the underlying table storage."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import functions as F

from tests.building import (
    NOON,
    at,
    event,
    make_feed,
    make_dataframe,
    append_parquet_file,
    make_event_series,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tidewatt.maintenance import bronze as bronze_jobs
from tidewatt.maintenance import silver as silver_jobs
from tidewatt.operators.latest import get_latest_revisions
from tidewatt.operators.merge import MergePolicy
from tidewatt.plans.defaults import PRUNED_BEFORE
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA
from tidewatt.sources.dataset import (
    API_RESPONSES,
    BRONZE_EVENTS,
    FEEDS,
    SILVER_INTERVALS,
)
from tidewatt.sources.parquet import write_partitioned
from tidewatt.sources.partitioned import AppendTable, Batch
from tidewatt.sources.published import VersionedTable, current_folders, unused_paths
from tidewatt.sources.silver import (
    BUCKETS_SETTING,
    CatalogSilver,
    SilverTable,
    partition_days,
)

DAY = timedelta(days=1)

# Use few keys, days and fetch times so that keys often change day and fetch times often tie.
OBSERVATIONS = st.builds(
    event,
    start=st.sampled_from([NOON - DAY, NOON, NOON + DAY]),
    fetched=st.sampled_from([at(1), at(2), at(3)]),
    event_id=st.sampled_from("abcde"),
    actual=st.sampled_from([1.0, 2.0]),
)


@pytest.fixture
def silver(spark, tmp_path) -> SilverTable:
    spark.conf.set(BUCKETS_SETTING, "4")
    table = SilverTable(spark, str(tmp_path / "silver"))
    spark.conf.unset(BUCKETS_SETTING)
    return table


def get_actuals_by_key(table) -> dict[str, float | None]:
    rows = table.read().collect()
    assert len(rows) == len({row.event_id for row in rows})
    return {row.event_id: row[ACTUAL] for row in rows}


def ids(table: VersionedTable | AppendTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize(
    ("policy", "taken"),
    [
        (MergePolicy.LAST_BATCH, {"older", "tied", "newer", "undated", "was undated"}),
        (MergePolicy.NEWER_FETCH, {"tied", "newer", "was undated"}),
        (MergePolicy.NEWEST_ROW, {"newer", "was undated"}),
    ],
)
def test_merge_policy_determines_which_rows_are_overwritten(
    spark, silver, policy, taken
):
    fetch_times = {
        "older": (at(5), at(0)),
        "tied": (at(5), at(5)),
        "newer": (at(5), at(9)),
        "undated": (at(5), None),
        "was undated": (None, at(0)),
    }
    stored = [
        event(event_id=key, fetched_at_ts=old, actual=1.0)
        for key, (old, _) in fetch_times.items()
    ]
    batch = [
        event(event_id=key, fetched_at_ts=new, actual=None)
        for key, (_, new) in fetch_times.items()
    ]
    silver.merge(
        make_dataframe(
            spark, SILVER_SCHEMA, [*stored, event(event_id="untouched", actual=1.0)]
        ),
        policy,
    )
    silver.merge(
        make_dataframe(
            spark, SILVER_SCHEMA, [*batch, event(event_id="new", actual=2.0)]
        ),
        policy,
    )

    expected = {key: None if key in taken else 1.0 for key in fetch_times}
    assert get_actuals_by_key(silver) == expected | {"untouched": 1.0, "new": 2.0}


@pytest.mark.parametrize("policy", MergePolicy)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(
        st.lists(OBSERVATIONS, min_size=5, max_size=9), min_size=3, max_size=3
    )
)
def test_merge_matches_in_memory_reference_model(
    spark, tmp_path_factory, policy, batches
):
    def sort_key(row: dict) -> tuple:
        return row["fetched_at_ts"], row["from_ts"], row[ACTUAL]

    prefix_len = {
        MergePolicy.LAST_BATCH: 0,
        MergePolicy.NEWER_FETCH: 1,
        MergePolicy.NEWEST_ROW: 3,
    }[policy]
    silver = SilverTable(spark, str(tmp_path_factory.mktemp("silver")))
    expected = {}
    for batch in batches:
        latest_by_key = {row["event_id"]: row for row in sorted(batch, key=sort_key)}
        silver.merge(
            make_dataframe(spark, SILVER_SCHEMA, latest_by_key.values()), policy
        )
        for key, row in latest_by_key.items():
            if (
                key not in expected
                or sort_key(row)[:prefix_len] >= sort_key(expected[key])[:prefix_len]
            ):
                expected[key] = row
    assert_same_rows(
        silver.read().collect(),
        make_dataframe(spark, SILVER_SCHEMA, expected.values()).collect(),
    )


def test_merge_moves_keys_between_days_and_rewrites_only_affected_days(spark, silver):
    stored = [
        event(event_id="moves"),
        event(event_id="undated", from_ts=None),
        event(NOON - DAY),
    ]
    silver.overwrite(make_dataframe(spark, SILVER_SCHEMA, stored))
    before = silver.current()
    silver.merge(
        make_dataframe(
            spark,
            SILVER_SCHEMA,
            [event(NOON + DAY, event_id=key) for key in ("moves", "undated")],
        )
    )

    assert len(get_actuals_by_key(silver)) == 3
    assert partition_days(silver.current().partitions) == {"2025-03-29", "2025-03-31"}
    assert partition_days(silver.current().changed_since(before.writes)) == {
        "2025-03-30",
        "2025-03-31",
        "unknown",
    }


def test_merge_with_trusted_keys_prunes_other_day_partitions(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path), trust_keys=True)
    silver.overwrite(make_dataframe(spark, SILVER_SCHEMA, [event(NOON - DAY), event()]))
    shutil.rmtree(next(tmp_path.glob("data/*/part=2025-03-29_*")))
    silver.merge(make_dataframe(spark, SILVER_SCHEMA, make_event_series([7.0] * 20)))
    assert [row[ACTUAL] for row in silver.read_since(NOON).collect()] == [7.0] * 20


@pytest.mark.parametrize("policy", MergePolicy)
def test_noop_merge_writes_no_files(spark, silver, tmp_path, policy):
    stored = [event(event_id="same"), event(NOON - DAY, at(99), event_id="newer")]
    silver.overwrite(make_dataframe(spark, SILVER_SCHEMA, stored))
    files = set(tmp_path.rglob("*"))
    stale = (
        []
        if policy is MergePolicy.LAST_BATCH
        else [event(NOON + DAY, at(1), event_id="newer")]
    )
    silver.merge(make_dataframe(spark, SILVER_SCHEMA, [stored[0], *stale]), policy)
    assert set(tmp_path.rglob("*")) == files


def test_updating_existing_key_reads_and_rewrites_only_its_partition(
    spark, silver, tmp_path
):
    silver.overwrite(
        make_dataframe(
            spark, SILVER_SCHEMA, make_event_series([1.0] * 96, start=NOON - DAY)
        )
    )
    updates = make_dataframe(spark, SILVER_SCHEMA, [event(actual=7.0)])
    before, (target_partition,) = silver.current(), silver.partitions_of(updates)
    for folder in before.folders(set(before.partitions) - {target_partition}):
        shutil.rmtree(tmp_path / "silver" / folder)
    silver.merge(updates)

    assert silver.current().changed_since(before.writes) == [target_partition]
    assert silver.read([target_partition]).agg(
        F.max(ACTUAL), F.count("*") < 24
    ).first() == (7.0, True)


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "3")
    SilverTable(session, str(tmp_path)).overwrite(
        make_dataframe(session, SILVER_SCHEMA, make_event_series([1.0] * 20))
    )
    reopened = SilverTable(spark, str(tmp_path))
    reopened.merge(make_dataframe(spark, SILVER_SCHEMA, make_event_series([2.0] * 20)))
    assert (
        list(get_actuals_by_key(reopened).values()) == [2.0] * 20
        and len(reopened.current().partitions) == 3
    )


def test_restate_rewrites_only_changed_days(spark, silver):
    unchanged = event(NOON - DAY)
    changed = event()
    out_of_range = event(NOON + DAY)
    silver.overwrite(
        make_dataframe(spark, SILVER_SCHEMA, [unchanged, changed, out_of_range])
    )
    before = silver.current()
    bronze = make_dataframe(
        spark,
        BRONZE_SCHEMA,
        [unchanged, changed | {ACTUAL: 1.0}, out_of_range | {ACTUAL: 1.0}],
    )
    silver_jobs.restate_days(bronze, silver, date(2025, 3, 29), date(2025, 3, 30))

    assert sorted(get_actuals_by_key(silver).values()) == [1.0, 110.0, 110.0]
    assert partition_days(silver.current().changed_since(before.writes)) == {
        "2025-03-30"
    }


def test_rekey_deduplicates_intervals_across_timestamp_formats(spark, silver):
    format_variants = [
        event(),
        event(fetched=at(99), from_ts="2025-03-30T13:00:00+01:00", actual=7.0),
    ]
    silver_jobs.rekey(
        make_dataframe(spark, SILVER_SCHEMA, format_variants),
        make_dataframe(spark, FEED_SCHEMA, [make_feed("a")]),
        silver,
    )
    assert get_actuals_by_key(silver) == {event()["event_id"]: 7.0}


@pytest.mark.parametrize("repair", ["replay", "merge", "restate", "backfill", "rekey"])
def test_repair_is_idempotent(spark, silver, awkward_dir, repair):
    bronze = BRONZE_EVENTS.read(spark, awkward_dir)
    run_repair = {
        "replay": lambda: silver_jobs.replay(bronze, silver),
        "merge": lambda: silver_jobs.merge_batch(bronze, silver),
        "restate": lambda: silver_jobs.restate_days(
            bronze, silver, date(2025, 3, 29), date(2025, 3, 31)
        ),
        "backfill": lambda: silver_jobs.backfill(
            API_RESPONSES.read(spark, awkward_dir), silver
        ),
        "rekey": lambda: silver_jobs.rekey(
            silver.read(), FEEDS.read(spark, awkward_dir), silver
        ),
    }[repair]
    silver.overwrite(SILVER_INTERVALS.read(spark, awkward_dir))
    run_repair()
    first_run_rows = silver.read().collect()
    run_repair()
    assert_same_rows(silver.read().collect(), first_run_rows)


def test_compaction_preserves_rows_and_partitions_by_day(spark, awkward_dir, tmp_path):
    bronze = BRONZE_EVENTS.read(spark, awkward_dir)
    output = tmp_path / "compacted"
    bronze_jobs.compact(bronze, str(output))
    manifest = bronze_jobs.build_compaction_manifest(spark, str(output))
    expected_manifest_sql = """
        SELECT coalesce(start_ts::DATE::VARCHAR, 'unknown') AS day_label, count(*) AS row_count,
               count(DISTINCT event_id) AS key_count, min(ingested_at) AS first_ingested,
               max(ingested_at) AS last_ingested, 1 AS file_count
        FROM $bronze GROUP BY ALL"""

    assert_matches_sql(manifest, expected_manifest_sql, awkward_dir)
    assert_same_rows(
        spark.read.parquet(str(output)).drop("day_label").collect(), bronze.collect()
    )
    assert all(
        (output / f"day_label={row.day_label}").is_dir() for row in manifest.collect()
    )


def test_deduplication_preserves_latest_revisions_and_is_idempotent(spark, awkward_dir):
    bronze = BRONZE_EVENTS.read(spark, awkward_dir)
    deduped = bronze_jobs.deduplicate_observations(bronze, PRUNED_BEFORE)
    deduped_twice = bronze_jobs.deduplicate_observations(deduped, PRUNED_BEFORE)

    assert deduped.count() < bronze.count()
    assert_same_rows(
        get_latest_revisions(deduped).collect(), get_latest_revisions(bronze).collect()
    )
    assert_same_rows(deduped_twice.collect(), deduped.collect())


@pytest.mark.parametrize("policy", MergePolicy)
def test_catalog_merge_creates_table_then_issues_valid_merge_statement(spark, policy):
    table = CatalogSilver(spark, policy.name, "parquet")
    batch = make_dataframe(spark, SILVER_SCHEMA, [event(event_id="key")])
    table.merge(batch, policy)
    assert get_actuals_by_key(table) == {"key": 110.0}

    # Spark resolves the whole statement before rejecting MERGE as unsupported on plain Parquet.
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        table.merge(batch, policy)


def test_write_partitioned_splits_only_skewed_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    day = F.when(F.col("id") % 10_000 == 0, "quiet").otherwise("hot")
    write_partitioned(
        session.range(400_000, numPartitions=8).withColumn("day", day),
        f"{tmp_path}/t",
        "day",
    )

    assert len(list(tmp_path.glob("t/day=hot/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("t/day=quiet/*.parquet"))) == 1


def test_reader_snapshot_is_isolated_from_overwrite(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.overwrite(spark.range(3))
    snapshot = table.read()
    table.overwrite(spark.range(7, 9))
    assert (snapshot.count(), ids(table)) == (3, [7, 8])


def test_table_creation_rejects_existing_plain_parquet_files(spark, tmp_path):
    parquet_dir = append_parquet_file(tmp_path, SILVER_SCHEMA, [event()])
    with pytest.raises(FileExistsError):
        SilverTable(spark, parquet_dir).merge(
            make_dataframe(spark, SILVER_SCHEMA, [event(actual=1.0)])
        )
    assert len(list(tmp_path.iterdir())) == 1


def test_batch_is_applied_once_per_stream(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    first = Batch("a", 0)
    batches = [first, first, Batch("a", 0, step=1), first, Batch("b", 0), Batch("a", 1)]
    for i, batch in enumerate(batches):
        table.append(spark.range(i, i + 1), batch)
    assert ids(table) == [0, 2, 4, 5]


def test_retry_completes_partially_appended_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", F.col("id") % 3)
    batch = Batch("a", 1)
    table.append(spark.range(2), Batch("a", 0))
    table.append(table.unseen(spark.range(6), batch), batch)
    shutil.rmtree(tmp_path / "part=1" / batch.folder)
    table.append(table.unseen(spark.range(6), batch), batch)
    assert ids(table) == list(range(6))


def test_publish_rejects_rows_for_existing_partition_not_being_replaced(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.overwrite(spark.range(1))
    with pytest.raises(ValueError, match="not replaced"):
        table.publish(table.current(), spark.range(5))
    assert ids(table) == [0]


def test_superseded_folders_are_deleted_by_their_writer_or_listed_as_unused(
    spark, tmp_path
):
    previous_writer, current_writer = (
        VersionedTable(spark, str(tmp_path), "id bigint", F.col("id"), timedelta(0))
        for _ in range(2)
    )
    part0_folders = []
    for table, count in (
        (previous_writer, 3),
        (current_writer, 2),
        (current_writer, 1),
        (current_writer, 1),
    ):
        table.publish(
            table.current(), spark.range(count), replacing=map(str, range(count))
        )
        part0_folders += [
            tmp_path / folder for folder in table.current().folders(["0"])
        ]

    unused, used = (
        set(map(Path, list_paths(spark, str(tmp_path))))
        for list_paths in (unused_paths, current_folders)
    )
    assert ids(current_writer) == [0, 1, 2] and not part0_folders[1].exists()
    assert unused == {
        part0_folders[0],
        part0_folders[0].with_name("part=1"),
        part0_folders[2].parent,
    }
    assert all(
        {folder, folder.parent} & (unused | used)
        for folder in tmp_path.glob("data/*/part=*")
    )


def test_version_pointer_is_replaced_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tables.link./all", tmp_path.as_uri()
    )
    table = VersionedTable(spark, "viewfs://tables/all/ids", "id bigint")
    for count in (1, 2):
        table.overwrite(spark.range(count))
    assert ids(table) == [0, 1]
