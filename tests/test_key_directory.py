"""Tests that Silver's key index preserves merge results and avoids scanning other day partitions for new keys."""

import shutil
from datetime import timedelta

import pytest

from tests.building import NOON, at, event, make_dataframe, make_event_series
from tidewatt import commands
from tidewatt.operators.merge import MergePolicy
from tidewatt.schemas import SILVER_SCHEMA
from tidewatt.sources.key_directory import key_index_path
from tidewatt.sources.published import current_folders
from tidewatt.sources.silver import KEY_INDEX_BUCKETS_SETTING, SilverTable

DAY = timedelta(days=1)


@pytest.fixture
def silver(spark, tmp_path) -> SilverTable:
    """Create an indexed table with 40 rows plus key ``old`` before NOON's date, then reopen it with the index setting unset."""
    spark.conf.set(KEY_INDEX_BUCKETS_SETTING, "8")
    indexed_table = SilverTable(spark, str(tmp_path))
    spark.conf.unset(KEY_INDEX_BUCKETS_SETTING)
    rows = [
        *make_event_series([1.0] * 40, start=NOON - 3 * DAY),
        event(NOON - DAY, at(5), event_id="old"),
    ]
    indexed_table.merge(make_dataframe(spark, SILVER_SCHEMA, rows))
    return SilverTable(spark, str(tmp_path))


def get_days_for_key(silver: SilverTable, key: str) -> list[str]:
    return [row.from_ts[:10] for row in silver.read().collect() if row.event_id == key]


def test_merging_new_key_skips_other_partitions_and_rewrites_one_bucket(
    spark, silver, tmp_path, capsys
):
    index_path = key_index_path(str(tmp_path))
    buckets_before = set(current_folders(spark, index_path))
    for folder in silver.current().folders():
        shutil.rmtree(tmp_path / folder)
    silver.merge(make_dataframe(spark, SILVER_SCHEMA, [event()]))
    buckets_after = set(current_folders(spark, index_path))
    silver.merge(make_dataframe(spark, SILVER_SCHEMA, [event(actual=7.0)]))
    commands.list_unused(spark, str(tmp_path))

    assert silver.read_since(NOON).count() == 1
    assert (
        len(buckets_after - buckets_before) == 1
        and set(current_folders(spark, index_path)) == buckets_after
    )
    assert buckets_before - buckets_after < set(capsys.readouterr().out.split())


def test_merge_matches_keys_that_move_between_partitions(spark, silver):
    for day_offset, fetch_minute in ((0, 1), (1, 6), (2, 7), (-1, 8), (3, 2)):
        updates = [
            event(NOON + day_offset * DAY, at(fetch_minute), event_id=key)
            for key in ("old", "new")
        ]
        silver.merge(
            make_dataframe(spark, SILVER_SCHEMA, updates), MergePolicy.NEWER_FETCH
        )
    assert (
        get_days_for_key(silver, "old")
        == get_days_for_key(silver, "new")
        == ["2025-03-29"]
    )
    assert silver.read().count() == 42


def test_merge_that_fails_after_index_update_can_be_retried(spark, silver):
    def interrupt_merge(_changes):
        raise InterruptedError

    updates_df = make_dataframe(spark, SILVER_SCHEMA, [event(event_id="old")])
    with pytest.raises(InterruptedError):
        silver.merge(updates_df, on_changes=interrupt_merge)
    assert get_days_for_key(silver, "old") == ["2025-03-29"]
    silver.merge(updates_df)
    assert get_days_for_key(silver, "old") == ["2025-03-30"]


def test_missing_key_index_is_rebuilt_from_table(spark, silver, tmp_path):
    shutil.rmtree(key_index_path(str(tmp_path)))
    silver.merge(make_dataframe(spark, SILVER_SCHEMA, [event(event_id="old")]))
    assert get_days_for_key(silver, "old") == ["2025-03-30"]


def test_merge_matches_keys_after_table_overwrite(spark, silver):
    silver.overwrite(
        make_dataframe(spark, SILVER_SCHEMA, [event(NOON + DAY, event_id="replayed")])
    )
    silver.merge(
        make_dataframe(
            spark, SILVER_SCHEMA, [event(event_id=key) for key in ("old", "replayed")]
        )
    )
    assert (
        get_days_for_key(silver, "old")
        == get_days_for_key(silver, "replayed")
        == ["2025-03-30"]
    )
