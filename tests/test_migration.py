"""Tests for migrating Bronze and Silver to another file format and running the pipeline on the result."""

from pathlib import Path

import pytest

from tests.building import (
    at,
    event,
    make_dataframe,
    append_parquet_file,
    make_message,
    make_event_series,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.costs import capture_file_scans, measure_shuffle_bytes
from tidewatt import cli
from tidewatt.maintenance.migration import MigrationError, migrate, require_same_rows
from tidewatt.plans.catalog import get_job_sql
from tidewatt.plans.maintenance import migrate_lakehouse
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.formats import FILE_FORMATS
from tidewatt.sources.published import current_folders
from tidewatt.sources.silver import SilverTable

HISTORY = [
    *make_event_series([1.0, 2.0]),
    *make_event_series([1.0]),
    {"ingested_at": at(0.00001)},
]


@pytest.fixture
def places(tmp_path) -> list[str]:
    source_paths = append_parquet_file(
        tmp_path / "old/bronze", BRONZE_SCHEMA, HISTORY
    ), append_parquet_file(
        tmp_path / "old/silver", SILVER_SCHEMA, make_event_series([9.0])
    )
    return [*source_paths, f"{tmp_path}/bronze", f"{tmp_path}/silver"]


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_migration_is_idempotent_and_leaves_inputs_unchanged(spark, places, tmp_path):
    files_before = snapshot_files(tmp_path / "old")
    for _ in range(2):
        assert_same_rows(
            migrate(spark, *places, "orc").collect(),
            [
                ("bronze", "2025-03-30", 3, 2, 4.0),
                ("bronze", "unknown", 1, 0, None),
                ("silver_copied", "2025-03-30", 1, 1, 9.0),
                ("silver_merged", "2025-03-30", 2, 2, 3.0),
            ],
        )
    assert snapshot_files(tmp_path / "old") == files_before
    assert {
        path.suffix
        for target_path in places[2:]
        for path in Path(target_path).rglob("part-*")
    } == {".orc"}


def test_inputs_are_scanned_once_and_manifest_does_not_rescan_copies(spark, places):
    manifests = []
    scans = capture_file_scans(
        spark, lambda: manifests.append(migrate(spark, *places, "orc"))
    )
    assert [
        sum(source_path in scan for scan in scans) for source_path in places[:2]
    ] == [1, 1]
    assert len(capture_file_scans(spark, lambda: manifests[0].collect())) == 1


@pytest.mark.parametrize(
    ("history", "current", "expected"),
    [
        ([], [], []),
        ([{"ingested_at": at(0)}] * 2, [], [("bronze", "unknown", 2, 0, None)]),
        (
            [event(actual=float("nan"))] * 2,
            [event(), event(), {}, {"event_id": ""}],
            [
                ("bronze", "2025-03-30", 2, 1, None),
                ("silver_copied", "2025-03-30", 2, 1, 220.0),
                ("silver_copied", "unknown", 2, 1, None),
                ("silver_merged", "2025-03-30", 1, 1, None),
                ("silver_merged", "unknown", 2, 1, None),
            ],
        ),
    ],
)
def test_migrates_empty_tables_and_null_or_duplicate_rows(
    spark, tmp_path, history, current, expected
):
    source_paths = append_parquet_file(
        tmp_path / "old/bronze", BRONZE_SCHEMA, history
    ), append_parquet_file(tmp_path / "old/silver", SILVER_SCHEMA, current)
    manifest_df = migrate(
        spark, *source_paths, f"{tmp_path}/bronze", f"{tmp_path}/silver", "orc"
    )
    assert_same_rows(manifest_df.collect(), expected)


def test_rerun_fails_if_source_bronze_has_new_rows(spark, places):
    migrate(spark, *places, "orc")
    append_parquet_file(Path(places[0]), BRONZE_SCHEMA, HISTORY[:1])
    with pytest.raises(
        MigrationError, match="lacks 1 of its input's rows and holds 0 others"
    ):
        migrate(spark, *places, "orc")


def test_lossy_silver_copy_aborts_migration_before_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(FILE_FORMATS, "json", {})
    bronze_path = append_parquet_file(
        tmp_path / "old/bronze", BRONZE_SCHEMA, make_event_series([1.0, 2.0])
    )
    silver_path = append_parquet_file(
        tmp_path / "old/silver", SILVER_SCHEMA, [event(fetched=at(0.00001))]
    )
    with pytest.raises(
        MigrationError, match="silver lacks 1 of its input's rows and holds 1 others"
    ):
        migrate(
            spark,
            bronze_path,
            silver_path,
            f"{tmp_path}/bronze",
            f"{tmp_path}/silver",
            "json",
        )
    assert SilverTable(spark, f"{tmp_path}/silver").read().count() == 1


@pytest.mark.parametrize("new_format", ["json", "csv"])
def test_text_formats_preserve_edge_case_values(spark, awkward_dir, new_format):
    manifest_df = migrate_lakehouse(spark, awkward_dir, new_format)
    assert_matches_sql(manifest_df, get_job_sql("migrate_lakehouse"), awkward_dir)


def test_lossy_bronze_copy_aborts_migration_before_silver(spark, places, monkeypatch):
    monkeypatch.setitem(FILE_FORMATS, "json", {})
    with pytest.raises(
        MigrationError, match="lacks 1 of its input's rows and holds 1 others"
    ):
        migrate(spark, *places, "json")
    assert not Path(places[3]).exists()


@pytest.mark.parametrize(
    ("original", "copy"),
    [
        ([event(), event()], [event()]),
        ([event(actual=0.0)], [event(actual=-0.0)]),
        ([event(index="")], [event(index=None)]),
        ([], [{}]),
    ],
)
def test_copy_validation_detects_subtle_differences(spark, original, copy):
    with pytest.raises(MigrationError):
        require_same_rows(
            make_dataframe(spark, BRONZE_SCHEMA, original),
            make_dataframe(spark, BRONZE_SCHEMA, copy),
            "copy",
        )


def test_identical_copy_is_validated_without_shuffling_rows(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS event_id"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: require_same_rows(df, df, "copy"))
        < 100_000 * 8
    )


@pytest.mark.parametrize(
    ("original", "copy", "differing"),
    [
        ([event(from_ts="a", to_ts=None)], [event(from_ts=None, to_ts="a")], 1),
        ([event(from_ts="a1:", to_ts="b")], [event(from_ts="a", to_ts="1:b")], 1),
        ([event(actual=1.0)] * 2, [event(actual=2.0)] * 2, 2),
    ],
)
def test_copy_validation_detects_shifted_values_and_changed_duplicates(
    spark, original, copy, differing
):
    dfs = (
        make_dataframe(spark, BRONZE_SCHEMA, [event(), *rows]).drop("event_id")
        for rows in (original, copy)
    )
    with pytest.raises(
        MigrationError, match=f"lacks {differing} of .* holds {differing} others"
    ):
        require_same_rows(*dfs, "copy")


def test_rejects_conflicting_target_tables_and_source_format(spark, places, tmp_path):
    make_dataframe(spark, BRONZE_SCHEMA, [event()]).write.orc(places[2])
    files_before = snapshot_files(tmp_path)
    with pytest.raises(MigrationError, match="must be one of csv, json, orc"):
        migrate(spark, *places, "parquet")
    with pytest.raises(MigrationError, match="already holds a parquet table"):
        migrate(spark, *places[:2], *places[:2], "orc")
    with pytest.raises(FileExistsError):
        migrate(spark, *places, "orc")
    assert snapshot_files(tmp_path) == files_before


def test_commands_work_on_migrated_tables(spark, places, tmp_path):
    append_parquet_file(
        tmp_path / "topic", MESSAGE_SCHEMA, [make_message(0, event(at(60), actual=7.0))]
    )
    ingest_command = "ingest --topic ~/topic --bronze ~/bronze --bronze-format orc --checkpoint ~/cp/ingest"
    for command in (
        "migrate --bronze ~/old/bronze --silver ~/old/silver --new-bronze ~/bronze --new-silver ~/silver",
        ingest_command,
        ingest_command,
        "upsert --bronze ~/bronze --silver ~/silver --checkpoint ~/cp/upsert",
        "restate --bronze ~/bronze --silver ~/silver --first-day 2025-03-30 --last-day 2025-03-30",
        "replay --bronze ~/bronze --silver ~/replayed",
        "compact --bronze ~/bronze --output ~/compacted",
        "prune --bronze ~/bronze --output ~/pruned --keep-from 2025-04-01T00:00",
        "validate --bronze ~/bronze --output ~/checked",
        "watch-redeliveries --bronze ~/bronze --output ~/distinct --checkpoint ~/cp/watch",
    ):
        cli.main(command.replace("~", str(tmp_path)).split(), spark)

    assert BronzeTable.at(spark, places[2]).read(spark).count() == 5
    for table in ("silver", "replayed"):
        actuals = (
            SilverTable(spark, f"{tmp_path}/{table}").read().select(ACTUAL).collect()
        )
        assert sorted(actuals) == [(1.0,), (2.0,), (7.0,)]
    assert spark.read.orc(current_folders(spark, places[3])).count() == 3
    for table, expected_count in {
        "compacted": 5,
        "pruned": 4,
        "checked": 5,
        "distinct": 3,
    }.items():
        assert (
            spark.read.parquet(f"{tmp_path}/{table}", recursiveFileLookup=True).count()
            == expected_count
        )
