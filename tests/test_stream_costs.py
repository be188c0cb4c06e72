"""Tests that a streaming monitor's per-batch file I/O does not grow as history accumulates."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.building import NOON, event, make_feed, append_parquet_file
from tidewatt import commands
from tidewatt.schemas import BRONZE_SCHEMA, FEED_SCHEMA

DAY = timedelta(days=1)


def watch_silences(spark, bronze: str, output: str, checkpoint: str) -> None:
    feeds_path = str(Path(bronze).with_name("feeds"))
    commands.watch_silences(
        spark, bronze, feeds_path, output, checkpoint, NOON, NOON + 99 * DAY
    )


@pytest.mark.parametrize(
    "watch",
    [
        commands.watch_windows,
        commands.watch_redeliveries,
        commands.watch_late_rows,
        watch_silences,
    ],
)
def test_file_io_per_batch_stays_constant_as_history_grows(
    spark, tmp_path, monkeypatch, watch
):
    state_dir = tmp_path / "state"
    files_read = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        files_read.extend(
            file
            for path in paths
            for file in Path(path).rglob("*.parquet")
            if state_dir in file.parents
        )
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    append_parquet_file(tmp_path / "feeds", FEED_SCHEMA, [make_feed("a")])
    io_counts, seen_files = [], set()
    for day in range(6):
        noon = NOON + day * DAY
        late_event = event(fetched=noon - DAY - timedelta(hours=3), ingested_at=noon)
        bronze = append_parquet_file(
            tmp_path / "bronze", BRONZE_SCHEMA, [event(noon), late_event]
        )
        watch(spark, bronze, str(state_dir / "output"), str(state_dir / "checkpoint"))
        files_written = set(state_dir.rglob("*.parquet")) - seen_files
        io_counts.append((len(files_read), len(files_written)))
        seen_files |= files_written
        files_read.clear()

    assert io_counts[-1] == io_counts[2] and io_counts[-1][1] > 0
