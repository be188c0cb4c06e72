"""Tests that streams which maintain a table produce exact results after failures and restarts.

Each stream receives the edge-case tables in chunks and is restarted for each chunk. Every version
publish and batch append fails once, and Spark replays the last batch after each chunk.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import append_parquet_file
from tests.comparing import assert_matches_sql
from tests.running import uncommit_last_batch, run_ahead
from tidewatt import commands
from tidewatt.operators.merge import MergePolicy
from tidewatt.plans.catalog import get_job_sql
from tidewatt.plans.defaults import BRONZE_END, BRONZE_START, PRUNED_BEFORE
from tidewatt.sources.dataset import (
    API_RESPONSES,
    BRONZE_EVENTS,
    FEEDS,
    SILVER_INTERVALS,
    InputTable,
)
from tidewatt.sources.filesystem import Location
from tidewatt.sources.published import current_folders
from tidewatt.streaming.upsert import Batching

INJECTED_FAILURE_MESSAGE = "made-up storage failure"


def in_any_order(rows: list[dict]) -> list[list[dict]]:
    return [rows[offset::3] for offset in range(3)]


def by_day(rows: list[dict]) -> list[list[dict]]:
    return [
        [row for row in rows if (row["ingested_at"] < PRUNED_BEFORE) == before_cutoff]
        for before_cutoff in (True, False)
    ]


@dataclass(frozen=True)
class StreamCase:
    """A test case for a streaming command that takes a session and input, output and checkpoint paths."""

    command: Callable
    split: Callable[[list[dict]], list[list[dict]]] = in_any_order
    reads: InputTable = BRONZE_EVENTS
    imports_silver_as: str | None = None


def upsert_with_changes(spark, bronze: str, output: str, checkpoint: str) -> None:
    commands.upsert(
        spark, bronze, str(Path(output).with_name("silver")), checkpoint, changes=output
    )


STREAM_CASES = {
    "silver_change_feed": StreamCase(
        upsert_with_changes, by_day, imports_silver_as="silver"
    ),
    "upsert_silver": StreamCase(commands.upsert, by_day),
    "upsert_newer_only": StreamCase(
        partial(
            commands.upsert,
            policy=MergePolicy.NEWER_FETCH,
            batching=Batching.DAILY_LATEST_FIRST,
        ),
        lambda rows: by_day(rows)[::-1],
        imports_silver_as="output",
    ),
    "stream_forecast_outcomes": StreamCase(commands.watch_outcomes),
    "stream_gold_daily": StreamCase(commands.watch_gold),
    "stream_poll_sessions": StreamCase(commands.watch_sessions, reads=API_RESPONSES),
    "replay_silver": StreamCase(
        partial(commands.upsert, policy=MergePolicy.NEWEST_ROW, batching=Batching.WHOLE)
    ),
    "stream_rolling_windows": StreamCase(commands.watch_windows),
    "stream_latest_reading": StreamCase(commands.watch_current),
    "stream_drop_redeliveries": StreamCase(commands.watch_redeliveries),
    "stream_late_rows": StreamCase(commands.watch_late_rows, by_day),
}


@pytest.fixture(scope="module")
def failures():
    """Fail the first attempt at each version publish or batch append, and yield the injected failures."""
    injected = set()
    original_move_to = Location.move_to
    original_replace_text = Location.replace_text

    def fail_once(table_path: Path, commit_id) -> None:
        if (str(table_path), commit_id) not in injected:
            injected.add((str(table_path), commit_id))
            raise OSError(INJECTED_FAILURE_MESSAGE)

    def flaky_move_to(staging: Location, target: Location) -> None:
        original_move_to(staging, target)
        fail_once(Path(target.path).parents[1], Path(target.path).name)

    def flaky_replace_text(pointer: Location, text: str) -> None:
        fail_once(Path(pointer.path).parent, json.loads(text).get("number", text))
        original_replace_text(pointer, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", flaky_move_to)
        patch.setattr(Location, "replace_text", flaky_replace_text)
        yield injected


def read_stored_rows(spark, table_path: str):
    return spark.read.parquet(
        *current_folders(spark, table_path) or [table_path], recursiveFileLookup=True
    )


def retry_until_success(command: Callable, *args, **kwargs) -> None:
    for _ in range(40):
        try:
            return command(*args, **kwargs)
        except (OSError, StreamingQueryException) as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise
    pytest.fail("Retries make no progress")


def run_incrementally(spark, stream: StreamCase, data_dir: str, root: Path) -> None:
    if stream.imports_silver_as:
        silver_path = str(root / stream.imports_silver_as)
        retry_until_success(
            commands.import_silver, spark, SILVER_INTERVALS.path(data_dir), silver_path
        )
    for chunk in stream.split(pq.read_table(stream.reads.path(data_dir)).to_pylist()):
        input_path = append_parquet_file(root / "input", stream.reads.schema, chunk)
        retry_until_success(
            stream.command,
            spark,
            input_path,
            str(root / "output"),
            str(root / "checkpoint"),
        )
        uncommit_last_batch(root / "checkpoint")


@pytest.fixture(scope="module")
def outputs(request, spark, failures, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_job(job: str) -> str:
        run_incrementally(spark, STREAM_CASES[job], awkward_dir, base_dir / job)
        return str(base_dir / job / "output")

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.usefixtures("failures")
def test_silent_feed_monitor_emits_alerts_exactly_once_after_failures(
    spark, awkward_dir, tmp_path
):
    feeds_path = FEEDS.path(awkward_dir)
    time_range = (BRONZE_START, BRONZE_END)

    def run_monitor(
        spark, bronze: str, output: str, checkpoint: str, close: bool = False
    ) -> None:
        commands.watch_silences(
            spark, bronze, feeds_path, output, checkpoint, *time_range, close=close
        )

    run_incrementally(spark, StreamCase(run_monitor), awkward_dir, tmp_path)
    paths = [str(tmp_path / name) for name in ("input", "output", "checkpoint")]
    retry_until_success(run_monitor, spark, *paths, close=True)

    alerts = read_stored_rows(spark, str(tmp_path / "output"))
    assert_matches_sql(alerts, get_job_sql("stream_silent_feeds"), awkward_dir)
