"""Tests for the CLI and the shared working directory used by its jobs."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import (
    NOON,
    at,
    event,
    make_feed,
    append_parquet_file,
    make_message,
    make_reading,
    make_response,
    make_event_series,
)
from tidewatt import cli
from tidewatt.operators.merge import MergePolicy
from tidewatt.plans.catalog import get_jobs
from tidewatt.schemas import (
    ACTUAL,
    BRONZE_SCHEMA,
    EVENT_FIELDS,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    SILVER_SCHEMA,
)
from tidewatt.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    shared_folder,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, replacing ``~`` with ``tmp_path``, and returns its stdout."""

    def run_command(command: str) -> str:
        cli.main(command.replace("~", str(tmp_path)).split(), spark)
        return capsys.readouterr().out

    return run_command


def test_parses_options_to_expected_types():
    parse_args = cli.build_parser().parse_args
    upsert_args = parse_args(
        "upsert --bronze b --silver s --checkpoint c --policy newer-fetch --every 1.5m".split()
    )
    refresh_args = parse_args(
        "refresh --silver s --dashboard d --as-of 2025-03-31T00:00".split()
    )

    assert (upsert_args.policy, upsert_args.every) == (
        MergePolicy.NEWER_FETCH,
        timedelta(seconds=90),
    )
    assert refresh_args.as_of == datetime(2025, 3, 31, tzinfo=UTC)


@pytest.mark.parametrize(
    "line", ["", "replay --bronze b", "serve --topic t --root r --refresh-every 15"]
)
def test_rejects_incomplete_commands(line):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(line.split())


def test_reports_missing_input_in_one_line(run):
    with pytest.raises(
        SystemExit, match=r"tidewatt: error: \[PATH_NOT_FOUND\].*nowhere"
    ):
        run("refresh --silver ~/nowhere --dashboard ~/dashboard")


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_jobs() if f"| `{name}` |" not in job_docs] == []


def test_job_accepts_parameters_and_saves_result(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "silver_intervals.parquet",
        SILVER_SCHEMA,
        make_event_series([5.0, 5.0, 6.0]),
    )
    run("job flatline_runs --data-dir ~ --min-points 2 --save ~/runs")
    assert spark.read.parquet(f"{tmp_path}/runs").select(
        "points", ACTUAL
    ).collect() == [(2, 5.0)]


def test_jobs_can_use_pipeline_output_as_data_dir(run, tmp_path):
    responses = [
        make_response(1, at(31), make_reading(actual=143)),
        make_response(2, at(41), make_reading(actual=137)),
    ]
    append_parquet_file(tmp_path / "responses", RESPONSE_SCHEMA, responses)
    run("publish --responses ~/responses --topic ~/topic --checkpoint ~/publish")
    run("ingest --topic ~/topic --bronze ~/bronze_events.parquet --checkpoint ~/ingest")
    run(
        "upsert --bronze ~/bronze_events.parquet --silver ~/silver_intervals.parquet --checkpoint ~/upsert"
    )

    assert "+37.0" in run("job latest_kpis --data-dir ~")
    assert "same" in run("job reconcile_silver --data-dir ~")
    assert "137.0" in run("job stream_latest_reading --data-dir ~")


def test_ingests_response_files_into_bronze_with_key_source_and_fetch_time(
    spark, run, tmp_path
):
    response_path = tmp_path / "polls" / "first.json"
    response_path.parent.mkdir()
    response_path.write_text(json.dumps({"data": [make_reading()]}, indent=2))
    os.utime(response_path, (at(30).timestamp(),) * 2)
    run(
        "publish-files --files ~/polls --source a --scope ZONE-a --topic ~/topic --checkpoint ~/publish"
    )
    run("ingest --topic ~/topic --bronze ~/bronze --checkpoint ~/ingest")

    (row,) = spark.read.parquet(f"{tmp_path}/bronze").select(*EVENT_FIELDS).collect()
    assert row.asDict().items() <= event().items()


def test_rejects_max_batch_bytes_when_it_could_change_upsert_result(
    spark, run, tmp_path
):
    for fetch_minute, actual in ((50, 200.0), (40, 100.0)):
        append_parquet_file(
            tmp_path / "bronze",
            BRONZE_SCHEMA,
            [event(fetched=at(fetch_minute), actual=actual)],
        )
    upsert_command = "upsert --bronze ~/bronze --silver ~/silver --checkpoint ~/upsert --max-batch-bytes 1"
    for options in (
        "",
        "--policy newer-fetch",
        "--policy newest-row --changes ~/changes",
    ):
        with pytest.raises(SystemExit, match="newest-row"):
            run(f"{upsert_command} {options}")
    run(f"{upsert_command} --policy newest-row")

    assert (tmp_path / "upsert" / "commits" / "1").exists()
    assert (
        spark.read.parquet(*run("list-current --table ~/silver").split()).first()[
            ACTUAL
        ]
        == 200
    )


@pytest.mark.parametrize(
    "command",
    [
        "serve --root ~ --until-caught-up",
        "ingest-strictly --bronze ~/bronze --dead-letters ~/dead --checkpoint ~/checkpoint",
    ],
)
def test_from_latest_skips_backlog_only_on_first_start(spark, run, tmp_path, command):
    for offset in range(2):
        append_parquet_file(
            tmp_path / "topic",
            MESSAGE_SCHEMA,
            [make_message(offset, event(at(30 * offset), actual=offset))],
        )
        run(f"{command} --topic ~/topic --from-latest")
    assert spark.read.parquet(f"{tmp_path}/bronze").select(
        "msg_offset", ACTUAL
    ).collect() == [(1, 1.0)]


@pytest.mark.parametrize(
    "command", ["replay --silver ~/s", "watch-gold --output ~/g --checkpoint ~/c"]
)
def test_delta_bronze_is_never_read_as_plain_parquet(run, tmp_path, command):
    append_parquet_file(tmp_path / "bronze", BRONZE_SCHEMA, [event()])
    (tmp_path / "bronze" / "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        run(f"{command} --bronze ~/bronze")


def test_silver_is_rebuilt_repaired_and_summarised(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "bronze",
        BRONZE_SCHEMA,
        [
            *make_event_series([10.0, 20.0]),
            event(fetched=NOON, to_ts="2025-03-30T12:30"),
        ],
    )
    append_parquet_file(
        tmp_path / "responses",
        RESPONSE_SCHEMA,
        [make_response(1, at(99), make_reading(at(60), actual=60))],
    )
    append_parquet_file(tmp_path / "feeds", FEED_SCHEMA, [make_feed("a")])

    run("replay --bronze ~/bronze --silver ~/silver")
    assert "|updated|    3|" in run("merge --bronze ~/bronze --silver ~/silver")
    run(
        "restate --bronze ~/bronze --silver ~/silver --first-day 2025-03-30 --last-day 2025-03-30"
    )
    run("backfill --responses ~/responses --silver ~/silver")
    run("rekey --feeds ~/feeds --silver ~/silver")
    run("build-gold --silver ~/silver --output ~/gold")

    gold_df = spark.read.parquet(f"{tmp_path}/gold/month=2025-03-01")
    assert gold_df.select("points", "mean_actual").collect() == [(3, 30.0)]
    assert "-40.0" in run("refresh --silver ~/silver --dashboard ~/dashboard")


def test_bronze_is_validated_pruned_and_compacted(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "bronze",
        BRONZE_SCHEMA,
        [event(), event(fetched=at(40)), event(source=None, actual=-1.0)],
    )

    assert "no_source" in run("validate --bronze ~/bronze --output ~/checked")
    run(
        "prune --bronze ~/checked/verdict=clean --output ~/pruned --keep-from 2025-04-01"
    )
    assert "2025-03-30" in run("compact --bronze ~/pruned --output ~/compacted")
    run("build-history --bronze ~/compacted --output ~/history")

    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/checked/verdict=quarantine"
    ).collect()
    history_rows = spark.read.parquet(f"{tmp_path}/history").collect()
    assert [row.failed_rules for row in quarantined_rows] == [
        ["no_source", "bad_measure"]
    ]
    assert [row.observations for row in history_rows] == [1]


def test_writes_intermediate_results_to_configured_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = materialize(spark.range(1))
    with scratch_folder(spark, "test") as scratch_dir:
        df.write.parquet(scratch_dir)

    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert (
        Path(scratch_dir).is_relative_to(shared_dir) and not Path(scratch_dir).exists()
    )


def test_cluster_requires_shared_folder_setting():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


@pytest.mark.parametrize("command", ["ingest", "ingest-strictly --dead-letters ~/dead"])
def test_ingests_backlog_in_multiple_batches(spark, run, tmp_path, command):
    for offset, row in enumerate(make_event_series([1.0, 2.0, 3.0])):
        append_parquet_file(
            tmp_path / "topic", MESSAGE_SCHEMA, [make_message(offset, row)]
        )
    run(
        f"{command} --topic ~/topic --bronze ~/bronze --checkpoint ~/checkpoint --max-batch-bytes 1"
    )
    bronze_rows = spark.read.parquet(f"{tmp_path}/bronze").collect()

    assert sorted(row[ACTUAL] for row in bronze_rows) == [1.0, 2.0, 3.0]
    assert len({row.ingested_at for row in bronze_rows}) == 3
