"""Monitors produce the same output whether a backlog is processed in one batch or one file per batch."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import (
    at,
    event,
    make_feed,
    append_parquet_file,
    make_reading,
    make_response,
)
from tests.comparing import assert_same_rows
from tidewatt import cli
from tidewatt.schemas import BRONZE_SCHEMA, EVENT_FIELDS, FEED_SCHEMA, RESPONSE_SCHEMA
from tidewatt.sources.published import current_folders


@pytest.fixture(scope="module")
def backlog(tmp_path_factory):
    """Write two files per streaming input. The second has a duplicate, an older fetch and a gap-filling fetch."""
    folder = tmp_path_factory.mktemp("backlog")
    latest_event = event(fetched=at(70), actual=120.0)
    events = [
        [event(fetched=at(40)), latest_event],
        [
            latest_event,
            event(fetched=at(-20), actual=None),
            event(fetched=at(55), actual=90.0),
        ],
    ]
    polls = [
        [make_response(minute, at(minute), make_reading()) for minute in minutes]
        for minutes in ((40, 70), (70, 0, 55))
    ]
    for name, schema, files in (
        ("bronze", BRONZE_SCHEMA, events),
        ("responses", RESPONSE_SCHEMA, polls),
    ):
        append_parquet_file(folder / name, schema, files[0])
        os.utime(next((folder / name).iterdir()), (os.path.getmtime(folder) - 60,) * 2)
        append_parquet_file(folder / name, schema, files[1])
    append_parquet_file(
        folder / "feeds", FEED_SCHEMA, [make_feed("a"), make_feed("never heard")]
    )
    return folder


@pytest.mark.parametrize(
    "command",
    [
        "watch-windows --bronze ~/bronze",
        "watch-current --bronze ~/bronze",
        "watch-gold --bronze ~/bronze",
        "watch-redeliveries --bronze ~/bronze",
        "watch-outcomes --bronze ~/bronze",
        "watch-sessions --responses ~/responses",
        "watch-silences --bronze ~/bronze --feeds ~/feeds --close"
        " --watch-from 2025-03-30T11:00 --watch-until 2025-03-30T14:00",
    ],
    ids=lambda command: command.split()[0],
)
def test_max_batch_bytes_does_not_change_output(spark, backlog, tmp_path, command):
    def run_monitor(run_name: str, limit_option: str) -> list:
        output_path = f"{tmp_path}/{run_name}/output"
        command_line = f"{command} --output {output_path} --checkpoint {tmp_path}/{run_name}/checkpoint {limit_option}"
        cli.main(command_line.replace("~", str(backlog)).split(), spark)
        if folders := current_folders(spark, output_path):
            return spark.read.parquet(*folders).collect()
        return spark.read.parquet(output_path).select(*EVENT_FIELDS).collect()

    with ThreadPoolExecutor() as pool:
        single_batch_rows, multi_batch_rows = pool.map(
            run_monitor, ("whole", "cut"), ("", "--max-batch-bytes 1")
        )

    assert single_batch_rows and list(tmp_path.glob("cut/**/commits/1"))
    assert_same_rows(multi_batch_rows, single_batch_rows)
