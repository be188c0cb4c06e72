"""Polls landed as JSON Lines are published to the topic exactly once, despite duplicates and failures."""

import json
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, make_event_id, make_reading
from tidewatt import commands
from tidewatt.operators.messages import parse_keyed_events
from tidewatt.schemas import ACTUAL
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.filesystem import Location
from tidewatt.sources.topic import FolderTopic


def make_poll_line(poll_number: int, **overrides) -> str:
    fetched_at = at(50 * poll_number).isoformat()
    poll = {
        "response_id": poll_number,
        "source": "a",
        "scope": "ZONE-a",
        "fetched_at": fetched_at,
    }
    return json.dumps(
        poll | {"payload": {"data": [make_reading(actual=poll_number)]}} | overrides
    )


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that writes one file per argument, runs the publisher and returns the topic's actuals."""
    (landing_dir := tmp_path / "landed").mkdir()

    def run_publisher(*files: list[str], **options) -> list[float]:
        for lines in files:
            (landing_dir / uuid.uuid4().hex).write_text(
                "\n".join(lines), encoding="utf-8"
            )
        commands.publish_lines(
            spark,
            str(landing_dir),
            f"{tmp_path}/topic",
            f"{tmp_path}/publish",
            **options,
        )
        events_df = parse_keyed_events(FolderTopic(f"{tmp_path}/topic").read(spark))
        return sorted(row[ACTUAL] for row in events_df.collect())

    return run_publisher


def test_polls_are_deduplicated_across_files_batches_and_restarts(publish):
    assert publish(
        [make_poll_line(1), make_poll_line(1), make_poll_line(2)],
        [make_poll_line(2)],
        max_batch_bytes=1,
    ) == [1, 2]
    assert publish([make_poll_line(3), make_poll_line(1)]) == [1, 2, 3]


def test_valid_readings_reach_bronze_despite_malformed_lines(spark, publish, tmp_path):
    # These lines are intentionally malformed.
    malformed_lines = ["", "<html>", make_poll_line(1)[:-3], make_poll_line(2) + "x"]
    malformed_lines += [
        make_poll_line(3, response_id=None),
        make_poll_line(4, fetched_at="soon"),
    ]
    valid_reading = make_reading(actual=1)
    mixed_line = make_poll_line(
        1,
        fetched_at="2025-03-30T14:00+02:00",
        payload={"data": [None, {"to": "x"}, valid_reading]},
    )
    assert publish(malformed_lines, [mixed_line]) == [1]

    commands.ingest(
        spark, f"{tmp_path}/topic", f"{tmp_path}/bronze", f"{tmp_path}/ingest"
    )
    bronze_df = (
        BronzeTable(f"{tmp_path}/bronze")
        .read(spark)
        .select("event_id", "source", "fetched_at")
    )
    event_id = make_event_id(valid_reading["from"], valid_reading["to"], "ZONE-a")
    assert bronze_df.collect() == [(event_id, "a", "2025-03-30T12:00:00+00:00")]


@pytest.mark.parametrize(
    "last_moved", ["/topic/_batches/", "/topic/part-", "/polls/part="]
)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    publish, monkeypatch, last_moved
):
    original_move_to = Location.move_to

    def move_then_fail(self: Location, target: Location) -> None:
        original_move_to(self, target)
        if last_moved in target.path:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Location, "move_to", move_then_fail)
        publish([make_poll_line(1), make_poll_line(2), make_poll_line(3)])
    assert publish([make_poll_line(2), make_poll_line(4)]) == [1, 2, 3, 4]
