"""Tests for ingestion from API responses into Bronze. All malformed input is synthetic."""

import json
from datetime import datetime

import pytest

from tests.building import (
    NOON,
    at,
    event,
    make_dataframe,
    make_event_id,
    append_parquet_file,
    make_message,
    to_naive_datetime,
    make_reading,
    make_response,
    make_event_series,
)
from tests.comparing import assert_same_rows
from tests.running import uncommit_last_batch
from tidewatt import commands
from tidewatt.operators.messages import (
    encode_events,
    events_from_messages,
    validate_messages,
)
from tidewatt.operators.responses import events_from_responses
from tidewatt.quality.topic import detect_schema_drift
from tidewatt.schemas import (
    ACTUAL,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    FORECAST,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
)
from tidewatt.sources.bronze import BronzeTable
from tidewatt.sources.topic import FolderTopic, KafkaTopic, from_kafka, open_topic
from tidewatt.streaming.ingest import (
    read_dead_letters,
    start_ingestion,
    stream_from_latest,
)
from tidewatt.streaming.lakehouse import Lakehouse
from tidewatt.streaming.publish import read_flattened_responses
from tidewatt.streaming.runner import finish

NAN = float("nan")

# Pairs of (message value, expected non-null fields of the parsed event).
PARSED_VALUES = [
    (None, {}),
    (b"", {}),
    (b"probe", {}),
    (b'{"source": "a"', {}),
    (b'{"source": "a"} trailing', {}),
    (b'{"source": "a"}, {"source": "b"}', {}),
    (b'{"source": "a"}], "seal": 0}', {}),
    (b"{'source': 'a'}", {}),
    (b'[{"source": "a"}]', {}),
    (b'{"source": "\xe9"}', {}),
    (b' {"source": " a "}\n', {"source": " a "}),
    (b'{"Source": "a", "extra": {"source": "b"}, "index": "low"}', {"index": "low"}),
    (b'{"source": "a", "source": "b"}', {"source": "b"}),
    (b'{"actual_gco2_kwh": "137", "forecast_gco2_kwh": 12}', {FORECAST: 12.0}),
    (b'{"actual_gco2_kwh": 1, "actual_gco2_kwh": "2"}', {}),
    (b'{"actual_gco2_kwh": NaN, "forecast_gco2_kwh": "NaN"}', {ACTUAL: NAN}),
    (
        b'{"actual_gco2_kwh": {"value": 1}, "forecast_gco2_kwh": true, "index": "low"}',
        {"index": "low"},
    ),
    (
        b'{"index": 3, "source": true, "to_ts": [1]}',
        {"index": "3", "source": "true", "to_ts": "[1]"},
    ),
    (
        rb'{"source": " \" \\\" \u0022 \\", "index": 3.0}',
        {"source": ' " \\" " \\', "index": "3.0"},
    ),
    (rb'{"source": {"a": [" \" b", ""]}}', {"source": r'{"a":[" \" b",""]}'}),
    (b'{"index": "", " source": "a"}', {"index": ""}),
    (b'{"actual_gco2_kwh": {"a": 1, "a": 2}, "index": "null"}', {"index": "null"}),
]


def test_each_message_yields_one_event_with_parseable_fields(spark):
    messages = [
        {"msg_offset": offset, "value": value}
        for offset, (value, _) in enumerate(PARSED_VALUES)
    ]
    expected = [
        (offset, *map(fields.get, EVENT_FIELDS))
        for offset, (_, fields) in enumerate(PARSED_VALUES)
    ]
    assert_same_rows(
        events_from_messages(
            make_dataframe(spark, MESSAGE_SCHEMA, messages), "msg_offset"
        ).collect(),
        expected,
    )


def test_measure_type_mismatch_does_not_affect_other_fields(spark):
    parseable = [{"value": value} for value, fields in PARSED_VALUES if fields]
    wrong_type = [
        {"value": row["value"].rstrip()[:-1] + b', "forecast_gco2_kwh": "1"}'}
        for row in parseable
    ]
    expected_df, parsed_df = (
        events_from_messages(make_dataframe(spark, MESSAGE_SCHEMA, rows))
        for rows in (parseable, wrong_type)
    )

    assert {row[FORECAST] for row in parsed_df.collect()} == {None}
    assert_same_rows(
        parsed_df.drop(FORECAST).collect(), expected_df.drop(FORECAST).collect()
    )


def test_encode_decode_round_trip(spark):
    rows = [
        event(),
        event(actual=NAN, forecast=None, index='"\\\n\U0001f600', source=""),
        {},
    ]
    events_df = make_dataframe(spark, EVENT_SCHEMA, rows)
    messages_df = encode_events(events_df)

    assert_same_rows(events_from_messages(messages_df).collect(), events_df.collect())
    keys, values = zip(*messages_df.collect())
    assert keys == (rows[0]["event_id"].encode(), rows[1]["event_id"].encode(), None)
    assert all(tuple(json.loads(value)) == EVENT_FIELDS for value in values)


def test_skips_only_invalid_readings_and_nulls_only_invalid_measures(spark):
    invalid_readings = [
        None,
        5,
        make_reading() | {"from": None},
        json.dumps(make_reading()),
        [make_reading()],
    ]
    responses = [
        make_response(
            1,
            at(31),
            *invalid_readings,
            make_reading(actual="7"),
            make_reading(at(30)) | {"intensity": None},
        ),
        make_response(2, at(31), make_reading(), http_status=429),
        make_response(3, at(31), make_reading(), http_status=None),
        make_response(4, at(31), body="<html>"),
        make_response(5, at(31), body=json.dumps({"data": make_reading()})),
    ]
    expected = [
        event(NOON, at(31), actual=None),
        event(at(30), at(31), forecast=None, actual=None, index=None),
    ]
    events_df = events_from_responses(make_dataframe(spark, RESPONSE_SCHEMA, responses))
    assert_same_rows(
        events_df.collect(), make_dataframe(spark, EVENT_SCHEMA, expected).collect()
    )


def test_event_id_depends_on_raw_interval_bounds_and_scope(spark):
    reformatted = make_reading() | {"from": "2025-03-30T12:00:00Z"}
    responses_df = make_dataframe(
        spark,
        RESPONSE_SCHEMA,
        [make_response(1, NOON, make_reading(), reformatted, scope="NATIONAL")],
    )
    assert [row.event_id for row in events_from_responses(responses_df).collect()] == [
        make_event_id("2025-03-30T12:00Z", "2025-03-30T12:30Z", "NATIONAL"),
        make_event_id("2025-03-30T12:00:00Z", "2025-03-30T12:30Z", "NATIONAL"),
    ]


def test_rejection_reason_is_first_failed_validation(spark):
    cases = [
        (make_message(0, event(actual=NAN, index=None, from_ts="junk")), None),
        (make_message(0, event(), value=b""), "empty"),
        (make_message(0, event(), value=b" "), "malformed"),
        (make_message(0, event(source=None, index=3), key=None), "missing_field"),
        (make_message(0, event(index=3), key=None), "wrong_type"),
        (make_message(0, event(source={"name": "a"})), "wrong_type"),
        (make_message(0, event(actual="NaN")), "wrong_type"),
        (make_message(0, event(forecast=True)), "wrong_type"),
        (make_message(0, event(), key=None), "key_mismatch"),
    ]
    messages, reasons = zip(*cases)
    assert (
        tuple(
            row.reason
            for row in validate_messages(
                make_dataframe(spark, MESSAGE_SCHEMA, messages)
            ).collect()
        )
        == reasons
    )


def test_schema_drift_counts_last_value_of_duplicate_json_key(spark):
    messages = [
        make_message(0, {}, value=b'{"index": "low", "Index": NaN, "index": null}')
    ]
    seen_at = to_naive_datetime(NOON)
    assert_same_rows(
        detect_schema_drift(make_dataframe(spark, MESSAGE_SCHEMA, messages)).collect(),
        [
            ("index", "null", 1, seen_at, seen_at, True),
            ("Index", "number", 1, seen_at, seen_at, False),
        ],
    )


def test_publishing_and_ingestion_recover_from_uncommitted_batch(spark, tmp_path):
    topic = tmp_path / "topic"
    bronze = tmp_path / "bronze"
    for batch_id in range(3):
        landing_dir = append_parquet_file(
            tmp_path / "responses",
            RESPONSE_SCHEMA,
            [make_response(batch_id, NOON, make_reading(actual=batch_id))] * 2,
        )
        for command, source, sink in (
            (commands.publish, landing_dir, topic),
            (commands.ingest, topic, bronze),
        ):
            checkpoint = sink.with_suffix(".checkpoint")
            command(spark, str(source), str(sink), str(checkpoint))
            if batch_id == 1:
                uncommit_last_batch(checkpoint, sink)
            command(spark, str(source), str(sink), str(checkpoint))

    bronze_rows = BronzeTable(str(bronze)).read(spark).collect()
    assert sorted(row[ACTUAL] for row in bronze_rows) == [0, 0, 1, 1, 2, 2]
    assert len({row.ingested_at for row in bronze_rows}) == 3


def test_restart_without_new_input_leaves_bronze_and_silver_unchanged(spark, tmp_path):
    append_parquet_file(
        tmp_path / "topic",
        MESSAGE_SCHEMA,
        [make_message(1, event()), make_message(2, event())],
    )
    states = []
    for _ in range(2):
        lakehouse = Lakehouse(spark, str(tmp_path))
        lakehouse.catch_up()
        states.append(
            (lakehouse.bronze.read(spark).inputFiles(), lakehouse.silver.current())
        )

    assert states[0] == states[1]
    assert [
        row.bronze_rows for row in lakehouse.silver_with_bronze_counts().collect()
    ] == [2]


def test_each_message_is_routed_to_bronze_or_dead_letter_table(spark, tmp_path):
    bronze, dead_letters, checkpoint = (
        tmp_path / name for name in ("bronze", "dead", "checkpoint")
    )
    for start_offset in (0, 2):
        valid = make_message(start_offset, event())
        malformed = make_message(start_offset + 1, {}, value=b"\xff")
        topic = append_parquet_file(
            tmp_path / "topic", MESSAGE_SCHEMA, [valid, malformed]
        )
        if start_offset:
            uncommit_last_batch(checkpoint / "rejected", dead_letters)
            uncommit_last_batch(checkpoint / "accepted")
        commands.ingest_strictly(
            spark, topic, str(bronze), str(dead_letters), str(checkpoint)
        )

    rejected_df = read_dead_letters(spark, str(dead_letters)).select(
        "msg_offset", "value", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        (1, b"\xff", "malformed"),
        (3, b"\xff", "malformed"),
    ]
    assert sorted(
        row.msg_offset for row in BronzeTable(str(bronze)).read(spark).collect()
    ) == [0, 2]


def test_backlog_is_skipped_only_on_first_start(spark, tmp_path):
    bronze = BronzeTable(str(tmp_path / "bronze"))
    checkpoint = str(tmp_path / "checkpoint")

    def ingest(messages: list[dict], now: datetime) -> list[int]:
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, messages)
        )
        finish(
            start_ingestion(
                stream_from_latest(spark, topic, checkpoint, now), bronze, checkpoint
            )
        )
        return sorted(row.msg_offset for row in bronze.read(spark).collect())

    backlog = [make_message(1, event(), appended_at=at(99)), make_message(2, event())]
    assert ingest(
        [*backlog, make_message(6, event()), make_message(7, event(), partition_id=1)],
        now=at(5),
    ) == [6, 7]
    assert ingest([make_message(8, event())], now=at(60)) == [6, 7, 8]


def test_folder_topic_without_offsets_skips_backlog_by_timestamp(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    bronze = BronzeTable(str(tmp_path / "bronze"))
    for row in make_event_series([1.0, 2.0]):
        topic.write(encode_events(make_dataframe(spark, EVENT_SCHEMA, [row])))
        commands.ingest(
            spark,
            topic.path,
            bronze.path,
            str(tmp_path / "checkpoint"),
            from_latest=True,
        )
    assert [row[ACTUAL] for row in bronze.read(spark).collect()] == [2.0]


def test_response_files_are_read_once_and_malformed_lines_are_skipped(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "readings")
    input_dir.mkdir()
    for response_id in (1, 2):
        line = json.dumps(
            {
                "response_id": response_id,
                "payload": {"data": [None, make_reading(actual=response_id)]},
            }
        )
        (input_dir / f"{response_id}.json").write_text(f"{line[:-9]}\n{line}\n\n")
        commands.unnest_files(
            spark, str(input_dir), output_dir, str(tmp_path / "checkpoint")
        )

    readings_df = read_flattened_responses(spark, output_dir).select(
        "response_id", "position", ACTUAL
    )
    assert_same_rows(
        readings_df.collect(), [(1, 1, None), (1, 2, 1.0), (2, 1, None), (2, 2, 2.0)]
    )


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://a:9092,b:9092/readings") == KafkaTopic(
        "a:9092,b:9092", "readings", "latest"
    )
    assert open_topic("kafka://a:9092/readings?start=earliest").start == "earliest"
    assert open_topic("hdfs:///lake/topic") == FolderTopic("hdfs:///lake/topic")


@pytest.mark.parametrize(
    ("start", "option", "value"),
    [
        ("latest", "startingOffsets", "latest"),
        (NOON, "startingTimestamp", "1743336000000"),
    ],
)
def test_kafka_reader_options_set_start_position(start, option, value):
    options = KafkaTopic("a:9092", "readings", start).reader_options()
    assert (options["subscribe"], options[option]) == ("readings", value)


def test_kafka_records_are_mapped_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka(
        spark.createDataFrame([(b"k", b"v", "readings", 3, 9, NOON)], kafka_schema)
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert messages_df.collect() == [(b"k", b"v", 3, 9, to_naive_datetime(NOON))]
