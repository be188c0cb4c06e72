"""Tests for timestamp parsing and formatting across session time zones."""

import random
import re
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidewatt.functions import times

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?"

VALID_TIMESTAMPS = [
    "2025-03-30T17:00Z",
    "2025-03-30T17:00",
    "2025-03-30T17:00:00Z",
    "2025-03-30T18:00+01:00",
    "2025-03-30T16:30-00:30",
    "2025-03-30T17:00:17.5",
    "2025-03-30T17:00:17.292867+00:00",
    "2025-03-30T17:00:17.123456789Z",
    "2025-03-09T02:30Z",
    "2024-02-29T00:00Z",
    "1969-12-31T23:59:59.999999Z",
]

# Synthetic inputs that must not parse as timestamps.
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025",
    "2025-03-30",
    "2025-03-30 17:00Z",
    "2025-03-30T17Z",
    "2025-03-30T17:00z",
    " 2025-03-30T17:00Z",
    "2025-03-30T17:00Z\n",
    "2025-02-29T10:00Z",
    "2025-03-30T24:00Z",
    "2025-03-30T17:00:60Z",
    "2025-03-30T17:00+0100",
    "2025-03-30T17:00+01:60",
    "２０２５-03-30T17:00Z",
]


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def session(spark, request):
    tz_session = spark.newSession()
    tz_session.conf.set("spark.sql.session.timeZone", request.param)
    return tz_session


@pytest.fixture(scope="module")
def instants() -> list[datetime]:
    rng = random.Random(2)
    units = [timedelta(microseconds=1), timedelta(milliseconds=100), times.MINUTE]
    return [
        EPOCH + timedelta(days=rng.uniform(-4e4, 4e4)) // unit * unit
        for unit in units * 100
    ]


def parse_timestamps(session, texts: list[str | None]) -> list[datetime | None]:
    parsed = session.createDataFrame(zip(texts), "text string").select(
        times.parse_instant("text")
    )
    return [ts and ts.replace(tzinfo=UTC) for (ts,) in parsed.collect()]


def test_parsing_matches_python_for_all_supported_formats(session, instants):
    zones = [timezone(timedelta(minutes=minutes)) for minutes in (0, 345, -720)]
    texts = VALID_TIMESTAMPS + [
        ts.astimezone(zone).isoformat() for ts in instants for zone in zones
    ]
    assert parse_timestamps(session, texts) == [
        datetime.fromisoformat(text).astimezone(UTC) for text in texts
    ]


def test_invalid_timestamps_parse_to_null(session):
    assert parse_timestamps(session, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_single_character_mutations_parse_only_if_still_valid(session):
    def parse_with_python(text: str) -> datetime | None:
        try:
            return (
                datetime.fromisoformat(text).astimezone(UTC)
                if re.fullmatch(TIMESTAMP_PATTERN, text)
                else None
            )
        except ValueError:
            return None

    texts = [
        text[:index] + replacement + text[index + 1 :]
        for text in VALID_TIMESTAMPS
        for index in range(1, len(text) + 1)
        for replacement in ["", *"0269:.+-ZT é"]
    ]
    assert dict(zip(texts, parse_timestamps(session, texts))) == {
        text: parse_with_python(text) for text in texts
    }


def test_formatting_and_date_extraction_use_utc(session, instants):
    formatted = session.createDataFrame(zip(instants), "at timestamp").select(
        times.format_instant("at"),
        times.format_bound("at"),
        times.utc_day("at"),
        times.day_label("at"),
    )
    assert formatted.collect() == [
        (
            ts.isoformat(),
            ts.strftime("%Y-%m-%dT%H:%MZ"),
            ts.date(),
            ts.date().isoformat(),
        )
        for ts in instants
    ]


def test_local_midnight_ignores_session_dst_transition(session):
    midnight = times.local_midnight(F.lit(date(2025, 3, 9)), F.lit("America/Noronha"))
    assert session.range(1).select(midnight).collect() == [(datetime(2025, 3, 9, 2),)]


def test_period_rounding_is_consistent_before_and_after_epoch(spark):
    ts = F.timestamp_seconds(F.col("id") * 900)
    periods = spark.range(-3, 4).select(
        times.period_number(ts, times.HALF_HOUR),
        times.ceil_period_number(ts, times.HALF_HOUR),
    )
    assert periods.collect() == [
        (-2, -1),
        (-1, -1),
        (-1, 0),
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
    ]
