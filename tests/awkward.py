"""Generate a small synthetic dataset that is much dirtier and more skewed than real feeds.

Its time series are long enough to cross the operators' block boundaries, its hot key is fetched
many times a minute, and ties, nulls, non-finite numbers and deliberately corrupted text are common.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.building import (
    HALF_HOUR,
    format_interval_bound,
    event,
    make_feed,
    append_parquet_file,
    make_message,
    make_reading,
    make_response,
    make_event_series,
)
from tidewatt.operators.sequences import BLOCK_SLOTS
from tidewatt.sources.dataset import INPUT_TABLES

NAN, INFINITY = float("nan"), float("inf")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SILVER_END = datetime(2025, 3, 31, tzinfo=UTC)
BLOCK_BOUNDARY = SILVER_END - (SILVER_END - EPOCH) % (BLOCK_SLOTS * HALF_HOUR)

# The last two names sort in opposite order by code point and by UTF-16 code unit.
FEEDS = [
    make_feed("nation", scope="NATIONAL", time_zone="Europe/Lisbon"),
    make_feed(
        "nation-mirror", scope="NATIONAL", time_zone="Asia/Kathmandu", poll_seconds=900
    ),
    make_feed("long", area="north", time_zone="America/New_York", poll_seconds=300),
    make_feed("flat", area="north", time_zone="+01:00", poll_seconds=0),
    make_feed("old", area="south", time_zone="Nowhere/Land"),
    make_feed("never-heard", area="south"),
    make_feed("timeless"),
    make_feed("～", area="north", time_zone="Europe/Madrid", poll_seconds=600),
    make_feed(
        "\U0001f600", area="north", time_zone="Atlantic/Azores", poll_seconds=3600
    ),
]
HIGH_VOLUME_SOURCES = [
    "nation",
    "nation-mirror",
    "long",
    "flat",
    "～",
    "\U0001f600",
    "NATION",
    None,
]
LABELS = [
    "high",
    "high",
    "high",
    "very high",
    "low",
    "moderate",
    "High",
    "",
    "～",
    "\U0001f600",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-02-30T10:00Z",
    "2025-03-30 17:00",
    "2025-03-30T24:00Z",
    "2025",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> Path:
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = (
        FEEDS,
        generator.responses(),
        generator.messages(),
        generator.bronze(),
        generator.silver(),
    )
    for table, rows in zip(INPUT_TABLES, tables):
        for part in range(3):
            append_parquet_file(Path(table.path(data_dir)), table.schema, rows[part::3])
    return data_dir


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng

    def measure(self) -> float | None:
        if self.chance.random() < 0.15:
            return self.chance.choice(
                [None, None, None, NAN, INFINITY, -INFINITY, 0.0, -7.5, 900.0]
            )
        return self.chance.randrange(200, 212) / 2

    def spelling(self, timestamp: datetime) -> str | None:
        if self.chance.random() < 0.2:
            return self.chance.choice(INVALID_TIMESTAMPS)
        tz = timezone(timedelta(minutes=self.chance.choice([0, 60, -210, 345])))
        return self.chance.choice(
            [timestamp.astimezone(tz), timestamp.replace(tzinfo=None)]
        ).isoformat()

    def event(
        self, source: str | None, start: datetime, fetched: datetime, **overrides
    ) -> dict:
        values = {
            "forecast": self.measure(),
            "actual": self.measure(),
            "index": self.chance.choice(LABELS),
        }
        if self.chance.random() < 0.1:
            values |= {
                "from_ts": self.spelling(start),
                "to_ts": self.spelling(start + HALF_HOUR),
            }
        if self.chance.random() < 0.2:
            raw_ts = self.spelling(fetched)
            values |= {
                "fetched_at": raw_ts,
                "fetched_at_ts": None if raw_ts in INVALID_TIMESTAMPS else fetched,
            }
        return event(start, fetched, source=source, **values | overrides)

    def stretch(
        self, source: str | None, start: datetime, n_slots: int, **overrides
    ) -> list[dict]:
        slot_starts = [start + slot * HALF_HOUR for slot in range(n_slots)]
        return [
            self.event(
                source,
                slot_start,
                slot_start + self.chance.randrange(1, 3) * HALF_HOUR,
                **overrides,
            )
            for slot_start in slot_starts
            for _ in range(self.chance.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 3]))
        ]

    def silver(self) -> list[dict]:
        block_duration = BLOCK_SLOTS * HALF_HOUR
        rows = []
        for source in HIGH_VOLUME_SOURCES:
            overrides = {"actual": 0.1} if source == "flat" else {}
            rows += self.stretch(
                source, SILVER_END - timedelta(days=3), 150, **overrides
            )
            rows += self.stretch(
                source, BLOCK_BOUNDARY - timedelta(hours=30), 120, **overrides
            )
        rows += self.stretch("long", datetime(2024, 11, 2, tzinfo=UTC), 130)
        rows += self.stretch("old", EPOCH - timedelta(hours=30), 120)
        before_boundary = BLOCK_BOUNDARY - 3 * block_duration - 4 * HALF_HOUR
        rows += make_event_series(
            [55.5] * (BLOCK_SLOTS + 9), "long", before_boundary, index="high"
        )
        rows += make_event_series(
            [1.0, None, None, None, 9.0],
            "long",
            BLOCK_BOUNDARY - block_duration - 2 * HALF_HOUR,
        )
        rows += [
            event(
                source="timeless",
                from_ts=None,
                to_ts="soon",
                fetched_at="",
                fetched_at_ts=None,
            )
        ]
        for _ in range(40):
            start = SILVER_END - timedelta(seconds=self.chance.randrange(3 * 86_400))
            end = start + timedelta(minutes=self.chance.choice([-30, 0, 7, 60, 800]))
            source = self.chance.choice(HIGH_VOLUME_SOURCES)
            rows.append(
                self.event(
                    source,
                    start,
                    end,
                    from_ts=start.isoformat(),
                    to_ts=format_interval_bound(end),
                )
            )
        return list({row["event_id"]: row for row in rows}.values())

    def observation(self, arrival_time: datetime) -> dict:
        delay = timedelta(
            seconds=self.chance.choice([-5, 0, 3, 3, 60, 61, 4_000, 90_000, 300_000])
        )
        fetched = arrival_time - delay
        slot = (fetched - EPOCH) // HALF_HOUR // 12 * 12 + self.chance.choice(
            [-96, -48, 0, 1, 2, 12, 48]
        )
        start = (
            EPOCH
            + slot * HALF_HOUR
            + timedelta(minutes=self.chance.choice([0] * 6 + [7]))
        )
        row = self.event(
            self.chance.choice(HIGH_VOLUME_SOURCES),
            start,
            fetched,
            ingested_at=arrival_time,
        )
        if self.chance.random() < 0.1:
            row["event_id"] = self.chance.choice(
                [None, "", "wanderer", "WANDERER", row["event_id"].upper()]
            )
        return row

    def bronze(self) -> list[dict]:
        arrival_times = [
            SILVER_END + timedelta(minutes=20 * self.chance.randrange(-3, 346))
            for _ in range(2_400)
        ]
        rows = [self.observation(arrival_time) for arrival_time in arrival_times]
        hot_key_start = SILVER_END + timedelta(days=3, minutes=-30)
        for _ in range(1_300):
            minutes = self.chance.choice(
                [-2, -1, 0, 1, 2, 3, 29, 30, 1_438, 1_439, 1_440]
            )
            fetched = hot_key_start + timedelta(
                minutes=minutes, milliseconds=250 * self.chance.randrange(240)
            )
            actual = (
                7.0
                if minutes in (1, 2)
                else self.chance.choice([7.0, 7.0, 7.0, 8.0, None])
            )
            rows.append(event(hot_key_start, fetched, source="nation", actual=actual))
        for row in self.chance.sample(rows, 400):
            duplicate = row | {
                "ingested_at": self.chance.choice(
                    [row["ingested_at"], *arrival_times[:3]]
                )
            }
            rows.append(
                self.chance.choice(
                    [duplicate, duplicate | {"actual_gco2_kwh": self.measure()}]
                )
            )
        self.chance.shuffle(rows)
        return rows

    def messages(self) -> list[dict]:
        invalid_payloads = [None, b"", b"probe", b"\xff\xfe", b'{"source":"\xe9"}']
        invalid_payloads += [b"[{}]", b"null", b"{}", b'{"a":1} x']
        type_mismatches = [
            {"index": 3},
            {"index": [True]},
            {"actual_gco2_kwh": "137"},
            {"actual_gco2_kwh": "NaN"},
        ]
        rows, offset = [], 2**18 - 200
        for _ in range(900):
            offset += self.chance.choice([1] * 30 + [2, 5, 2**18])
            arrival_time = datetime(2025, 4, 4, 18, tzinfo=UTC) + timedelta(
                minutes=len(rows) // 10 * 15
            )
            observation = self.observation(arrival_time) | self.chance.choice(
                [{}] * 20 + type_mismatches
            )
            partition = len(rows) // 100 % 4
            row = make_message(
                0,
                observation,
                msg_offset=offset,
                partition_id=partition,
                appended_at=arrival_time,
            )
            corruptions = [
                {"value": self.chance.choice(invalid_payloads)},
                {"key": self.chance.choice([None, b"other"])},
            ]
            corruptions.append(
                {"value": row["value"][:-1] + b', "Index": {"a": [1]}, "ok": false}'}
            )
            rows.append(row | self.chance.choice([{}] * 10 + corruptions))
        return rows

    def responses(self) -> list[dict]:
        invalid_bodies = [None, "", "<html>", "{}", "[]"]
        invalid_bodies += [
            '{"data":[]}',
            '{"data":"soon"}',
            '{"data":{}}',
            '{"data":[{"fr',
        ]
        rows = []
        for response_id in range(700):
            fetched = datetime(2025, 4, 5, 18, tzinfo=UTC) + timedelta(
                minutes=10 * self.chance.randrange(180),
                microseconds=self.chance.choice([0, 0, 1, 500_000]),
            )
            window_start = EPOCH + (fetched - EPOCH) // (4 * HALF_HOUR) * 4 * HALF_HOUR
            start = self.chance.choice(
                [window_start] * 10 + [SILVER_END, SILVER_END - HALF_HOUR]
            )
            elements = [
                self.element(start + slot * HALF_HOUR)
                for slot in range(self.chance.randrange(1, 4))
            ]
            row = make_response(
                response_id,
                fetched,
                *elements,
                source=self.chance.choice(["nation", "long", "LONG"]),
            )
            corruptions = [
                {"body": self.chance.choice(invalid_bodies)},
                {"body": row["body"] + " trailing"},
            ]
            corruptions.append(
                {"http_status": self.chance.choice([None, 304, 400, 503])}
            )
            rows.append(row | self.chance.choice([{}] * 8 + corruptions))
        return rows + self.chance.sample(rows, 60)

    def element(self, start: datetime):
        forecast = self.chance.choice([99, 100.5, None])
        valid = make_reading(start, forecast=forecast, actual=self.chance.randrange(3))
        malformed = [None, 5, "text", [valid]]
        malformed += [
            valid | {"from": None},
            valid | {"from": 7},
            valid | {"intensity": [1]},
        ]
        malformed += [
            make_reading(start, actual="12", index=4),
            make_reading(start, actual=True),
            {"to": valid["to"]},
        ]
        return self.chance.choice([valid] * 25 + malformed)
