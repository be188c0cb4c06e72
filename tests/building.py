"""Helpers for building synthetic input rows for tests."""

import hashlib
import json
import re
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidewatt.schemas import EVENT_FIELDS

HALF_HOUR = timedelta(minutes=30)
NOON = datetime(2025, 3, 30, 12, tzinfo=UTC)


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after ``NOON``."""
    return NOON + timedelta(minutes=minutes)


def to_naive_datetime(timestamp: datetime) -> datetime:
    """Convert a timestamp to a naive UTC datetime, matching what Spark returns."""
    return timestamp.astimezone(UTC).replace(tzinfo=None)


def format_interval_bound(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%MZ")


def make_event_id(from_ts: str, to_ts: str, scope: str) -> str:
    return hashlib.sha256(f"{from_ts}|{to_ts}|{scope}".encode()).hexdigest()


def event(start: datetime = NOON, fetched: datetime | None = None, **fields) -> dict:
    """Build a valid event with both Bronze and Silver columns, applying ``fields`` as overrides."""
    fetched = fetched or start + HALF_HOUR
    row = {
        "from_ts": format_interval_bound(start),
        "to_ts": format_interval_bound(start + HALF_HOUR),
        "forecast_gco2_kwh": fields.pop("forecast", 100.0),
        "actual_gco2_kwh": fields.pop("actual", 110.0),
        "index": "low",
        "fetched_at": fetched.isoformat(),
        "fetched_at_ts": fetched,
        "ingested_at": fetched + timedelta(seconds=5),
        "source": "a",
    } | fields
    return {
        "event_id": make_event_id(row["from_ts"], row["to_ts"], f"ZONE-{row['source']}")
    } | row


def make_event_series(
    values, source: str = "a", start: datetime = NOON, **fields
) -> list[dict]:
    """Build one event per half hour with the given actual values."""
    return [
        event(start + slot * HALF_HOUR, source=source, actual=value, **fields)
        for slot, value in enumerate(values)
    ]


def make_feed(source: str, **fields) -> dict:
    return {"source": source, "scope": f"ZONE-{source}", "poll_seconds": 60} | fields


def make_reading(start: datetime = NOON, **intensity) -> dict:
    """Build one element of a response's ``data`` array."""
    values = {"forecast": 100, "actual": 110, "index": "low"} | intensity
    return {
        "from": format_interval_bound(start),
        "to": format_interval_bound(start + HALF_HOUR),
        "intensity": values,
    }


def to_json(value) -> str:
    """Serialize to JSON, encoding infinities as overflowing numbers since JSON has no infinity literal."""
    return re.sub(r'(?<![\w"])Infinity(?![\w"])', "1e999", json.dumps(value))


def make_response(response_id: int, fetched: datetime, *readings, **fields) -> dict:
    source = fields.get("source", "a")
    return {
        "response_id": response_id,
        "source": source,
        "scope": f"ZONE-{source}",
        "fetched_at": fetched,
        "http_status": 200,
        "body": to_json({"data": list(readings)}),
    } | fields


def make_message(offset: int, row: dict, **fields) -> dict:
    return {
        "key": (row.get("event_id") or "").encode(),
        "value": to_json(
            {name: row[name] for name in EVENT_FIELDS if name in row}
        ).encode(),
        "partition_id": 0,
        "msg_offset": offset,
        "appended_at": at(offset),
    } | fields


def make_arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(table_dir: Path, schema, rows) -> str:
    """Atomically add one Parquet file to ``table_dir`` and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(make_arrow_table(schema, rows), temp_file)
    temp_file.rename(table_dir / f"{temp_file.name[1:]}.parquet")
    return str(table_dir)
