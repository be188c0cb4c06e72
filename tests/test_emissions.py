"""Tests for daily emissions from electricity use, checked against hand-calculated values."""

from datetime import date

import pytest

from tests.building import at, event, make_dataframe, make_event_series
from tests.comparing import assert_same_rows
from tidewatt.analytics.emissions import daily_emissions
from tidewatt.operators.skew import MAX_BROADCAST_BYTES
from tidewatt.schemas import LOAD_SCHEMA, SILVER_SCHEMA

SUNDAY = date(2025, 3, 30)
MONDAY = date(2025, 3, 31)


def load(
    start_minute: float, end_minute: float, energy_kwh: float | None, **overrides
) -> dict:
    interval = {"start_ts": at(start_minute), "end_ts": at(end_minute)}
    return (
        {"user_id": 1, "source": "a", "energy_kwh": energy_kwh} | interval | overrides
    )


def collect_emissions(spark, load_rows, silver_rows, **options) -> list:
    return daily_emissions(
        make_dataframe(spark, LOAD_SCHEMA, load_rows),
        make_dataframe(spark, SILVER_SCHEMA, silver_rows),
        **options
    ).collect()


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_energy_is_prorated_across_overlapping_half_hours(spark, max_broadcast_bytes):
    loads = [
        load(15, 105, 6.0),
        load(15, 105, 6.0),
        load(0, 30, 5.0, user_id=2, source=None),
    ]
    emissions = collect_emissions(
        spark,
        loads,
        make_event_series([100.0, 200.0, 0.0]),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_same_rows(
        emissions, [(1, SUNDAY, 12.0, 2.0, 1.0), (2, SUNDAY, 5.0, 5.0, 0.0)]
    )


def test_invalid_actual_falls_back_to_forecast(spark):
    silver_rows = [
        *make_event_series([None, -5.0, float("nan")], forecast=300.0),
        event(at(90), actual=None, forecast=-1.0),
    ]
    assert_same_rows(
        collect_emissions(spark, [load(0, 120, 4.0)], silver_rows),
        [(1, SUNDAY, 4.0, 1.0, 0.9)],
    )


def test_load_is_split_by_day_only_when_it_crosses_midnight(spark):
    emissions = collect_emissions(
        spark, [load(690, 780, 3.0), load(630, 720, 3.0, user_id=2)], []
    )
    assert_same_rows(
        [row[:3] for row in emissions],
        [(1, SUNDAY, 1.0), (1, MONDAY, 2.0), (2, SUNDAY, 3.0)],
    )


def test_invalid_and_zero_energy_loads_are_dropped(spark):
    loads = [
        load(0, 30, energy_kwh)
        for energy_kwh in (None, 0.0, -1.0, float("nan"), float("inf"))
    ]
    loads += [load(30, 30, 1.0), load(30, 0, 1.0)]
    loads += [load(0, 30, 1.0, user_id=None), load(0, 30, 1.0, end_ts=None)]
    assert collect_emissions(spark, loads, make_event_series([100.0])) == []
