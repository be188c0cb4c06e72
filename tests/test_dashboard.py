"""Tests for dashboard refreshes, both standalone and concurrent with streaming queries."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    NOON,
    at,
    event,
    make_dataframe,
    append_parquet_file,
    make_message,
    to_naive_datetime,
    make_reading,
    make_response,
    make_event_series,
)
from tests.comparing import assert_same_rows
from tidewatt import commands
from tidewatt.schemas import ACTUAL, MESSAGE_SCHEMA, RESPONSE_SCHEMA, SILVER_SCHEMA
from tidewatt.serving import panels
from tidewatt.serving.dashboard import Dashboard
from tidewatt.serving.views import trailing_range, parse_readings
from tidewatt.sources.silver import SilverTable
from tidewatt.sources.topic import FolderTopic
from tidewatt.streaming.lakehouse import Lakehouse

DAY = timedelta(days=1)


@pytest.fixture
def dashboard(spark, tmp_path) -> Dashboard:
    return Dashboard(spark, str(tmp_path / "dashboard"))


def collect_panels(dashboard: Dashboard) -> dict[str, list]:
    return {name: panel.collect() for name, panel in dashboard.read().items()}


def test_corrections_propagate_to_dashboard_end_to_end(spark, dashboard, tmp_path):
    first_polls = [
        make_response(1, at(31), make_reading(NOON, actual=143)),
        make_response(2, at(41), make_reading(NOON, actual=137)),
        make_response(3, at(61), make_reading(at(30), forecast=140.5, actual=137)),
    ]
    for polls in (
        first_polls,
        [make_response(4, at(71.01), make_reading(at(30), forecast=140.5, actual=130))],
    ):
        commands.run_all(
            spark,
            append_parquet_file(tmp_path / "responses", RESPONSE_SCHEMA, polls),
            str(tmp_path),
            at(72),
        )
    panel_rows = collect_panels(dashboard)

    assert panel_rows["summary"] == [
        (
            2,
            2,
            True,
            True,
            True,
            to_naive_datetime(NOON),
            to_naive_datetime(at(60)),
            to_naive_datetime(at(71.01)),
            "a",
            "low",
            140,
            130,
            "-10.5",
        )
    ]
    assert panel_rows["status"] == [
        (
            "2025-03-30 12:00:00+00:00 → 2025-03-30 13:00:00+00:00",
            "2025-03-30 13:11:00.600000+00:00",
            "a",
        )
    ]
    assert [row[ACTUAL] for row in panel_rows["trend"]] == [137, 130]
    assert panel_rows["distribution"] == [("low", 2)]


def test_empty_silver_table_shows_placeholders(spark, dashboard, tmp_path):
    dashboard.refresh(SilverTable(spark, str(tmp_path / "silver")))
    assert collect_panels(dashboard) == {
        "summary": [
            (0, 0, True, False, False, None, None, None, "N/A", None, None, None, "N/A")
        ],
        "status": [("No data yet.", "N/A", "N/A")],
        "trend": [],
        "distribution": [],
    }


def test_single_recent_reading_is_counted_but_not_charted(spark, dashboard):
    dashboard.show(
        make_dataframe(spark, SILVER_SCHEMA, make_event_series([1.0, 2.0])),
        as_of=at(30) + DAY,
    )
    panel_rows = collect_panels(dashboard)
    assert (panel_rows["trend"], panel_rows["distribution"]) == ([], [("low", 1)])


def test_recent_readings_include_cutoff_in_any_format_and_future_timestamps(spark):
    included = [
        "2025-03-29T12:00Z",
        "2025-03-28T12:01-23:59",
        "2025-03-29T12:00",
        "2031-01-01T00:00Z",
    ]
    excluded = [
        "2025-03-29T11:59:59.999999Z",
        "2025-03-30T11:58+23:59",
        "pending",
        None,
    ]
    silver_df = make_dataframe(
        spark,
        SILVER_SCHEMA,
        [event(from_ts=ts, event_id=ts) for ts in included + excluded],
    )
    assert [
        row.event_id for row in trailing_range(silver_df, NOON).collect()
    ] == included


def test_kpis_truncate_values_and_never_fall_back_to_older_reading(spark):
    rows = [
        *make_event_series([110.0, float("nan")], "unmeasured"),
        event(source="unmeasured", from_ts=None),
        event(source="negative", forecast=-0.5, actual=-7.9),
        event(source="huge", forecast=2.0**63, actual=2.0**63),
    ]
    kpis_df = panels.latest_kpis_by_feed(
        parse_readings(make_dataframe(spark, SILVER_SCHEMA, rows))
    )
    assert_same_rows(
        kpis_df.select(
            "source", "latest_forecast", "latest_actual", "delta_text"
        ).collect(),
        [
            ("unmeasured", 100, None, "N/A"),
            ("negative", 0, -7, "-7.4"),
            ("huge", None, None, "+0.0"),
        ],
    )


@pytest.mark.parametrize(("rows", "warming_up"), [(9, True), (10, False)])
def test_warm_up_ends_at_ten_rows(spark, rows, warming_up):
    readings_df = parse_readings(
        make_dataframe(spark, SILVER_SCHEMA, make_event_series([1.0] * rows))
    )
    assert panels.readiness(readings_df, NOON).first().warming_up is warming_up


def test_incremental_refresh_skips_unchanged_old_partitions_and_matches_full_refresh(
    spark, dashboard, tmp_path
):
    silver = SilverTable(spark, str(tmp_path / "silver"))
    full_dashboard = Dashboard(spark, str(tmp_path / "full"))
    daily_events = [event(NOON + day * DAY, event_id=str(day)) for day in range(-4, 2)]
    silver.overwrite(make_dataframe(spark, SILVER_SCHEMA, daily_events))
    dashboard.refresh(silver, NOON)
    silver.merge(
        make_dataframe(
            spark,
            SILVER_SCHEMA,
            [event(NOON - 2 * DAY, event_id="-4"), event(from_ts=None)],
        )
    )
    full_dashboard.refresh(silver, NOON + DAY)
    next(tmp_path.glob("silver/data/*/part=2025-03-27_*/*.parquet")).write_text(
        "made-up damage"
    )
    dashboard.refresh(silver, NOON + DAY)

    assert collect_panels(dashboard) == collect_panels(full_dashboard)
    assert dashboard.provenance() == {
        "as_of": (NOON + DAY).isoformat(),
        "silver_version": 2,
    }


def test_failed_refresh_preserves_previous_panels(spark, dashboard, tmp_path, caplog):
    silver = SilverTable(spark, str(tmp_path / "silver"))
    silver.overwrite(
        make_dataframe(spark, SILVER_SCHEMA, make_event_series([1.0, 2.0]))
    )
    assert dashboard.try_refresh(silver, NOON)
    next(tmp_path.glob("silver/data/*/*/*.parquet")).write_text("made-up damage")

    assert not dashboard.try_refresh(silver, NOON)
    assert "could not be refreshed" in caplog.text
    assert dashboard.read()["trend"].count() == 2


def test_live_refreshes_read_only_complete_batches_and_recover_from_error(
    spark, tmp_path, monkeypatch
):
    messages = [
        make_message(offset, row)
        for offset, row in enumerate(make_event_series(range(200), "new"))
    ]
    lakehouse = Lakehouse(
        spark,
        str(tmp_path),
        FolderTopic(
            append_parquet_file(tmp_path / "waiting", MESSAGE_SCHEMA, messages)
        ),
    )
    lakehouse.silver.overwrite(
        make_dataframe(spark, SILVER_SCHEMA, make_event_series([1.0, 2.0, 3.0]))
    )
    original_refresh = lakehouse.dashboard.refresh
    outcomes = []

    def fail_first_then_record(*args) -> None:
        if not outcomes:
            outcomes.append("error")
            raise OSError("made-up read error")
        original_refresh(*args)
        panel_dfs = lakehouse.dashboard.read()
        outcomes.append(
            (panel_dfs["summary"].first().total_rows, panel_dfs["trend"].count())
        )

    monkeypatch.setattr(lakehouse.dashboard, "refresh", fail_first_then_record)
    lakehouse.serve(NOON, refresh_every=timedelta(0), until_caught_up=True)

    assert len(outcomes) > 2 and outcomes[-1] == (203, 203)
    assert set(outcomes) <= {"error", (3, 3), (203, 203)}
    assert not spark.streams.active


def test_serving_stops_on_stream_failure(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "messages.parquet").write_text("made-up damage")
    with pytest.raises(StreamingQueryException):
        Lakehouse(spark, str(tmp_path)).serve()
    assert not spark.streams.active
