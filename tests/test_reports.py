"""Tests for reports and audits against hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.building import (
    HALF_HOUR,
    NOON,
    at,
    event,
    make_feed,
    make_dataframe,
    append_parquet_file,
    make_message,
    to_naive_datetime,
    make_reading,
    make_response,
    make_event_series,
)
from tests.comparing import assert_matches_sql, get_physical_plan
from tidewatt.analytics import episodes, revisions, summaries
from tidewatt.analytics.series import fill_gaps, rolling_24h_stats
from tidewatt.plans.catalog import get_job_sql
from tidewatt.plans.serving import recent_readings
from tidewatt.quality.polls import summarize_poll_health
from tidewatt.quality.topic import find_offset_gaps
from tidewatt.schemas import (
    ACTUAL,
    BRONZE_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    SILVER_SCHEMA,
)
from tidewatt.sources.dataset import BRONZE_EVENTS

NAN = float("nan")


def table(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_revisions(*actuals, start: datetime = NOON, **fields) -> list[dict]:
    """Build revisions of one interval, fetched every ten minutes starting at 13:00."""
    return [
        event(start, at(60 + 10 * n), actual=actual, **fields)
        for n, actual in enumerate(actuals)
    ]


def test_dst_transition_days_have_46_or_50_half_hours(spark):
    spring = make_event_series(
        [1.0] * 46, "spring", datetime(2025, 3, 29, 23, tzinfo=UTC)
    )
    autumn = make_event_series(
        [2.0] * 48, "autumn", datetime(2025, 10, 25, 22, tzinfo=UTC)
    )
    after_gap = make_event_series(
        [None], "spring", datetime(2025, 4, 1, 12, tzinfo=UTC)
    )
    feeds = make_dataframe(
        spark,
        FEED_SCHEMA,
        [make_feed(name, time_zone="Europe/Berlin") for name in ("spring", "autumn")],
    )
    days = summaries.local_day_completeness(
        make_dataframe(spark, SILVER_SCHEMA, spring + autumn + after_gap), feeds
    )
    assert table(days, *days.columns) == [
        ("autumn", date(2025, 10, 26), 50, 48, 48, 2.0, False),
        ("spring", date(2025, 3, 30), 46, 46, 46, 1.0, True),
        ("spring", date(2025, 3, 31), 48, 0, 0, None, False),
        ("spring", date(2025, 4, 1), 48, 1, 0, None, False),
    ]


def test_fill_gaps_interpolates_up_to_three_hours_inclusive(spark):
    rows = [
        event(actual=10.0),
        event(at(180), actual=70.0),
        event(at(240), actual=NAN),
        event(at(390)),
    ]
    filled = table(
        fill_gaps(make_dataframe(spark, SILVER_SCHEMA, rows)),
        "start_ts",
        "intensity",
        "origin",
    )
    assert [row[1:] for row in filled] == [
        (10, "actual"),
        *((pytest.approx(value), "interpolated") for value in (20, 30, 40, 50, 60)),
        (70, "actual"),
        (None, "missing"),
        (100, "forecast"),
        *[(None, "missing")] * 4,
        (110, "actual"),
    ]


def test_rolling_24h_window_includes_both_bounds(spark):
    rows = [
        event(at(minutes), actual=actual)
        for minutes, actual in ((0, 90.0), (1440, 130.0), (1470, None))
    ]
    rolling = rolling_24h_stats(make_dataframe(spark, SILVER_SCHEMA, rows))
    assert [row[2:] for row in table(rolling, *rolling.columns)] == [
        (1, 90, 90, 90, 10),
        (2, 110, 90, 130, 20),
        (1, 130, 130, 130, 30),
    ]


def test_daily_summary_uses_latest_fetch_and_breaks_label_ties_alphabetically(spark):
    labels = ["low", "high", "low", "high", None, None, None]
    rows = [
        event(at(30 * n), index=label, actual=100.0 + n if n < 3 else NAN)
        for n, label in enumerate(labels)
    ]
    superseded = event(fetched=at(1), event_id="older", actual=999.0)
    (day,) = summaries.daily_summary(
        make_dataframe(spark, SILVER_SCHEMA, [*rows, superseded])
    ).collect()
    assert day == ("a", date(2025, 3, 30), 7, 3, 100, 101, 100, 102, 1, "high")


def test_reverted_value_starts_new_version(spark):
    rows = make_revisions(5.0, 5.0, 6.0, None, NAN, 5.0)
    history = revisions.revision_history(
        make_dataframe(spark, BRONZE_SCHEMA, rows[::-1] + rows[:2])
    )
    assert table(
        history, "version_no", ACTUAL, "valid_from", "valid_to", "observations"
    ) == [
        (1, 5, to_naive_datetime(at(60)), to_naive_datetime(at(80)), 2),
        (2, 6, to_naive_datetime(at(80)), to_naive_datetime(at(90)), 1),
        (3, None, to_naive_datetime(at(90)), to_naive_datetime(at(110)), 2),
        (4, 5, to_naive_datetime(at(110)), None, 1),
    ]


def test_settling_time_ends_at_last_change_to_actual(spark):
    (row,) = revisions.revision_summary(
        make_dataframe(
            spark, BRONZE_SCHEMA, make_revisions(None, 143.0, 140.0, 137.0, 137.0)
        )
    ).collect()
    assert row[1:] == (4, 143, 137, -6, 2, 1200)


def test_carried_over_actual_must_match_preceding_half_hour(spark):
    rows = [
        *make_revisions(1.0, 2.0),
        *make_revisions(2.0, 2.0, 3.0, start=at(30)),
        *make_revisions(3.0, start=at(90)),
    ]
    assert revisions.carried_over_actuals(
        make_dataframe(spark, BRONZE_SCHEMA, rows)
    ).collect() == [("a", to_naive_datetime(at(30)), 2, 3, 1200)]


@pytest.mark.parametrize(
    "job", ["revision_history", "revision_summary", "carried_over_actuals"]
)
def test_skew_handling_preserves_results_and_adds_no_shuffle_without_hot_keys(
    spark, awkward_dir, job
):
    report = getattr(revisions, job)
    bronze = BRONZE_EVENTS.read(spark, awkward_dir)
    baseline_plan, skew_plan = (
        get_physical_plan(report(bronze, limit), "simple") for limit in (100_000, 300)
    )
    assert baseline_plan.count("Exchange") == (
        2 if job == "carried_over_actuals" else 1
    )
    assert "Union" in skew_plan
    assert_matches_sql(report(bronze, 300), get_job_sql(job), awkward_dir)


def test_withdrawn_actual_requires_strictly_later_fetch(spark):
    rows = [
        *make_revisions(4.0, 5.0, None, event_id="withdrawn"),
        *make_revisions(5.0, None, 6.0, event_id="restored"),
        *make_revisions(5.0, event_id="junk time", fetched_at="soon"),
        *make_revisions(None, event_id="junk time"),
        *make_revisions(5.0, event_id="same instant"),
        *make_revisions(None, event_id="same instant", forecast=999.0),
    ]
    result = revisions.withdrawn_actuals(make_dataframe(spark, BRONZE_SCHEMA, rows))
    assert table(result, "event_id", "last_actual", "last_measured_ts") == [
        ("withdrawn", 5, to_naive_datetime(at(70)))
    ]


def test_recent_readings_excludes_keys_whose_latest_revision_is_outside_window(
    spark, tmp_path
):
    old_start = NOON - timedelta(days=9)
    rows = [
        event(NOON, at(1), event_id="left"),
        event(old_start, at(2), event_id="left"),
    ]
    rows += [
        event(old_start, at(1), event_id="came"),
        event(NOON, at(2), event_id="came"),
    ]
    append_parquet_file(tmp_path / "bronze_events.parquet", BRONZE_SCHEMA, rows)
    assert [
        row.event_id for row in recent_readings(spark, str(tmp_path), at(60)).collect()
    ] == ["came"]


def test_each_poll_is_counted_once_under_first_matching_outcome(spark):
    polls = [
        make_response(1, at(0), make_reading(), {"from": "2025-03-30T12:00Z"}, None),
        make_response(2, at(1), make_reading(), http_status=500),
        make_response(3, at(2), http_status=None, body=None),
        make_response(4, at(3), body="<html>"),
        make_response(5, at(4)),
        make_response(6, at(5), body='{"data": 7}'),
        make_response(7, at(7.5), make_reading(), make_reading(at(30))),
        make_response(8, at(9), make_reading()),
    ]
    (row,) = summarize_poll_health(
        make_dataframe(spark, RESPONSE_SCHEMA, polls + polls[:2])
    ).collect()
    assert row == ("a", date(2025, 3, 30), 8, 2, 1, 2, 3, 4, 2, 450)


def test_coverage_gaps_handles_adjacent_nested_and_reversed_intervals(spark):
    rows = [
        event(to_ts="2025-03-30T14:00Z"),
        event(at(30)),
        event(at(120)),
        event(at(195)),
    ]
    reversed_bounds = event(at(180), to_ts="2025-03-30T14:30Z")
    gaps = episodes.coverage_gaps(
        make_dataframe(spark, SILVER_SCHEMA, [*rows, reversed_bounds])
    )
    assert gaps.collect() == [
        ("a", to_naive_datetime(at(150)), to_naive_datetime(at(195)), 45)
    ]


def test_flatline_run_requires_six_consecutive_points(spark):
    runs = episodes.flatline_runs(
        make_dataframe(
            spark,
            SILVER_SCHEMA,
            make_event_series([7.0] * 5 + [None] + [7.0] * 6 + [8.0]),
        )
    )
    assert runs.collect() == [
        ("a", to_naive_datetime(at(180)), to_naive_datetime(at(360)), 6, 7)
    ]


def test_episodes_span_midnight_and_match_labels_case_sensitively(spark):
    labels = ["high", "very high", "High", "high"]
    rows = [
        event(at(690) + n * HALF_HOUR, index=label, actual=200.0 + n)
        for n, label in enumerate(labels)
    ]
    result = episodes.high_intensity_episodes(
        make_dataframe(spark, SILVER_SCHEMA, rows)
    )
    assert table(result, "episode_start", "points", "peak_actual", "mean_actual") == [
        (to_naive_datetime(at(690)), 2, 201, 200.5),
        (to_naive_datetime(at(780)), 1, 203, 203),
    ]


def test_offset_gaps_are_found_within_each_partition(spark):
    messages = [make_message(offset, {}, partition_id=0) for offset in (3, 4, 8)] + [
        make_message(6, {}, partition_id=1)
    ]
    assert find_offset_gaps(
        make_dataframe(spark, MESSAGE_SCHEMA, messages)
    ).collect() == [(0, 5, 7, 3, to_naive_datetime(at(4)), to_naive_datetime(at(8)))]
