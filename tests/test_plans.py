"""Tests for the physical plan properties that determine how the main jobs scale."""

import re

import pytest

from tests.comparing import get_physical_plan
from tidewatt.plans.catalog import get_jobs


@pytest.fixture
def plan(spark, awkward_dir, job) -> str:
    return get_physical_plan(get_jobs()[job](spark, awkward_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("job", ["encode_events", "flatten_events", "trailing_range"])
def test_narrow_transformations_do_not_shuffle(plan):
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "job", ["latest_per_key", "stale_overwrites", "silver_as_known_at"]
)
def test_hot_keys_are_partially_aggregated_before_single_shuffle(plan):
    assert count_shuffles(plan) == 1
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize("job", ["recent_readings"])
def test_recent_keys_use_predicate_pushdown_and_partial_aggregation(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(from_ts,2025-04-02T18:00\)", plan
    )
    assert "LeftSemi" in plan and "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize("job", ["shape_events", "flatten_events"])
def test_large_single_file_is_not_shuffled(spark, data_root, job):
    assert (
        count_shuffles(
            get_physical_plan(get_jobs()[job](spark, str(data_root / "sf0.1")))
        )
        == 0
    )


@pytest.mark.parametrize(
    ("job", "predicate"),
    [
        ("index_distribution", "GreaterThanOrEqual(from_ts,2025-03-29T00:00)"),
        ("shape_events", "LessThan(http_status,400)"),
        ("dashboard_history", "LessThanOrEqual(ingested_at,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, predicate):
    assert predicate in re.search(r"PushedFilters: .*", plan)[0]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("index_distribution", ["from_ts", "index"]),
        ("coverage", ["from_ts", "to_ts"]),
        ("topic_offset_gaps", ["partition_id", "msg_offset", "appended_at"]),
    ],
)
def test_unused_columns_are_pruned(plan, columns):
    assert re.findall(r"[<,](\w+):", re.search(r"ReadSchema: .*", plan)[0]) == columns


@pytest.mark.parametrize(
    ("job", "operator"),
    [
        ("latest_reading", "TakeOrderedAndProject"),
        ("largest_forecast_misses", "WindowGroupLimit"),
    ],
)
def test_top_n_limit_is_applied_per_partition_first(plan, operator):
    assert operator in plan


@pytest.mark.parametrize(
    "job", ["ingest_latency", "smoothed_intensity", "feed_vs_national"]
)
def test_self_join_with_aggregate_scans_input_once(spark, awkward_dir, job):
    result_df = get_jobs()[job](spark, awkward_dir)
    result_df.collect()
    final_plan, _, _ = get_physical_plan(result_df, "simple").partition(
        "== Initial Plan =="
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*fetched_at", final_plan)) == 1
