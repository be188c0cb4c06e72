"""Tests for sketch estimates against exact results, with cardinality high enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.building import NOON, format_interval_bound, make_dataframe
from tidewatt.quality import sketches
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA, SILVER_SCHEMA

DAYS = [NOON + timedelta(days=offset) for offset in range(3)]


@pytest.fixture(scope="module")
def observations() -> list[dict]:
    rng = random.Random(7)
    keys = (
        ["hot"] * 40_000 + ["warm"] * 250 + ["Warm"] * 110 + [None] * 900 + [""] * 300
    )
    keys += [f"key-{rng.randrange(70_000)}" for _ in range(80_000)]
    rng.shuffle(keys)
    return [
        {
            "event_id": key,
            "source": rng.choice(["a", "a", "b", None]),
            "ingested_at": rng.choice(DAYS),
        }
        for key in keys
    ]


def group_by_period(timestamped_values) -> dict[str, list]:
    periods = defaultdict(list)
    for timestamp, value in timestamped_values:
        periods[timestamp.date().isoformat()].append(value)
        periods["all"].append(value)
    return periods


def test_distinct_key_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, observations
):
    bronze = make_dataframe(spark, BRONZE_SCHEMA, observations)
    baseline, with_duplicates = (
        {row.period: row for row in sketches.distinct_keys(df).collect()}
        for df in (bronze, bronze.union(bronze).repartition(5))
    )
    keyed_rows = [row for row in observations if row["event_id"] is not None]
    exact = group_by_period((row["ingested_at"], row["event_id"]) for row in keyed_rows)

    assert baseline.keys() == exact.keys()
    for period, keys in exact.items():
        assert baseline[period].row_count == len(keys)
        assert baseline[period].distinct_keys == pytest.approx(len(set(keys)), rel=0.03)
        assert with_duplicates[period].distinct_keys == baseline[period].distinct_keys


def test_all_null_keys_give_zero_counts_and_no_heavy_hitters(spark):
    bronze = make_dataframe(spark, BRONZE_SCHEMA, [{"ingested_at": NOON}])
    assert sketches.distinct_keys(bronze).collect() == [("all", 0, 0)]
    assert sketches.find_heavy_hitters(bronze).collect() == []


def test_heavy_hitters_are_found_with_counts_within_tolerance(spark, observations):
    heavy_hitters = sketches.find_heavy_hitters(
        make_dataframe(spark, BRONZE_SCHEMA, observations).repartition(3)
    ).collect()
    exact = Counter(
        (field, row[field]) for row in observations for field in ("event_id", "source")
    )

    assert sorted(row.field_value for row in heavy_hitters) == [
        "",
        "a",
        "b",
        "hot",
        "warm",
    ]
    for field, value, estimate in heavy_hitters:
        assert estimate == pytest.approx(
            exact[field, value], abs=0.0005 * len(observations)
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(9)
    samples = [(rng.choice(DAYS[:2]), rng.lognormvariate(5, 1)) for _ in range(60_000)]
    samples += [(DAYS[0], 42.0)] * 20_000 + [(DAYS[2], -1.0)]
    rows = [
        {"from_ts": format_interval_bound(start), ACTUAL: actual}
        for start, actual in samples
    ]
    rows += [
        {"from_ts": format_interval_bound(NOON), ACTUAL: invalid}
        for invalid in (None, float("nan"), float("inf"))
    ]
    rows += [{"from_ts": "pending", ACTUAL: 1.0}]
    estimates = sketches.estimate_intensity_quantiles(
        make_dataframe(spark, SILVER_SCHEMA, rows).repartition(4)
    ).collect()
    exact = {
        period: sorted(values) for period, values in group_by_period(samples).items()
    }

    assert len(estimates) == 6 * len(exact)
    for period, percentile, count, estimate in estimates:
        min_rank = bisect_left(exact[period], estimate) + 1
        max_rank = bisect_right(exact[period], estimate)
        tolerance = 0.001 * count + 1
        assert count == len(exact[period]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
