"""Skew-safe operators return the same results as their naive, single-task equivalents."""

import math
import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import NOON, at, event, make_dataframe, to_naive_datetime
from tests.comparing import assert_same_rows, get_physical_plan
from tidewatt.functions.times import MINUTE, floor_div, to_micros
from tidewatt.operators import ranks, sequences
from tidewatt.operators.as_of import as_of_join
from tidewatt.operators.latest import get_latest_revisions
from tidewatt.operators.merge import merge_inserts, merge_updates, merge_upsert
from tidewatt.operators.positions import with_position
from tidewatt.operators.sessions import build_partial_sessions, merge_sessions
from tidewatt.operators.skew import lookup_join, salted_join
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA

NAN = float("nan")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(4)


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def slots(chance) -> list[int]:
    """Return slots with gaps, spanning several blocks on both sides of zero, with one run longer than a block."""
    block_size = sequences.BLOCK_SLOTS
    return [
        slot
        for slot in range(-2 * block_size, 3 * block_size)
        if -9 < slot < block_size + 9 or chance.random() < 0.8
    ]


def test_latest_revision_is_independent_of_row_order(spark):
    rows = [
        event(event_id="by instant", fetched_at="2025-03-30T14:00+02:00", actual=2.0),
        event(event_id="by instant", fetched_at="2025-03-30T13:00Z", actual=None),
        *(event(event_id="tied", actual=actual) for actual in (None, NAN, 5.0)),
        event(event_id="tied", fetched_at="pending"),
        event(event_id="never dated", fetched_at=None, actual=3.0),
        event(event_id=None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        latest_df = get_latest_revisions(
            make_dataframe(spark, BRONZE_SCHEMA, ordered_rows)
        ).select("event_id", ACTUAL)
        assert_same_rows(
            latest_df.collect(),
            [("by instant", None), ("tied", NAN), ("never dated", 3.0)],
        )


def test_merge_never_matches_null_keys(spark):
    target_df, source_df = (
        spark.createDataFrame(
            [(key, side) for key in (None, "both", side)], "key string, side string"
        )
        for side in ("old", "new")
    )
    updated = [("both", "new")]
    inserted = [(None, "new"), ("new", "new")]
    untouched = [(None, "old"), ("old", "old")]
    assert_same_rows(merge_updates(target_df, source_df, ["key"]).collect(), updated)
    assert_same_rows(merge_inserts(target_df, source_df, ["key"]).collect(), inserted)
    assert_same_rows(
        merge_upsert(target_df, source_df, ["key"]).collect(),
        updated + inserted + untouched,
    )


def test_positions_are_consecutive_across_partitions(cluster_like, chance):
    values = chance.sample(range(10**6), 3_000)
    numbered_df = with_position(
        cluster_like.createDataFrame(zip(values), "value int"), [F.desc("value")]
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        numbered_df.collect(), zip(sorted(values, reverse=True), range(1, 3_001))
    )


def test_ranks_and_medians_are_exact(spark, chance):
    groups = {
        "spread": [chance.gauss(0, 1e3) for _ in range(1_000)],
        "repeats": [float(chance.randrange(-2, 3)) for _ in range(301)],
        "single": [1e300],
    }
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], "key string, x double"
    )
    target_ranks = {
        f"p{percent}": ranks.nearest_rank(percent) for percent in (1, 70, 100)
    }
    percentiles_df = ranks.values_at_ranks(
        ranks.value_counts(df, ["key"], "x"), ["key"], "x", F.sign("x"), target_ranks
    )

    def compute_percentiles(values: list[float]) -> list[float]:
        return [
            sorted(values)[math.ceil(percent * len(values) / 100) - 1]
            for percent in (1, 70, 100)
        ]

    assert_same_rows(
        percentiles_df.collect(),
        [(key, len(xs), *compute_percentiles(xs)) for key, xs in groups.items()],
    )
    assert_same_rows(
        ranks.exact_medians(df, ["key"], "x", "median").collect(),
        [(key, len(xs), statistics.median(xs)) for key, xs in groups.items()],
    )


def test_block_partitioned_window_matches_plain_window(spark, slots):
    def add_window_columns(df, window):
        rolling_sum = F.sum("slot").over(window.rangeBetween(-50, 3))
        return df.withColumns(
            {
                "around": rolling_sum,
                "earlier": sequences.lag_by_slots("slot", 50, window),
            }
        )

    df = spark.createDataFrame(
        [("a", slot) for slot in slots], "source string, slot bigint"
    )
    assert_same_rows(
        sequences.apply_bounded_window(
            df, add_window_columns, before=50, after=3
        ).collect(),
        add_window_columns(df, Window.partitionBy("source").orderBy("slot")).collect(),
    )


def test_range_totals_match_sliding_window_aggregates(spark, slots):
    rows = [("a", slot, slot % 7 or None) for slot in slots]
    df = spark.createDataFrame(rows, "key string, slot int, x int")
    window = Window.partitionBy("key").orderBy("slot")
    for frame_start, frame_end in ((-48, -1), (0, 2)):
        sliding_window = window.rangeBetween(frame_start, frame_end)
        assert_same_rows(
            df.select(
                "slot", *sequences.range_totals("x", frame_start, frame_end, window)
            ).collect(),
            df.select(
                "slot",
                F.zeroifnull(F.sum("x").over(sliding_window)),
                F.count("x").over(sliding_window),
            ).collect(),
        )


def test_consecutive_slot_runs_span_block_boundaries(spark, slots):
    df = spark.createDataFrame(
        [("a", slot) for slot in slots], "source string, slot bigint"
    )
    runs = [
        list(run)
        for _, run in groupby(enumerate(slots), lambda pair: pair[1] - pair[0])
    ]
    expected = [("a", run[0][1], len(run)) for run in runs]
    assert_same_rows(
        sequences.collapse_consecutive_runs(df, ["source"]).collect(), expected
    )


def test_preceding_max_propagates_across_blocks(spark, chance):
    spans = [
        (start, start + chance.choice([1] * 40 + [3, 90]))
        for start in range(-300, 300, 2)
    ]
    uncovered_df = sequences.with_preceding_max(
        spark.createDataFrame(
            [("a", *span) for span in spans], "key string, start int, end int"
        ),
        "covered",
        F.col("end"),
        keys=["key"],
        order_by=["start"],
        block=floor_div(F.col("start"), 16),
        where=F.col("covered") < F.col("start"),
    )
    preceding_max = {
        span: max(end for _, end in spans[:i]) for i, span in enumerate(spans) if i
    }
    expected = [
        ("a", start, end, max_end)
        for (start, end), max_end in preceding_max.items()
        if max_end < start
    ]
    assert_same_rows(uncovered_df.collect(), expected)


@pytest.mark.parametrize("change_rate", [0.01, 0.6])
def test_value_runs_span_block_boundaries(spark, chance, change_rate):
    rows, value = [], 0
    for second in sorted(chance.sample(range(6_000), 700)):
        value = chance.randrange(3) if chance.random() < change_rate else value
        rows.append(("a", to_naive_datetime(at(second / 60)), value))
    runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
    starts = [run[0][1] for run in runs] + [None]
    series_df = spark.createDataFrame(rows, "key string, at timestamp, value int")

    assert_same_rows(
        sequences.value_runs(series_df, "key", "at", "value").collect(),
        [
            ("a", i + 1, run[0][2], starts[i], starts[i + 1], len(run))
            for i, run in enumerate(runs)
        ],
    )


def test_as_of_join_matches_latest_row_at_or_before_cutoff(spark, chance):
    left_rows = [
        (key, to_naive_datetime(at(chance.randrange(200) / 4)))
        for key in ["a", "b", "unanswered"] * 50
    ]
    right_rows = [
        (key, to_naive_datetime(at(n / 4)), n)
        for key in "ab"
        for n in chance.sample(range(20, 200), 30)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(left_rows, "key string, asked timestamp"),
        spark.createDataFrame(right_rows, "key string, answered timestamp, value int"),
        ["key"],
        F.col("asked"),
        "answered",
    )

    def find_latest_match(key, cutoff) -> tuple:
        return max(
            (row[1:] for row in right_rows if row[0] == key and row[1] <= cutoff),
            default=(None, None),
        )

    assert_same_rows(
        joined_df.collect(),
        [(*left_row, *find_latest_match(*left_row)) for left_row in left_rows],
    )


def test_gap_equal_to_max_gap_does_not_split_session(spark):
    df = spark.createDataFrame(
        [("a", at(m)) for m in (0, 0, 20, 40, 60.001)], "key string, at timestamp"
    )
    max_gap = F.lit(to_micros(20 * MINUTE))
    sessions_df = merge_sessions(
        build_partial_sessions(df, ["key"], "at", max_gap), ["key"], max_gap
    )
    isolated_ts = to_naive_datetime(at(60.001))
    assert_same_rows(
        sessions_df.collect(),
        [
            ("a", to_naive_datetime(NOON), to_naive_datetime(at(40)), 4),
            ("a", isolated_ts, isolated_ts, 1),
        ],
    )


def test_salted_join_distributes_hot_key_and_preserves_all_rows(cluster_like):
    keys = ["hot"] * 6_000 + [None] * 500 + [str(n % 300) for n in range(1_500)]
    df = cluster_like.createDataFrame(enumerate(keys), "id int, key string")
    counts_df = df.groupBy("key").count()
    joined_df = salted_join(
        df, counts_df, ["key"], size="count", spread_by="id", rows_per_task=50
    )
    joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    key_counts = Counter(keys)

    assert_same_rows(
        [row[:3] for row in joined_rows],
        [(i, key, key_counts[key]) for i, key in enumerate(keys)],
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(keys) / 4


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("limit", "shuffles"), [(1_000, False), (10, True)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    cluster_like, how, limit, shuffles
):
    df = cluster_like.createDataFrame(
        enumerate(["a", "a", "unknown", None]), "id int, key string"
    )
    lookup_df = cluster_like.createDataFrame(
        [("a", 1), ("unused", 2)], "key string, value int"
    )
    joined_df = lookup_join(
        df, lookup_df, "key", how, spread_by="id", max_broadcast_bytes=limit
    )

    assert ("SortMergeJoin" in get_physical_plan(joined_df)) is shuffles
    assert_same_rows(
        joined_df.select("key", "id", "value").collect(),
        df.join(lookup_df, "key", how).collect(),
    )
