"""Idempotent jobs that rebuild, backfill and repair Silver."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.keys import interval_key
from tidewatt.functions.times import (
    DAY,
    MINUTE,
    format_bound,
    is_aligned,
    pushdown_filter_before,
    pushdown_filter_since,
    parse_instant,
    utc_day,
)
from tidewatt.operators.columns import parse_required_timestamps
from tidewatt.operators.latest import get_latest_revisions, get_latest_revisions_where
from tidewatt.operators.merge import MergePolicy, merge_actions
from tidewatt.operators.responses import events_from_responses
from tidewatt.operators.sieve import KeySieve
from tidewatt.operators.skew import lookup_join
from tidewatt.schemas import SILVER_FIELDS
from tidewatt.sources.silver import SilverTable
from tidewatt.workspace import materialize, new_run_path, staged, stage_as_parquet


def replay(bronze: DataFrame, silver: SilverTable) -> None:
    """Overwrite Silver with the latest revision of each key in the Bronze history."""
    silver.overwrite(get_latest_revisions(bronze))


def merge_batch(events: DataFrame, silver: SilverTable) -> DataFrame:
    """Upsert ``events`` as one batch and return Silver with the merge ``action`` for each row.

    The action is ``inserted``, ``updated`` (even if no values changed) or ``untouched``. ``events`` is read
    once: its latest revisions remain staged in the shared directory, where the result reads their keys.
    """
    pre_merge = silver.read()
    revisions = stage_as_parquet(
        get_latest_revisions(events), new_run_path(silver.spark, "revisions")
    )
    silver.merge(revisions, is_staged=True)
    post_merge = silver.read()
    key_filter = KeySieve(revisions, "event_id")
    actions = merge_actions(
        key_filter.candidates(pre_merge), revisions.select("event_id"), ["event_id"]
    )
    candidates = key_filter.candidates(post_merge).join(actions, "event_id", "left")
    return candidates.unionByName(
        key_filter.others(post_merge), allowMissingColumns=True
    ).fillna({"action": "untouched"})


def restate_days(
    bronze: DataFrame, silver: SilverTable, first_day: date, last_day: date
) -> None:
    """Unconditionally upsert the latest Bronze revisions that start within an inclusive UTC date range.

    The date filter is applied after selecting the latest revision, since a revision can change the day.
    """
    start, end = (
        datetime.combine(day, time.min, UTC) for day in (first_day, last_day + DAY)
    )
    candidates = get_latest_revisions_where(
        bronze,
        pushdown_filter_since("from_ts", start)
        & pushdown_filter_before("from_ts", end),
    )
    revisions = parse_required_timestamps(candidates, start_ts="from_ts")
    silver.merge(revisions.filter(utc_day("start_ts").between(first_day, last_day)))


def backfill(responses: DataFrame, silver: SilverTable) -> None:
    """Load archived responses directly into Silver, keeping existing rows that were fetched later."""
    # Stage the events so that sampling and deduplication do not each parse the responses.
    with staged(events_from_responses(responses)) as events:
        silver.merge(get_latest_revisions(events), MergePolicy.NEWER_FETCH)


def canonicalize_rows(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Canonicalize interval bounds, recompute the keys and keep the latest fetch per new key.

    ``merged_rows`` is the number of input rows per output row. Rows from unregistered sources, and rows
    whose bounds are not minute-aligned, keep their original bounds and key.
    """
    with_scope = lookup_join(
        silver, feeds.select("source", "scope"), "source", "left", spread_by="event_id"
    )
    parsed = with_scope.withColumns(
        {
            "old_id": F.col("event_id"),
            "start": parse_instant("from_ts"),
            "end": parse_instant("to_ts"),
        }
    )
    is_repairable = (
        F.isnotnull("scope") & is_aligned("start", MINUTE) & is_aligned("end", MINUTE)
    )
    canonicalized = parsed.withColumns(
        {
            "from_ts": F.when(is_repairable, format_bound("start")).otherwise(
                F.col("from_ts")
            ),
            "to_ts": F.when(is_repairable, format_bound("end")).otherwise(
                F.col("to_ts")
            ),
        }
    )
    new_id = F.when(is_repairable, interval_key("from_ts", "to_ts", "scope")).otherwise(
        F.col("old_id")
    )
    value_columns = [
        name for name in SILVER_FIELDS if name not in ("event_id", "fetched_at_ts")
    ]
    return (
        canonicalized.groupBy(new_id.alias("event_id"))
        .agg(
            F.max(F.struct("fetched_at_ts", "old_id", *value_columns)).alias("winner"),
            F.count("*").alias("merged_rows"),
        )
        .select("event_id", "winner.*", "merged_rows")
        .select(*SILVER_FIELDS, "merged_rows")
    )


def rekey(silver: DataFrame, feeds: DataFrame, target: SilverTable) -> DataFrame:
    """Overwrite ``target`` with the result of ``canonicalize_rows`` and return the written rows."""
    canonicalized = materialize(canonicalize_rows(silver, feeds))
    target.overwrite(canonicalized)
    return canonicalized
