"""Upserts implemented as joins. Both sides have one row per key, so the joins cannot be skewed."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.operators.latest import REVISION_ORDER, revision_struct


class MergePolicy(StrEnum):
    """Policy for when an incoming row replaces the stored row with the same key."""

    LAST_BATCH = "last-batch"
    """Always replace, even if the stored row was fetched later."""

    NEWER_FETCH = "newer-fetch"
    """Replace unless the stored row was fetched later."""

    NEWEST_ROW = "newest-row"
    """Keep the latest revision, applying tie-breakers so the result is independent of batching."""

    @property
    def condition(self) -> str:
        """SQL predicate that is true when the ``new`` row should replace the ``stored`` row."""
        if self is MergePolicy.LAST_BATCH:
            return "true"
        order_cols = (
            REVISION_ORDER if self is MergePolicy.NEWEST_ROW else ("fetched_at_ts",)
        )
        new_cols, stored_cols = (
            ", ".join(f"{alias}.{name}" for name in order_cols)
            for alias in ("new", "stored")
        )
        # Struct comparison is null-safe: nulls compare equal and sort lowest.
        return f"struct({new_cols}) >= struct({stored_cols})"


def merge_updates(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key already exists in the target."""
    return source.join(target, list(keys), "left_semi")


def merge_inserts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target. Null keys never match."""
    return source.join(target, list(keys), "left_anti")


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the source into the target, overwriting all columns of matched rows, even with nulls."""
    return (
        target.join(source, list(keys), "left_anti")
        .unionByName(source)
        .select(target.columns)
    )


def merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each source key with its merge ``action``: ``updated`` or ``inserted``."""
    target_keys = target.select(*keys, F.lit("updated").alias("action"))
    return (
        source.select(*keys)
        .join(target_keys, list(keys), "left")
        .fillna({"action": "inserted"})
    )


def apply_revisions(
    silver: DataFrame, revisions: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Upsert revisions into Silver, replacing existing rows according to ``policy``.

    Both joins on Silver only filter it, so it is not shuffled if ``revisions`` is small.
    """
    stored = silver.alias("stored")
    new = revisions.select(silver.columns).alias("new")
    if policy is MergePolicy.LAST_BATCH:
        return merge_upsert(stored, new, ["event_id"])
    keys_match = F.expr("stored.event_id = new.event_id")
    should_replace = F.expr(policy.condition)
    unchanged_df = stored.join(new, keys_match & should_replace, "left_anti")
    newer_stored_df = stored.join(new, keys_match & ~should_replace, "left_semi")
    return unchanged_df.unionByName(new.join(newer_stored_df, "event_id", "left_anti"))


def get_accepted_changes(
    silver: DataFrame, revisions: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Return the revisions that ``policy`` accepts and that differ from the current Silver rows.

    The ``stored`` struct holds the row being replaced, or null for an insert. Only ``silver`` rows
    that match a revision's key are needed, so the rest can be filtered out beforehand.
    """
    existing_df = silver.select("event_id", revision_struct().alias("stored"))
    stored = F.col("stored")
    is_change = stored.isNull() | (
        F.expr(policy.condition) & (revision_struct() != stored)
    )
    return (
        revisions.alias("new").join(existing_df, "event_id", "left").filter(is_change)
    )
