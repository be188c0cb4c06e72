"""Data quality checks for Bronze observations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.keys import interval_key
from tidewatt.functions.measures import finite_measures
from tidewatt.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_day,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.operators.ranks import nearest_rank, value_counts, values_at_ranks
from tidewatt.operators.skew import lookup_join
from tidewatt.schemas import ACTUAL, READING_FIELDS

_IDENTITY_COLUMNS = ("event_id", "from_ts", "to_ts", "source")

# The bin width in microseconds limits the number of distinct latencies a task has to sort.
_LATENCY_BIN = SECOND


def audit_keys(bronze: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return keys that cannot be verified as the hash of their interval bounds and feed scope."""
    key_counts_df = (
        require_non_null(bronze, "event_id")
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    reason = (
        F.when(F.isnull("scope"), "unknown_source")
        .when(F.isnull("expected_id"), "missing_bound")
        .otherwise("mismatch")
    )
    return (
        lookup_join(
            key_counts_df,
            feeds.select("source", "scope"),
            "source",
            "left",
            spread_by="event_id",
        )
        .withColumn("expected_id", interval_key("from_ts", "to_ts", "scope"))
        .filter(~F.col("event_id").eqNullSafe(F.col("expected_id")))
        .select(*_IDENTITY_COLUMNS, reason.alias("reason"), "expected_id", "row_count")
    )


def find_misspelled_sources(bronze: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return source tags that match exactly one feed, but only after trimming and lowercasing.

    Reports treat each such tag as a separate feed. ``confirmed_rows`` counts rows whose key was
    generated with the matched feed's scope, which confirms their origin.
    """
    normalized_source = F.lower(F.trim("source")).alias("folded")
    candidates_df = (
        feeds.groupBy(normalized_source)
        .agg(
            F.count("*").alias("feeds"),
            F.min("source").alias("feed"),
            F.min("scope").alias("scope"),
        )
        .filter(F.col("feeds") == 1)
    )
    is_confirmed = F.col("event_id") == interval_key("from_ts", "to_ts", "scope")
    return (
        lookup_join(
            bronze.select("*", normalized_source),
            candidates_df,
            "folded",
            spread_by="fetched_at",
        )
        .filter(F.col("source") != F.col("feed"))
        .groupBy("source", "feed")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_confirmed).alias("confirmed_rows"),
        )
    )


def find_conflicting_observations(bronze: DataFrame) -> DataFrame:
    """Return keys with different readings at the same fetch timestamp, which require a tie-breaker."""
    parsed_df = parse_required_timestamps(
        require_non_null(bronze, "event_id"), fetch_ts="fetched_at"
    )
    variants_df = (
        parsed_df.withColumns(finite_measures())
        .groupBy("event_id", "fetch_ts", *READING_FIELDS)
        .count()
    )
    return (
        variants_df.groupBy("event_id", "fetch_ts")
        .agg(
            F.count("*").alias("variants"),
            F.sum("count").alias("row_count"),
            F.min(ACTUAL).alias("min_actual"),
            F.max(ACTUAL).alias("max_actual"),
        )
        .filter(F.col("variants") > 1)
    )


def ingest_latency(bronze: DataFrame, slow_threshold: timedelta = MINUTE) -> DataFrame:
    """Compute exact fetch-to-Bronze latency statistics per feed and UTC ingestion day."""
    group_keys = ["source", "batch_day"]
    latency = F.col("latency")
    latency_df = parse_required_timestamps(
        require_non_null(bronze, "source"), fetch_ts="fetched_at"
    ).select(
        "source",
        utc_day("ingested_at").alias("batch_day"),
        micros_between("fetch_ts", "ingested_at").alias("latency"),
    )
    counts_df = value_counts(latency_df, group_keys, "latency")
    ranks = {
        "min_us": lambda count: F.lit(1),
        "median_us": nearest_rank(50),
        "p95_us": nearest_rank(95),
        "max_us": nearest_rank(100),
    }
    slow_count = F.when(
        latency > to_micros(slow_threshold), F.col("occurrences")
    ).otherwise(0)
    latency_bin = floor_div(latency, to_micros(_LATENCY_BIN))
    return values_at_ranks(
        counts_df,
        group_keys,
        "latency",
        latency_bin,
        ranks,
        totals={"slow_rows": slow_count},
    )
