"""Data quality checks for polls, the topic, Bronze and Silver."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatt.analytics import episodes
from tidewatt.functions.times import HOUR
from tidewatt.plans.tables import read_landed_responses, open_input_topic
from tidewatt.quality import bronze, merges, polls, sketches, topic, validation
from tidewatt.sources.dataset import (
    BRONZE_EVENTS,
    FEEDS,
    SILVER_INTERVALS,
    TOPIC_MESSAGES,
)
from tidewatt.workspace import new_run_path


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll outcomes and the longest gap between successful polls, per feed and day.

    The outcomes distinguish an unreachable feed from one that returns no usable data.
    """
    return polls.summarize_poll_health(read_landed_responses(spark, data_dir))


def stuck_caches(
    spark: SparkSession, data_dir: str, max_age: timedelta = 2 * HOUR
) -> DataFrame:
    """Detect feeds whose polls succeed but keep returning a stale interval.

    These polls look healthy in other checks, but they create a hot key.
    """
    return polls.detect_stale_caches(read_landed_responses(spark, data_dir), max_age)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that producers send, to detect schema drift.

    Ingestion ignores unknown fields and parses type mismatches as null, so schema changes would
    otherwise go unnoticed.
    """
    return topic.detect_schema_drift(open_input_topic(data_dir).read(spark))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the topic's offsets, where messages may have been lost.

    The append times on either side of a gap identify which polls to republish.
    """
    return topic.find_offset_gaps(TOPIC_MESSAGES.read(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's load and the share of its most frequent key.

    Messages are partitioned by key, so one hot key slows every consumer of its partition.
    """
    return topic.compute_partition_load(TOPIC_MESSAGES.read(spark, data_dir))


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Bronze into clean and quarantine tables, and report failures per day and rule.

    Each quarantined row lists all the rules that it fails. The clean table can be merged into Silver.
    """
    output = new_run_path(spark, "validated")
    validation.split_bronze(BRONZE_EVENTS.read(spark, data_dir), output)
    return validation.build_failure_report(validation.read_validated(spark, output))


def event_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event keys that do not match the hash of their interval bounds and scope.

    Such an event overwrites another interval's row. If there are none, the keys are safe to upsert on.
    """
    return bronze.audit_keys(
        BRONZE_EVENTS.read(spark, data_dir), FEEDS.read(spark, data_dir)
    )


def misspelled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered source tags that match a registered feed except for case or padding.

    Their rows are missing from that feed's reports until the tag is corrected.
    """
    return bronze.find_misspelled_sources(
        BRONZE_EVENTS.read(spark, data_dir), FEEDS.read(spark, data_dir)
    )


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting readings at the same fetch time.

    Silver keeps one of the readings, with no way to verify that it is the correct one.
    """
    return bronze.find_conflicting_observations(BRONZE_EVENTS.read(spark, data_dir))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from fetch to Bronze ingestion, per feed and day.

    Latency above one poll interval means that the dashboard is at least one poll behind.
    """
    return bronze.ingest_latency(BRONZE_EVENTS.read(spark, data_dir))


def merge_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates, stale updates and null overwrites in each daily batch.

    If stale updates are frequent, consider switching to a guarded merge policy.
    """
    return merges.batch_metrics(BRONZE_EVENTS.read(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where unguarded daily upserts keep an older fetch than the latest in Bronze.

    A replay would bring these rows up to date.
    """
    return merges.stale_overwrites(BRONZE_EVENTS.read(spark, data_dir))


def reconcile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver against the Bronze history by key.

    The status distinguishes a stalled upsert, where Silver lags behind, from missing history in
    Bronze.
    """
    silver_df = SILVER_INTERVALS.read(spark, data_dir)
    return merges.reconcile(silver_df, BRONZE_EVENTS.read(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each feed's coverage so that they can be backfilled.

    The dashboard only shows the earliest start and latest end, which hides these gaps.
    """
    return episodes.coverage_gaps(SILVER_INTERVALS.read(spark, data_dir))


def flatline_runs(spark: SparkSession, data_dir: str, min_points: int = 6) -> DataFrame:
    """Find runs of consecutive intervals in which a feed reports the same actual.

    Real intensity always fluctuates, so hours of identical values indicate a stuck feed.
    """
    return episodes.flatline_runs(SILVER_INTERVALS.read(spark, data_dir), min_points)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct interval keys in Bronze, per day and overall.

    Distinct keys predict the size of Silver, and rows per key show how redundant the polling is.
    """
    return sketches.distinct_keys(BRONZE_EVENTS.read(spark, data_dir))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the actual intensity, per day and overall.

    This is a quick check for low-carbon days and implausible values.
    """
    return sketches.estimate_intensity_quantiles(SILVER_INTERVALS.read(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent keys and sources (heavy hitters) in Bronze.

    They are estimated in a single pass, without shuffling a count for every key.
    """
    return sketches.find_heavy_hitters(BRONZE_EVENTS.read(spark, data_dir))
