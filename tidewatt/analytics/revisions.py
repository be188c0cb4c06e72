"""Track revisions to readings from their first observation to their final value."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.functions.measures import finite_or_null, finite_measures
from tidewatt.functions.times import (
    HALF_HOUR,
    to_micros,
    parse_instant,
    period_number,
    seconds_between,
    utc_day,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.operators.latest import parse_fetch_time, revision_struct
from tidewatt.operators.sequences import (
    timestamp_block,
    apply_bounded_window,
    lag_by_slots,
    value_runs,
    whole_value_runs,
)
from tidewatt.operators.skew import ROWS_PER_TASK, aggregate_by_key, apply_by_group_size
from tidewatt.schemas import ACTUAL, READING_FIELDS, SILVER_FIELDS
from tidewatt.sources.parquet import stage_partitioned


def revision_history(
    bronze: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the SCD Type 2 history of each key, with validity intervals based on fetch time.

    Each key is shuffled once, except hot keys with over ``rows_per_task`` rows, which are split into blocks.
    """

    def build_versions(df: DataFrame, is_hot: bool) -> DataFrame:
        rows = parse_required_timestamps(df, fetch_ts="fetched_at").withColumns(
            finite_measures()
        )
        observations = (
            (rows if is_hot else rows.repartition("event_id"))
            .groupBy("event_id", "fetch_ts")
            .agg(F.max(F.struct(*READING_FIELDS)).alias("reading"))
        )
        return (value_runs if is_hot else whole_value_runs)(
            observations, "event_id", "fetch_ts", "reading"
        )

    return apply_by_group_size(
        require_non_null(bronze, "event_id"),
        ["event_id"],
        build_versions,
        rows_per_task,
    ).select(
        "event_id",
        F.col("run_no").alias("version_no"),
        "reading.*",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_rows").alias("observations"),
    )


def write_revision_history(bronze: DataFrame, path: str) -> DataFrame:
    """Write the ``revision_history`` as a new Parquet table partitioned by day, and return it."""
    return stage_partitioned(
        revision_history(bronze), path, first_day=utc_day("valid_from")
    )


def as_known_at(bronze: DataFrame, moment: datetime) -> DataFrame:
    """Return a point-in-time Silver snapshot from rows ingested by ``moment``, flagging readings revised since."""
    as_of_revision = F.when(F.col("ingested_at") <= moment, revision_struct())
    as_of, latest = (
        F.struct(*(f"{side}.{name}" for name in READING_FIELDS))
        for side in ("known", "newest")
    )
    rows = parse_fetch_time(require_non_null(bronze, "event_id"))
    return (
        aggregate_by_key(
            rows,
            ["event_id"],
            F.max(as_of_revision).alias("known"),
            F.max(revision_struct()).alias("newest"),
        )
        .filter(F.isnotnull("known"))
        .select("event_id", "known.*", (as_of != latest).alias("revised_since"))
        .select(*SILVER_FIELDS, "revised_since")
    )


def withdrawn_actuals(bronze: DataFrame) -> DataFrame:
    """Return the last valid actual for each key whose latest row no longer has one.

    Upserts overwrite entire rows, so these measurements remain only in Bronze. Ordering relies on
    fetch time alone: rows without one are dropped, and the overwriting row must be fetched strictly later.
    """
    measured_revision = F.when(finite_or_null(ACTUAL).isNotNull(), revision_struct())
    keyed_rows = require_non_null(bronze, "event_id")
    return (
        aggregate_by_key(
            parse_required_timestamps(keyed_rows, fetched_at_ts="fetched_at"),
            ["event_id"],
            F.max(measured_revision).alias("measured"),
            F.max(revision_struct()).alias("newest"),
            sample_from=keyed_rows,
        )
        .filter(F.col("measured.fetched_at_ts") < F.col("newest.fetched_at_ts"))
        .select(
            "event_id",
            "measured.source",
            "measured.from_ts",
            F.col("measured")[ACTUAL].alias("last_actual"),
            F.col("measured.fetched_at_ts").alias("last_measured_ts"),
            F.col("newest.fetched_at_ts").alias("newest_fetch_ts"),
        )
    )


def filter_measured_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows with a finite actual and a fetch time, adding the latter as ``fetch_ts``."""
    return parse_required_timestamps(
        bronze.filter(finite_or_null(ACTUAL).isNotNull()), fetch_ts="fetched_at"
    )


def revision_summary(
    bronze: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each key's net change in actual and the time from its first observation to its last change."""

    def summarise(df: DataFrame, is_hot: bool) -> DataFrame:
        return _summarise_revisions(filter_measured_rows(df), ["event_id"], is_hot)

    return apply_by_group_size(
        require_non_null(bronze, "event_id"), ["event_id"], summarise, rows_per_task
    ).select(
        "event_id",
        "observations",
        "first_actual",
        "final_actual",
        (F.col("final_actual") - F.col("first_actual")).alias("net_revision"),
        "changes",
        F.coalesce(seconds_between("first_ts", "last_change"), F.lit(0.0)).alias(
            "settle_seconds"
        ),
    )


def carried_over_actuals(
    bronze: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the intervals whose first actual equals the final actual of the previous half hour."""

    def summarise(df: DataFrame, is_hot: bool) -> DataFrame:
        rows = parse_required_timestamps(filter_measured_rows(df), start_ts="from_ts")
        return _summarise_revisions(rows, ["start_ts", "source"], is_hot)

    interval_keys = [parse_instant("from_ts"), "source"]
    # Unaligned start times form separate series, keyed by phase (the offset from the half-hour boundary).
    intervals = apply_by_group_size(
        require_non_null(bronze, "source"), interval_keys, summarise, rows_per_task
    ).withColumns(
        {
            "slot": period_number("start_ts", HALF_HOUR),
            "phase": F.pmod(F.unix_micros("start_ts"), to_micros(HALF_HOUR)),
        }
    )
    with_previous = apply_bounded_window(
        intervals,
        lambda series, window: series.withColumn(
            "previous", lag_by_slots("final_actual", 1, window)
        ),
        before=1,
        keys=["source", "phase"],
    )
    return with_previous.filter(F.col("first_actual") == F.col("previous")).select(
        "source",
        "start_ts",
        "first_actual",
        "final_actual",
        seconds_between("first_ts", "first_change").alias("corrected_after_seconds"),
    )


def _summarise_revisions(
    rows: DataFrame, keys: Sequence[str], is_hot: bool
) -> DataFrame:
    """Summarise each key's actuals in fetch order, using the maximum actual per fetch timestamp.

    Hot keys are aggregated per block of fetch time and the partial results are then merged, so a
    key with unbounded history is never held in a single task. Other keys are shuffled once.
    """
    partition_keys = [*keys, "block"] if is_hot else keys
    rows = rows if is_hot else rows.repartition(*keys)
    observations = rows.groupBy(*keys, "fetch_ts").agg(F.max(ACTUAL).alias("actual"))
    block_window = Window.partitionBy(*partition_keys).orderBy("fetch_ts")
    change_ts = F.when(
        F.col("actual") != F.lag("actual").over(block_window), F.col("fetch_ts")
    )
    block_summaries = (
        observations.withColumn("block", timestamp_block("fetch_ts"))
        .withColumn("change", change_ts)
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("observations"),
            F.min("fetch_ts").alias("first_ts"),
            F.min_by("actual", "fetch_ts").alias("first_actual"),
            F.max_by("actual", "fetch_ts").alias("final_actual"),
            F.count("change").alias("changes"),
            F.min("change").alias("first_change"),
            F.max("change").alias("last_change"),
        )
    )
    if not is_hot:
        return block_summaries
    previous_actual = F.lag("final_actual").over(
        Window.partitionBy(*keys).orderBy("block")
    )
    return (
        block_summaries.withColumn(
            "change",
            F.when(F.col("first_actual") != previous_actual, F.col("first_ts")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("observations").alias("observations"),
            F.min("first_ts").alias("first_ts"),
            F.min_by("first_actual", "block").alias("first_actual"),
            F.max_by("final_actual", "block").alias("final_actual"),
            (F.sum("changes") + F.count("change")).alias("changes"),
            F.min(F.least("first_change", "change")).alias("first_change"),
            F.max(F.greatest("last_change", "change")).alias("last_change"),
        )
    )
