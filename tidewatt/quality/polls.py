"""Health metrics for the API pollers."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    period_number,
    utc_day,
)
from tidewatt.operators.columns import parse_required_timestamps
from tidewatt.operators.responses import (
    FIRST_ERROR_STATUS,
    filter_successful_polls,
    parse_bodies,
)
from tidewatt.operators.sequences import PRECEDING_ROWS

OUTCOMES = ("failed", "unreadable", "empty", "good")


def classify_polls(responses: DataFrame) -> DataFrame:
    """Return one deduplicated row per poll, with its outcome and reading counts.

    Bodies are parsed first, so deduplication shuffles only a few narrow columns.
    """
    status = F.col("http_status")
    data = F.col("payload.data")
    outcome = (
        F.when(status.isNull() | (status >= FIRST_ERROR_STATUS), "failed")
        .when(F.isnull("payload"), "unreadable")
        .when(F.array_size(data) > 0, "good")
        .otherwise("empty")
    )
    complete_count = F.array_size(
        F.filter(data, lambda item: item["from"].isNotNull() & item["to"].isNotNull())
    )
    is_good = F.col("outcome") == "good"
    return (
        parse_bodies(responses)
        .withColumns({"outcome": outcome, "complete": complete_count})
        .select(
            "response_id",
            "source",
            "fetched_at",
            "outcome",
            F.when(is_good, F.col("complete")).otherwise(0).alias("readings"),
            F.when(is_good, F.array_size(data) - F.col("complete"))
            .otherwise(0)
            .alias("skipped"),
        )
        .distinct()
    )


def summarize_poll_health(responses: DataFrame) -> DataFrame:
    """Summarize outcomes, reading counts and the longest gap between good polls per feed and UTC day.

    Polls are pre-aggregated into one-second buckets. Each holds at most a million distinct timestamps,
    and the window sorts at most 86,400 rows per feed and day.
    """
    count_exprs = {
        "polls": F.count("*"),
        **{f"{name}_polls": F.count_if(F.col("outcome") == name) for name in OUTCOMES},
        "readings": F.sum("readings"),
        "skipped_readings": F.sum("skipped"),
    }
    good_poll_micros = F.when(F.col("outcome") == "good", F.unix_micros("fetched_at"))
    timestamps = F.col("good_instants")
    gaps = F.transform(timestamps, lambda ts, i: ts - F.get(timestamps, i - 1))
    per_second_df = (
        classify_polls(responses)
        .groupBy(
            period_number("fetched_at", SECOND).alias("second"),
            "source",
            utc_day("fetched_at").alias("utc_day"),
        )
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sort_array(F.collect_set(good_poll_micros)).alias("good_instants"),
        )
        .withColumns(
            {
                "first_good": F.array_min(timestamps),
                "last_good": F.array_max(timestamps),
                "wait_within": F.array_max(gaps),
            }
        )
    )

    preceding_window = (
        Window.partitionBy("source", "utc_day")
        .orderBy("second")
        .rowsBetween(*PRECEDING_ROWS)
    )
    preceding_gap = F.col("first_good") - F.max("last_good").over(preceding_window)
    max_gap_seconds = F.zeroifnull(F.max("wait")) / to_micros(SECOND)
    return (
        per_second_df.withColumn("wait", F.greatest(preceding_gap, "wait_within"))
        .groupBy("source", "utc_day")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.when(F.sum("good_polls") >= 2, max_gap_seconds).alias(
                "longest_wait_seconds"
            ),
        )
    )


def detect_stale_caches(
    responses: DataFrame, max_age: timedelta = 2 * HOUR
) -> DataFrame:
    """Return the feeds and UTC days where polls for the current reading received stale data.

    Only polls with exactly one reading are checked. A poll is stale if its interval ended more than
    ``max_age`` earlier. ``stuck_on`` is the most frequent stale interval end, or the latest on a tie.
    """
    single_reading_df = parse_bodies(filter_successful_polls(responses)).filter(
        F.array_size("payload.data") == 1
    )
    polls_df = parse_required_timestamps(
        single_reading_df.withColumn("to_ts", F.col("payload.data")[0]["to"]),
        end_ts="to_ts",
    )
    stale_end = F.when(
        micros_between("end_ts", "fetched_at") > to_micros(max_age), F.col("end_ts")
    )
    stale_count = F.when(F.isnotnull("stale_end"), F.col("count"))
    return (
        polls_df.groupBy(
            "source",
            utc_day("fetched_at").alias("utc_day"),
            stale_end.alias("stale_end"),
        )
        .agg(F.count_distinct("response_id").alias("count"))
        .groupBy("source", "utc_day")
        .agg(
            F.sum("count").alias("polls"),
            F.sum(stale_count).alias("stale_polls"),
            F.max_by("stale_end", F.struct(stale_count, "stale_end")).alias("stuck_on"),
        )
        .filter(F.col("stale_polls") > 0)
    )
