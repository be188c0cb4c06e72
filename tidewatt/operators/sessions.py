"""Sessionization: group timestamps into sessions using a maximum inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.functions.times import floor_div, micros_between
from tidewatt.operators.sequences import PRECEDING_ROWS, CUMULATIVE_ROWS


def build_partial_sessions(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, max_gap_micros: Column
) -> DataFrame:
    """Pre-aggregate rows into at most one partial session per key and ``max_gap_micros`` time bucket.

    Timestamps in the same bucket always belong to the same session, so the input to
    ``merge_sessions`` grows only with the time range covered, even for hot keys.
    """
    time_bucket = floor_div(
        F.unix_micros(timestamp_col), F.greatest(max_gap_micros, F.lit(1))
    )
    return (
        df.groupBy(*keys, time_bucket.alias("_stretch"))
        .agg(
            F.min(timestamp_col).alias("session_start"),
            F.max(timestamp_col).alias("session_end"),
            F.count("*").alias("members"),
        )
        .drop("_stretch")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap_micros: Column
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``max_gap_micros`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    gap_micros = micros_between(
        F.max("session_end").over(window.rowsBetween(*PRECEDING_ROWS)), "session_start"
    )
    session_no = F.count_if("_opens").over(window.rangeBetween(*CUMULATIVE_ROWS))
    return (
        sessions.withColumn("_opens", gap_micros > max_gap_micros)
        .withColumn("_session", session_no)
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("members").alias("members"),
        )
        .drop("_session")
    )
