"""Row-level views of Silver that the dashboard's panels are built on."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.measures import delta_text, finite_measures
from tidewatt.functions.times import DAY, pushdown_filter_since, parse_instant
from tidewatt.operators.columns import with_column_once
from tidewatt.operators.positions import with_position
from tidewatt.schemas import ACTUAL, DELTA, FORECAST, READING_FIELDS


def parse_interval_times(silver_df: DataFrame) -> DataFrame:
    """Replace the timestamp strings with ``start_ts``, ``end_ts`` and ``fetch_ts`` (null if malformed)."""
    return with_column_once(silver_df, "start_ts", parse_instant("from_ts")).select(
        "event_id",
        "start_ts",
        parse_instant("to_ts").alias("end_ts"),
        *READING_FIELDS,
        parse_instant("fetched_at").alias("fetch_ts"),
        "source",
    )


def add_forecast_delta(df: DataFrame) -> DataFrame:
    """Add the forecast delta (actual minus forecast), which is null if either value is null."""
    return df.withColumn(DELTA, F.col(ACTUAL) - F.col(FORECAST))


def add_delta_text(df: DataFrame) -> DataFrame:
    """Add ``delta_text``, the forecast delta formatted for the dashboard."""
    return df.withColumn("delta_text", delta_text(F.col(DELTA)))


def parse_readings(silver_df: DataFrame) -> DataFrame:
    """Return every Silver row with parsed timestamps, finite measures and the forecast delta."""
    return add_forecast_delta(
        parse_interval_times(silver_df).withColumns(finite_measures())
    )


def is_recent(as_of: datetime, lookback: timedelta = DAY) -> Column:
    """Return whether a reading starts at most ``lookback`` before ``as_of``. Future intervals also match."""
    return F.col("start_ts") >= as_of - lookback


def trailing_range(
    silver_df: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return the parsed readings that satisfy ``is_recent``. Predicate pushdown skips much older rows."""
    candidates_df = silver_df.filter(pushdown_filter_since("from_ts", as_of - lookback))
    return parse_readings(candidates_df).filter(is_recent(as_of, lookback))


def sort_by_interval(readings_df: DataFrame) -> DataFrame:
    """Sort readings by start time and then event ID, with null start times last."""
    return readings_df.orderBy(*_interval_order())


def build_serving_table(silver_df: DataFrame) -> DataFrame:
    """Return the parsed readings with each row's ``position`` in ``sort_by_interval`` order."""
    return with_position(parse_readings(silver_df), _interval_order())


def _interval_order() -> list[Column]:
    return [F.asc_nulls_last("start_ts"), F.asc("event_id")]
