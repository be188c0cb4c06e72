"""Convert Silver to the regular half-hourly series used by all reports and models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.measures import finite_measures
from tidewatt.functions.times import (
    HALF_HOUR,
    SLOTS_PER_DAY,
    floor_div,
    is_aligned,
    ceil_period_number,
    period_number,
    period_start,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.operators.latest import latest_per_key
from tidewatt.schemas import ACTUAL, DELTA, FORECAST, MEASURES


def half_hour_points(silver: DataFrame, *columns: str) -> DataFrame:
    """Return one point per ``source`` and ``slot`` (half hours since the epoch), with ``columns``.

    Rows with no source or not aligned to a half hour are dropped. Differently formatted keys that
    share a slot are deduplicated, keeping the latest fetch. Non-finite measures become null.
    """
    aligned = parse_required_timestamps(
        require_non_null(silver, "source"), start_ts="from_ts"
    ).filter(is_aligned("start_ts", HALF_HOUR))
    candidates = aligned.withColumns(
        {"slot": period_number("start_ts", HALF_HOUR), **finite_measures()}
    ).select("source", "slot", "fetched_at_ts", "event_id", *columns)
    points = latest_per_key(
        candidates, ["slot", "source"], ["fetched_at_ts", "event_id"]
    )
    return points.select("source", "slot", *columns)


def measured_points(silver: DataFrame) -> DataFrame:
    """Return the points with a non-null actual."""
    return require_non_null(half_hour_points(silver, ACTUAL), ACTUAL)


def scored_points(silver: DataFrame) -> DataFrame:
    """Return the points with both measures, adding the forecast error (actual minus forecast)."""
    points = require_non_null(half_hour_points(silver, *MEASURES), *MEASURES)
    return points.withColumn(DELTA, F.col(ACTUAL) - F.col(FORECAST))


def slot_start(slot: Column | str = "slot") -> Column:
    """Return the start timestamp of a slot, aliased as ``start_ts``."""
    return period_start(_to_column(slot), HALF_HOUR).alias("start_ts")


def slot_day(slot: Column | str = "slot") -> Column:
    """Return the UTC date of a slot, aliased as ``utc_day``."""
    return F.date_from_unix_date(
        floor_div(_to_column(slot), SLOTS_PER_DAY).cast("int")
    ).alias("utc_day")


def slot_of_day(slot: Column | str = "slot") -> Column:
    """Return the index of a slot within its UTC day (0 to 47), aliased as ``half_hour``."""
    return F.pmod(_to_column(slot), SLOTS_PER_DAY).cast("int").alias("half_hour")


def ceil_to_slot(instant: datetime) -> Column:
    """Return the first slot that starts at or after ``instant``."""
    return ceil_period_number(F.lit(instant), HALF_HOUR)


def _to_column(slot: Column | str) -> Column:
    return F.col(slot) if isinstance(slot, str) else slot
