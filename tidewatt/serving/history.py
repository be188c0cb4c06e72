"""Point-in-time dashboard history, reconstructed from Bronze."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.functions.measures import finite_measures
from tidewatt.functions.times import (
    HOUR,
    ceil_period_number,
    parse_instant,
    period_number,
    period_start,
)
from tidewatt.operators.columns import parse_required_timestamps, require_non_null
from tidewatt.operators.sequences import CUMULATIVE_ROWS
from tidewatt.schemas import MEASURES

# A feed's current reading is the maximum by these fields, so a late-arriving revision of an older
# interval never replaces it.
CURRENT_READING_ORDER = ("start_ts", "fetch_ts", "event_id", *MEASURES)


def get_displayable_readings(bronze_df: DataFrame) -> DataFrame:
    """Return observations with an event ID, a source and a valid start time, with timestamps parsed."""
    valid_df = parse_required_timestamps(
        require_non_null(bronze_df, "event_id", "source"), start_ts="from_ts"
    )
    return valid_df.withColumns(
        {"fetch_ts": parse_instant("fetched_at"), **finite_measures()}
    )


def dashboard_history(
    bronze_df: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return each feed's current reading at every whole hour in a range, using only data ingested by then.

    Rows are pre-aggregated to one per feed and hour, so the running maximum processes at most one row
    per feed for each hourly tick. Hours without new data are forward-filled.
    """
    first_hour = ceil_period_number(F.lit(start_time), HOUR)
    last_hour = period_number(F.lit(end_time), HOUR)
    effective_hour = F.greatest(ceil_period_number("ingested_at", HOUR), first_hour)
    hourly_df = (
        get_displayable_readings(
            bronze_df.filter(F.col("ingested_at") <= period_start(last_hour, HOUR))
        )
        .groupBy(effective_hour.alias("hour"), "source")
        .agg(F.max(F.struct(*CURRENT_READING_ORDER)).alias("arrived"))
    )
    feed_window = Window.partitionBy("source").orderBy("hour")
    displayed_df = hourly_df.withColumns(
        {
            "shown": F.max("arrived").over(feed_window.rowsBetween(*CUMULATIVE_ROWS)),
            "until": F.coalesce(F.lead("hour").over(feed_window) - 1, last_hour),
        }
    )
    ticks_df = displayed_df.select(
        "source", F.explode(F.sequence("hour", "until")).alias("tick"), "shown.*"
    )
    tick_ts = period_start(F.col("tick"), HOUR).alias("tick_ts")
    return ticks_df.select(
        "source", tick_ts, "event_id", "start_ts", "fetch_ts", *MEASURES
    )
