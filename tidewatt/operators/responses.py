"""Transform raw feed responses into keyed events. All steps are row-wise and support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.json_values import parse_object
from tidewatt.functions.keys import interval_key
from tidewatt.functions.measures import finite_measures
from tidewatt.functions.times import format_instant
from tidewatt.operators.columns import require_non_null, with_column_once
from tidewatt.schemas import ACTUAL, EVENT_FIELDS, FORECAST, RESPONSE_BODY_SCHEMA

FIRST_ERROR_STATUS = 400


def filter_successful_polls(responses: DataFrame) -> DataFrame:
    """Drop polls that timed out or returned an HTTP error."""
    return responses.filter(F.col("http_status") < FIRST_ERROR_STATUS)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``payload`` struct, which is null if parsing fails."""
    payload = parse_object(F.col("body"), RESPONSE_BODY_SCHEMA)
    return with_column_once(responses, "payload", payload).drop("body")


def explode_readings(responses: DataFrame) -> DataFrame:
    """Explode ``payload.data`` into one flat row per reading, with its 1-based ``position``."""
    passthrough_cols = [name for name in responses.columns if name != "payload"]
    exploded_df = responses.select(
        *passthrough_cols, F.posexplode("payload.data").alias("place", "reading")
    )
    readings = exploded_df.select(
        *passthrough_cols,
        (F.col("place") + 1).alias("position"),
        F.col("reading.from").alias("from_ts"),
        F.col("reading.to").alias("to_ts"),
        F.col("reading.intensity.forecast").alias(FORECAST),
        F.col("reading.intensity.actual").alias(ACTUAL),
        F.col("reading.intensity.index").alias("index"),
    )
    return readings.withColumns(finite_measures())


def require_bounds(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``from_ts`` or ``to_ts``, keeping the rest of the response."""
    return require_non_null(readings, "from_ts", "to_ts")


def assign_event_id(readings: DataFrame) -> DataFrame:
    """Derive ``event_id`` from each reading's interval bounds and its feed's ``scope``."""
    return readings.withColumn("event_id", interval_key("from_ts", "to_ts", "scope"))


def stamp_fetched_at(df: DataFrame) -> DataFrame:
    """Format the poll's ``fetched_at`` timestamp as the ISO string used in events."""
    return df.withColumn("fetched_at", format_instant("fetched_at"))


def shape_events(readings: DataFrame) -> DataFrame:
    """Assign ``event_id``, format ``fetched_at`` and select the eight event fields."""
    return stamp_fetched_at(assign_event_id(readings)).select(*EVENT_FIELDS)


def readings_from_responses(responses: DataFrame) -> DataFrame:
    """Extract all readings, including incomplete ones, from successful polls."""
    return explode_readings(parse_bodies(filter_successful_polls(responses)))


def events_from_polls(polls: DataFrame) -> DataFrame:
    """Return one event per reading in each poll's ``payload`` struct."""
    return shape_events(require_bounds(explode_readings(polls)))


def events_from_responses(responses: DataFrame) -> DataFrame:
    """Return one event per reading in each successful poll."""
    return events_from_polls(parse_bodies(filter_successful_polls(responses)))
