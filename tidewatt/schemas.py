"""Column names and schemas for the pipeline's tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FORECAST = "forecast_gco2_kwh"
ACTUAL = "actual_gco2_kwh"
DELTA = "forecast_actual_delta"
MEASURES = (FORECAST, ACTUAL)

# The values a feed reports for an interval. A change in any of these is a revision.
READING_FIELDS = (FORECAST, ACTUAL, "index")

# The standard labels, from lowest to highest carbon intensity.
INDEX_LABELS = ("very low", "low", "moderate", "high", "very high")

# The scope of the feed that covers the whole grid.
NATIONAL_SCOPE = "NATIONAL"


def _struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


FEED_SCHEMA = _struct(
    source=StringType(),
    scope=StringType(),
    area=StringType(),
    time_zone=StringType(),
    poll_seconds=IntegerType(),
)

RESPONSE_SCHEMA = _struct(
    response_id=LongType(),
    source=StringType(),
    scope=StringType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

_BODY_READING_SCHEMA = _struct(
    StructField("from", StringType()),
    to=StringType(),
    intensity=_struct(forecast=DoubleType(), actual=DoubleType(), index=StringType()),
)
RESPONSE_BODY_SCHEMA = _struct(data=ArrayType(_BODY_READING_SCHEMA))
RESPONSE_FILE_LINE_SCHEMA = _struct(
    response_id=LongType(), payload=RESPONSE_BODY_SCHEMA
)
POLL_FILE_LINE_SCHEMA = _struct(
    response_id=LongType(),
    source=StringType(),
    scope=StringType(),
    fetched_at=StringType(),
    payload=RESPONSE_BODY_SCHEMA,
)

MESSAGE_SCHEMA = _struct(
    key=BinaryType(),
    value=BinaryType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    appended_at=TimestampType(),
)

# Timestamps remain strings through Silver because the key is a hash of the raw interval bounds.
EVENT_SCHEMA = _struct(
    event_id=StringType(),
    from_ts=StringType(),
    to_ts=StringType(),
    forecast_gco2_kwh=DoubleType(),
    actual_gco2_kwh=DoubleType(),
    index=StringType(),
    fetched_at=StringType(),
    source=StringType(),
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

BRONZE_SCHEMA = _struct(*EVENT_SCHEMA, ingested_at=TimestampType())

SILVER_SCHEMA = _struct(*EVENT_SCHEMA, fetched_at_ts=TimestampType())
SILVER_FIELDS = tuple(SILVER_SCHEMA.names)

# A user's electricity consumption from the grid covered by one feed.
LOAD_SCHEMA = _struct(
    user_id=LongType(),
    source=StringType(),
    start_ts=TimestampType(),
    end_ts=TimestampType(),
    energy_kwh=DoubleType(),
)
