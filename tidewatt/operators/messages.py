"""Serialize events to and from topic messages. All steps are row-wise and support streaming."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.json_values import (
    json_type,
    parse_object,
    parse_raw_fields,
    cast_raw_fields,
)
from tidewatt.operators.columns import with_column_once
from tidewatt.schemas import EVENT_SCHEMA, EVENT_FIELDS, MEASURES

# Fields required to key an event, order it and identify its source.
REQUIRED_FIELDS = ("event_id", "from_ts", "to_ts", "fetched_at", "source")


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a binary ``key`` and a UTF-8 JSON ``value`` that includes null fields."""
    event_json = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    # to_json quotes NaN and infinities, and a quoted measure would be ingested as null.
    # JSON has no infinity literal, but a number that overflows a double is parsed as infinity.
    has_non_finite = F.greatest(*(F.abs(name) for name in MEASURES)) >= float("inf")
    unquoted = F.regexp_replace(event_json, '(_gco2_kwh":)"NaN"', "$1NaN")
    unquoted = F.regexp_replace(unquoted, '(_gco2_kwh":)"(-?)Infinity"', r"$1$2\1e999")
    value = F.when(has_non_finite, unquoted).otherwise(event_json)
    return events.select(
        F.col("event_id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message value into ``text``, which is null for invalid UTF-8."""
    return messages.withColumn(
        "text", F.try_validate_utf8(F.col("value").cast("string"))
    )


def parse_events(decoded: DataFrame) -> DataFrame:
    """Replace ``text`` with the parsed ``event`` struct, or null if it is not a JSON object."""
    return with_column_once(
        decoded, "event", parse_object(F.col("text"), EVENT_SCHEMA)
    ).drop("text")


def flatten_events(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, followed by the fields of the ``event`` struct."""
    return parsed.select(*extra_cols, "event.*")


def events_from_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Deserialize each message into exactly one event. Malformed messages yield all-null fields."""
    return flatten_events(parse_events(decode_messages(messages)), *extra_cols)


def parse_keyed_events(messages: DataFrame) -> DataFrame:
    """Return each message's key as the string ``message_key``, followed by its event fields."""
    keyed_messages = messages.withColumn("message_key", F.col("key").cast("string"))
    return events_from_messages(keyed_messages, "message_key")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed ``event`` and ``reason``, the first validation error or null for a valid message.

    Errors are checked in this order: ``empty``, ``malformed``, ``missing_field``, ``wrong_type`` and
    ``key_mismatch``. Only the structure is validated, not the contents of string fields.
    """
    fields, event = F.col("fields"), F.col("event")
    missing_field_checks = [fields[name].isNull() for name in REQUIRED_FIELDS]
    wrong_type_checks = [
        ~json_type(fields[name]).isin(
            "null", "number" if name in MEASURES else "string"
        )
        for name in EVENT_FIELDS
    ]
    reason = (
        F.when(F.zeroifnull(F.length("value")) == 0, "empty")
        .when(fields.isNull(), "malformed")
        .when(reduce(or_, missing_field_checks), "missing_field")
        .when(reduce(or_, wrong_type_checks), "wrong_type")
        .when(
            ~F.col("key").eqNullSafe(event["event_id"].cast("binary")), "key_mismatch"
        )
    )
    return (
        with_column_once(
            decode_messages(messages),
            "fields",
            parse_raw_fields(F.col("text"), EVENT_SCHEMA),
        )
        .withColumn("event", cast_raw_fields(fields, EVENT_SCHEMA))
        .select(*messages.columns, reason.alias("reason"), "event")
    )
