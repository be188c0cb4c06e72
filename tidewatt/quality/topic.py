"""Topic checks for schema drift, partition skew and possible message loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewatt.functions.json_values import json_type, parse_raw_entries, cast_raw_value
from tidewatt.operators.columns import with_column_once
from tidewatt.operators.messages import decode_messages
from tidewatt.operators.sequences import with_preceding_max
from tidewatt.schemas import EVENT_FIELDS

# A topic partition is scanned in blocks of 2 ** 18 offsets.
_OFFSET_BLOCK_BITS = 18


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report message counts and first and last seen times per top-level field name and JSON type."""
    field_names = F.map_keys("fields")
    entries = F.map_entries("fields")
    # The parser preserves duplicate field names, so keep only the last occurrence of each.
    deduplicated_entries = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(field_names), entry["key"])
        == F.size(field_names) - i,
    )
    has_unique_names = F.size(F.array_distinct(field_names)) == F.size(field_names)
    return (
        with_column_once(
            decode_messages(messages), "fields", parse_raw_entries(F.col("text"))
        )
        .select(
            "appended_at",
            F.inline(F.when(has_unique_names, entries).otherwise(deduplicated_entries)),
        )
        .groupBy(
            cast_raw_value(F.col("key"), StringType()).alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*EVENT_FIELDS))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the append times of the adjacent messages."""
    offset = F.col("msg_offset")
    previous = F.col("before")
    gaps_df = with_preceding_max(
        messages.select("partition_id", "msg_offset", "appended_at"),
        "before",
        F.struct("msg_offset", "appended_at"),
        keys=["partition_id"],
        order_by=["msg_offset"],
        block=F.shiftright(offset, _OFFSET_BLOCK_BITS),
        where=previous["msg_offset"] + 1 < offset,
    )
    return gaps_df.select(
        "partition_id",
        (previous["msg_offset"] + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - previous["msg_offset"]).alias("missing_count"),
        previous["appended_at"].alias("before_ts"),
        F.col("appended_at").alias("after_ts"),
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count, value bytes and its hottest key's share of messages.

    A high share indicates key skew that more partitions would not fix. Ties resolve to the greatest key.
    """
    hot_key_stats = F.max(F.when(F.isnotnull("key"), F.struct("messages", "key")))
    return (
        messages.groupBy("partition_id", "key")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.length("value")).alias("value_bytes"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
            F.try_validate_utf8(hot_key_stats["key"].cast("string")).alias(
                "hottest_key"
            ),
            (hot_key_stats["messages"] / F.sum("messages")).alias("hottest_share"),
        )
    )
