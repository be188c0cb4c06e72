"""Fuzz tests comparing the JSON functions with Python's parser on randomly corrupted synthetic documents."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tests.building import event, make_dataframe, make_message
from tidewatt.functions.json_values import parse_object
from tidewatt.operators.messages import (
    encode_events,
    events_from_messages,
    validate_messages,
)
from tidewatt.quality.topic import detect_schema_drift
from tidewatt.schemas import (
    ACTUAL,
    EVENT_SCHEMA,
    FORECAST,
    MESSAGE_SCHEMA,
    RESPONSE_BODY_SCHEMA,
)

TEXTS = ["low", "", " 12", "NaN", "null", 'a "b" c', "\\", '\\" ', '{"to": 1}', "é"]
MIXED_JSON_VALUES = [
    *TEXTS,
    None,
    True,
    False,
    3,
    -2.5,
    3.0,
    [],
    [1, ' "'],
    {},
    {"to": "x"},
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def generate_value(data_type: DataType, rng: random.Random):
    if rng.random() < 0.08:
        return rng.choice(MIXED_JSON_VALUES)
    if isinstance(data_type, StructType):
        return {
            field.name: generate_value(field.dataType, rng)
            for field in data_type
            if rng.random() < 0.9
        }
    if isinstance(data_type, ArrayType):
        return [
            generate_value(data_type.elementType, rng) for _ in range(rng.randrange(4))
        ]
    return (
        rng.choice(TEXTS)
        if isinstance(data_type, StringType)
        else rng.randrange(600) / 2
    )


def generate_json_documents(schema: StructType) -> list[str]:
    rng, documents = random.Random(6), []
    for _ in range(1_500):
        text = json.dumps(
            generate_value(schema, rng),
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )
        split_index = rng.randrange(len(text) + 1)
        head = text[:split_index]
        tail = text[split_index:]
        documents += [
            text,
            rng.choice(
                [head, head + tail[1:], head + rng.choice('"\\{}[],: x') + tail]
            ),
        ]
    return documents


def loaded(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def conform_to_type(value, data_type: DataType):
    """Convert a parsed JSON value to the value expected in a column of type ``data_type``."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return Row(
            *(
                conform_to_type(value.get(field.name), field.dataType)
                for field in data_type
            )
        )
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [conform_to_type(item, data_type.elementType) for item in value]
    if isinstance(data_type, StructType | ArrayType) or value is None:
        return None
    if isinstance(data_type, StringType):
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    return float(value) if type(value) in (int, float) else None


@pytest.mark.parametrize(
    "schema", [EVENT_SCHEMA, RESPONSE_BODY_SCHEMA], ids=["event", "body"]
)
def test_parse_object_matches_python_parser(spark, schema):
    documents_df = spark.createDataFrame(
        zip(generate_json_documents(schema)), "text string"
    )
    for text, parsed in documents_df.select(
        "text", parse_object(F.col("text"), schema)
    ).collect():
        assert parsed == conform_to_type(loaded(text), schema), text


def test_schema_drift_field_names_and_types_match_python_parser(spark):
    documents = generate_json_documents(EVENT_SCHEMA)
    objects = [value for value in map(loaded, documents) if isinstance(value, dict)]
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "number"))
        for fields in objects
        for name, value in fields.items()
    )
    drift_df = detect_schema_drift(
        make_dataframe(
            spark,
            MESSAGE_SCHEMA,
            [make_message(0, {}, value=text.encode()) for text in documents],
        )
    )
    assert {
        (row.field_name, row.json_type): row.messages for row in drift_df.collect()
    } == expected


def make_message_with_token(field_name: str, token: str) -> dict:
    template = make_message(0, event(**{field_name: "TOKEN"}))
    return template | {"value": template["value"].replace(b'"TOKEN"', token.encode())}


def test_nonstandard_json_tokens_other_than_nan_are_malformed(spark):
    tokens = [
        "Infinity",
        "-Infinity",
        "+Infinity",
        "+INF",
        "-INF",
        "-NaN",
        "NaNa",
        "+1",
        "01",
        "1.",
        "{1: 2}",
    ]
    messages_df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [make_message_with_token("actual", token) for token in tokens],
    )

    assert {
        value for row in events_from_messages(messages_df).collect() for value in row
    } == {None}
    assert {row.reason for row in validate_messages(messages_df).collect()} == {
        "malformed"
    }
    assert detect_schema_drift(messages_df).isEmpty()


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    tokens = [
        "NaN",
        "1e2",
        "-0.50",
        "12345678901234567890.5",
        '[1E+2,{"a":NaN,"1":"2"}]',
    ]
    events_df = events_from_messages(
        make_dataframe(
            spark,
            MESSAGE_SCHEMA,
            [make_message_with_token("index", token) for token in tokens],
        )
    )
    assert events_df.select("index", ACTUAL).collect() == [
        (token, 110.0) for token in tokens
    ]


def test_infinite_measures_are_encoded_as_json_numbers(spark):
    infinity = float("inf")
    messages_df = encode_events(
        make_dataframe(
            spark, EVENT_SCHEMA, [event(forecast=infinity, actual=-infinity)]
        )
    )
    assert b"Infinity" not in messages_df.first().value
    assert events_from_messages(messages_df).select(FORECAST, ACTUAL).first() == (
        infinity,
        -infinity,
    )
