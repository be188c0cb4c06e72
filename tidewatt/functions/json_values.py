"""JSON parsing with strict syntax checks and lenient per-field type conversion.

Plain ``from_json`` does the opposite: it accepts trailing text after the closing brace and reads
a quoted "NaN" as a number, but rejects an entire array if one element has the wrong type.

However, it can read any value into a string field as JSON text. Prefixing every string with a space
before parsing lets the first character of that *raw value* identify its JSON type. Numbers are
quoted without the space to preserve their original formatting.
"""

import re
import secrets
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_MARKER = " "

# Maps the first character of a raw value to its JSON type. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Captures the text before the next unquoted number, then the number. Excludes numbers used as keys.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\dN-]++|"[^"]*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN)(?!\s*:)"
)

# Terminates the parsing envelope. Random, so a document cannot forge it and close the envelope early.
_END_SENTINEL = secrets.randbits(62)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse one JSON object against ``schema``, returning null unless it is a well-formed object.

    A type mismatch nulls only the affected value, and string fields accept any value as JSON text.
    NaN is the only non-numeric literal accepted as a number. Documents that match the schema are
    parsed once; the rest fall back to slower field-by-field conversion.
    """
    # Spark would reformat numbers that are read into a string field.
    may_contain_number_pattern = rf'"(?:{"|".join(map(re.escape, _string_field_names(schema)))})"\s*+:\s*+[-\d\[{{]'
    return F.coalesce(
        F.when(~text.rlike(may_contain_number_pattern), _parse_strict(text, schema)),
        _evaluate_once(
            parse_raw_fields(text, schema),
            lambda fields: cast_raw_fields(fields, schema),
        ),
    )


def parse_raw_fields(text: Column, schema: StructType) -> Column:
    """Return a struct of raw values for the fields in ``schema``, or null if ``text`` is not an object."""
    return _parse_strict(
        _add_string_markers(text), _to_string_schema(schema, _STRING_MARKER)
    ).cast(_to_string_schema(schema))


def parse_raw_entries(text: Column) -> Column:
    """Return a map of raw keys to raw values, keeping duplicates, or null if ``text`` is not an object."""
    return _parse_strict(_add_string_markers(text), MapType(StringType(), StringType()))


def cast_raw_fields(fields: Column, schema: StructType) -> Column:
    """Cast the output of ``parse_raw_fields`` to the types in ``schema``."""
    typed_fields = [
        cast_raw_value(fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return F.when(fields.isNotNull(), F.struct(*typed_fields))


def cast_raw_value(raw: Column, target_type: DataType) -> Column:
    """Cast a raw value to ``target_type``, with null wherever the JSON type does not match."""
    if isinstance(target_type, StructType):
        fields = F.when(
            raw.startswith("{"),
            F.from_json(raw, _to_string_schema(target_type, _STRING_MARKER)),
        )
        return _evaluate_once(
            fields.cast(_to_string_schema(target_type)),
            lambda parsed: cast_raw_fields(parsed, target_type),
        )
    if isinstance(target_type, ArrayType):
        items = F.when(raw.startswith("["), F.from_json(raw, "array<string>"))
        return F.transform(
            items, lambda item: cast_raw_value(item, target_type.elementType)
        )
    if isinstance(target_type, StringType):
        return F.when(
            raw.startswith(_STRING_MARKER), F.substr(raw, F.lit(2))
        ).otherwise(_strip_string_markers(raw))
    return F.when(~raw.startswith(_STRING_MARKER), raw.try_cast(target_type))


def json_type(raw: Column) -> Column:
    """Return a raw value's JSON type: string, number, boolean, null, array or object."""
    type_expr = F.when(raw.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(raw.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def _add_string_markers(text: Column) -> Column:
    """Insert the string marker after each unescaped quote, then quote numbers.

    Escaped backslashes and quotes are first rewritten as Unicode escapes. The parser ignores
    markers outside strings.
    """
    for old, new in (
        (r"\\", r"\u005c"),
        (r"\"", r"\u0022"),
        ('"', f'"{_STRING_MARKER}'),
    ):
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def _strip_string_markers(text: Column) -> Column:
    return F.regexp_replace(
        text, rf'("){_STRING_MARKER}((?:[^"\\]++|\\.)*+")|"([^"]*+)"', "$1$2$3"
    )


def _string_field_names(data_type: DataType) -> Iterator[str]:
    """Yield the names of all string fields, including nested ones."""
    if isinstance(data_type, ArrayType):
        yield from _string_field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                [field.name]
                if isinstance(field.dataType, StringType)
                else _string_field_names(field.dataType)
            )


def _to_string_schema(schema: StructType, prefix: str = "") -> StructType:
    return StructType(
        [StructField(prefix + name, StringType()) for name in schema.names]
    )


def _parse_strict(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, or return null.

    The text is wrapped in an envelope whose last field is only reached if there is no trailing content.
    """
    envelope_schema = (
        StructType()
        .add("items", ArrayType(schema))
        .add("seal", "long")
        .add("error", "string")
    )
    options = {
        "columnNameOfCorruptRecord": "error",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    envelope_json = F.concat(
        F.lit('{"items":['), text, F.lit(f'],"seal":{_END_SENTINEL}}}')
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = (
            (parsed["seal"] == _END_SENTINEL)
            & parsed["error"].isNull()
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid, parsed["items"][0])

    return _evaluate_once(
        F.from_json(envelope_json, envelope_schema, options), unwrap_envelope
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
