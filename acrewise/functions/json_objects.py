"""Expressions for parsing top-level JSON fields whose types vary between documents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

VALUE_KINDS = ("null", "integer", "decimal", "boolean", "other")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_STRING_TAG = "s"
_NUMBER_TOKEN = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+[,}])"
)


def parse_in_envelope(body: Column, schema: DataType) -> Column:
    """Parse `body` as a struct or map inside an envelope. Extract it with `unwrap_envelope`.

    Spark's parser stops after the first value and ignores the rest. Wrapping the body in a
    single-element array followed by a sentinel field makes trailing text detectable.
    """
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(schema)),
            StructField("closed", BooleanType()),
            StructField("corrupt", StringType()),
        ]
    )
    envelope_json = F.concat(F.lit('{"items":['), body, F.lit('],"closed":true}'))
    return F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def unwrap_envelope(envelope: Column) -> Column:
    """Return the parsed body, or null if the input was not exactly one valid JSON object."""
    is_valid = envelope["closed"] & envelope["corrupt"].isNull()
    return F.when(
        is_valid & (F.array_size(envelope["items"]) == 1), F.get(envelope["items"], 0)
    )


def tag_strings(body: Column) -> Column:
    """Prefix every JSON string with a tag, so that `"12"` and `12` differ after parsing."""
    return F.regexp_replace(body, _STRING_TOKEN, f'"{_STRING_TAG}$1')


def tag_string_fields(body: Column, field_names: Sequence[str]) -> Column:
    """Tag only the given fields' string values. Several times cheaper than `tag_strings`."""
    pattern = f'{_field_prefix_pattern(field_names)}"'
    return F.regexp_replace(body, pattern, f"$0{_STRING_TAG}") if field_names else body


def quote_numeric_fields(body: Column, field_names: Sequence[str]) -> Column:
    """Quote the given fields' numbers so the parser does not reformat them (1.50 as 1.5)."""
    pattern = f"({_field_prefix_pattern(field_names)})({_NUMBER_TOKEN})"
    return F.regexp_replace(body, pattern, '$1"$2"') if field_names else body


def untag(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_TAG) + 1))


def value_kind(tagged_value: Column) -> Column:
    """Classify a value from tagged JSON as one of `VALUE_KINDS`. Strings and containers are `other`."""
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char.isin(_STRING_TAG, "[", "{"), "other")
        .when(first_char.isin("t", "f"), "boolean")
        .when(tagged_value.rlike(r"\A-?[0-9]++\z"), "integer")
        .otherwise("decimal")
    )


def _field_prefix_pattern(field_names: Sequence[str]) -> str:
    """Build a regex matching any of the given keys up to its value, allowing Unicode escapes."""

    def build_char_pattern(char: str) -> str:
        return rf"(?:\x{{{ord(char):x}}}|\\u(?i:{ord(char):04x}))"

    alternatives = "|".join(
        "".join(map(build_char_pattern, name)) for name in field_names
    )
    return rf'"(?:{alternatives})"\s*+:\s*+'
