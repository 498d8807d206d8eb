"""Convert between rows and flat JSON documents. `documents_df` holds the JSON string in `body`.

Field names are case-sensitive, duplicate keys resolve to the last value, and a body that is not a
JSON object is treated as having no fields.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from acrewise.functions.columns import alias_columns, named, sum_of
from acrewise.functions.json_objects import (
    VALUE_KINDS,
    unwrap_envelope,
    parse_in_envelope,
    quote_numeric_fields,
    tag_strings,
    tag_string_fields,
    untag,
    value_kind,
)
from acrewise.functions.missing import is_finite, is_floating
from acrewise.functions.numbers import parse_as
from acrewise.operators.filtering import filter_without_pushdown

# Fits any JSON object: values are read as strings, and duplicate keys stay separate entries.
_FIELD_MAP_TYPE = MapType(StringType(), StringType())


def to_documents(df: DataFrame, field_names: Mapping[str, str]) -> DataFrame:
    """Replace the columns in `field_names` with a JSON `body` and an `n_null_fields` count.

    JSON has no NaN or infinity, so these are written as null. Null fields are never omitted.
    """
    json_fields = {}
    for column, field_name in field_names.items():
        value = named(column)
        is_float = is_floating(df.schema[column].dataType)
        json_fields[field_name] = F.when(is_finite(value), value) if is_float else value
    body = F.to_json(
        F.struct(*alias_columns(json_fields)), {"ignoreNullFields": "false"}
    )
    n_nulls = sum_of(F.isnull(value).cast("int") for value in json_fields.values())
    return df.withColumns({"body": body, "n_null_fields": n_nulls}).drop(*field_names)


def parse_documents(
    documents_df: DataFrame, schema: StructType, field_names: Mapping[str, str]
) -> DataFrame:
    """Replace `body` with the columns of `schema`, parsed from the JSON fields in `field_names`.

    String columns accept any value, integer columns only JSON integers, and floating-point columns
    numbers or numeric strings. Anything else becomes null.
    """

    def get_field_names(data_type: type) -> list[str]:
        return [
            field_names[field.name]
            for field in schema
            if isinstance(field.dataType, data_type)
        ]

    # Read every field as a string so that one bad value cannot break parsing of the others.
    body = quote_numeric_fields(F.col("body"), get_field_names(StringType))
    tagged_df = documents_df.withColumn(
        "body", tag_string_fields(body, get_field_names(IntegralType))
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in get_field_names(DataType)]
    )
    parsed_cols = {
        f.name: parse_as(F.col("body")[field_names[f.name]], f.dataType) for f in schema
    }
    return _parse_bodies(tagged_df, string_schema).withColumns(parsed_cols).drop("body")


def infer_fields(documents_df: DataFrame) -> DataFrame:
    """Return one row per distinct field name, with counts by value kind and an inferred type."""
    counts = {f"n_{kind}": F.count_if(F.col("kind") == kind) for kind in VALUE_KINDS}
    n_values = F.col("n_documents") - F.col("n_null")
    inferred_type = (
        F.when(n_values == 0, "null")
        .when(n_values == F.col("n_integer"), "bigint")
        .when(n_values == F.col("n_integer") + F.col("n_decimal"), "double")
        .when(n_values == F.col("n_boolean"), "boolean")
        .otherwise("string")
    )
    return (
        _explode_field_types(documents_df)
        .groupBy("field_name")
        .agg(F.count("*").alias("n_documents"), *alias_columns(counts))
        .withColumn("inferred_type", inferred_type)
    )


def find_documents_missing_fields(
    documents_df: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Return documents missing any `required` field, with `missing_fields` and `n_missing`.

    Only the key is checked: a field with a null value counts as present.
    """
    required_keys = F.lit(list(required))
    missing_keys = F.coalesce(
        F.array_except(required_keys, F.map_keys("body")), required_keys
    )
    parsed_df = _parse_bodies(documents_df, _FIELD_MAP_TYPE).withColumn(
        "_lacking", missing_keys
    )
    report_cols = {
        "missing_fields": F.array_join("_lacking", ","),
        "n_missing": F.size("_lacking"),
    }
    incomplete_df = filter_without_pushdown(parsed_df, report_cols["n_missing"] > 0)
    return incomplete_df.withColumns(report_cols).drop("body", "_lacking")


def find_present_fields(
    documents_df: DataFrame, candidates: Sequence[str]
) -> list[str]:
    """Return the field names in `candidates` that appear in at least one document."""
    names_df = _parse_bodies(documents_df, _FIELD_MAP_TYPE).select(
        F.explode(F.map_keys("body")).alias("name")
    )
    present_names = {
        row.name
        for row in names_df.where(F.col("name").isin(*candidates)).distinct().collect()
    }
    return [name for name in candidates if name in present_names]


def _parse_bodies(documents_df: DataFrame, schema: DataType) -> DataFrame:
    """Replace `body` with its parsed value, using two projections so it is parsed only once."""
    parsed_df = documents_df.withColumn(
        "body", parse_in_envelope(F.col("body"), schema)
    )
    return parsed_df.withColumn("body", unwrap_envelope(F.col("body")))


def _explode_field_types(documents_df: DataFrame) -> DataFrame:
    """Return one row per document and field, with `field_name` and the `kind` of its last value."""
    keys = F.map_keys("body")
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    entries_df = (
        _parse_bodies(
            documents_df.select(tag_strings(F.col("body")).alias("body")),
            _FIELD_MAP_TYPE,
        )
        .withColumn("backwards", F.when(has_duplicate_keys, F.reverse(keys)))
        .select("backwards", F.posexplode_outer("body"))
    )
    last_pos = F.size("backwards") - F.array_position("backwards", F.col("key"))
    is_last_occurrence = F.col("pos") == F.coalesce(last_pos, "pos")
    return entries_df.where(is_last_occurrence).select(
        untag(F.col("key")).alias("field_name"),
        value_kind(F.col("value")).alias("kind"),
    )
