"""Parse CSV input with one record per line, so a malformed line cannot corrupt adjacent records.

`lines_df` is a batch or streaming DataFrame with `line_no` (0 for a file's header) and `line_text`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from acrewise.functions.columns import all_of, any_of, named
from acrewise.functions.delimited import csv_field, split_csv
from acrewise.functions.missing import marker_to_null
from acrewise.functions.numbers import parse_as
from acrewise.operators.filtering import filter_without_pushdown


def split_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each data line into the given string columns, with null for missing fields.

    Headers and empty lines are dropped. `problem` is `broken_quoting`, `too_many_fields` or null.
    """
    return _split_into_columns(lines_df, columns).withColumns(
        {name: marker_to_null(named(name)) for name in columns}
    )


def parse_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines like `split_csv_lines`, but typed. `problem` can also be `mistyped_value`."""
    raw_columns = [f"_text{i}" for i in range(len(schema))]
    parsed_cols, type_mismatches = {}, []
    for field, raw_value in zip(schema, map(F.col, raw_columns)):
        if isinstance(field.dataType, StringType):
            parsed_cols[field.name] = marker_to_null(raw_value)
        else:
            parsed_cols[field.name] = parse_as(raw_value, field.dataType)
            type_mismatches.append(
                F.isnull(named(field.name)) & F.isnotnull(marker_to_null(raw_value))
            )
    return (
        _split_into_columns(lines_df, raw_columns)
        .withColumns(parsed_cols)
        .withColumn(
            "problem",
            F.coalesce("problem", F.when(any_of(type_mismatches), "mistyped_value")),
        )
        .select(*lines_df.columns, "problem", *map(named, schema.names))
    )


def filter_well_formed(parsed_df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Keep lines with no parse error and no nulls in the `required` columns."""
    is_valid = all_of(
        [F.isnull("problem"), *(F.isnotnull(named(name)) for name in required)]
    )
    return filter_without_pushdown(parsed_df, is_valid).drop("problem")


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that `filter_well_formed` drops because of a parse error."""
    return filter_without_pushdown(parsed_df, F.isnotnull("problem"))


def _split_into_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = F.col("_fields")
    parse_error = F.when(fields.isNull(), "broken_quoting").when(
        F.array_size(fields) > len(columns), "too_many_fields"
    )
    raw_values = {name: csv_field(fields, i) for i, name in enumerate(columns)}
    return (
        lines_df.where("line_no != 0 AND line_text != ''")
        .withColumn("_fields", split_csv(F.col("line_text")))
        .withColumns({"problem": parse_error, **raw_values})
        .drop("_fields")
    )
