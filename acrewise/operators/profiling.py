"""Column profiling. Each summary takes a single scan, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from acrewise.functions.columns import alias_columns, any_of, named
from acrewise.functions.missing import MISSING_MARKERS, present
from acrewise.functions.numbers import parse_integer, parse_number
from acrewise.functions.statistics import describe
from acrewise.operators.ordering import number_rows


def summarize_columns(
    df: DataFrame,
    build_metrics: Callable[[Column, StructField], Mapping[str, Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and non-grouping column, with `column_name` and its metrics.

    The aggregates from `build_metrics` are computed in wide form and only the result is unpivoted.
    """
    summaries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            *alias_columns(build_metrics(named(f.name), f)),
        )
        for f in df.schema
        if f.name not in group_by
    ]
    wide_df = df.groupBy(*map(named, group_by)).agg(
        F.array(*summaries).alias("_summaries")
    )
    return wide_df.select(*map(named, group_by), F.inline("_summaries"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls, NaNs and non-missing values per column. Empty strings are not missing."""
    return summarize_columns(df, _null_counts)


def profile(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each column's type and `count_nulls` metrics, plus statistics for numeric columns."""
    null_double = F.lit(None).cast("double")
    null_stats = dict.fromkeys(describe(null_double), null_double)

    def build_metrics(column: Column, field: StructField) -> dict[str, Column]:
        base_metrics = {
            "type_name": F.lit(field.dataType.simpleString()),
            **_null_counts(column, field),
        }
        if not isinstance(field.dataType, NumericType):
            return base_metrics | null_stats
        return base_metrics | describe(present(column, field.dataType).cast("double"))

    return summarize_columns(df, build_metrics, group_by)


def count_missing(df: DataFrame, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Return each column's position, type and count of missing values (null, NaN or `markers`)."""
    n_rows = F.count("*")

    def build_metrics(column: Column, field: StructField) -> dict[str, Column]:
        n_present = F.count(present(column, field.dataType, markers))
        return {
            "column_no": F.lit(df.columns.index(field.name) + 1),
            "type_name": F.lit(field.dataType.simpleString()),
            "n_rows": n_rows,
            "n_missing": n_rows - n_present,
            "n_present": n_present,
        }

    return summarize_columns(df, build_metrics)


def count_missing_patterns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Count rows per combination of missing columns and flag which drop rules would remove them."""
    missing_flags = {
        f.name: F.isnull(present(named(f.name), f.dataType)) for f in df.schema
    }
    patterns_df = df.groupBy(*alias_columns(missing_flags)).agg(
        F.count("*").alias("_n_rows")
    )
    return patterns_df.select(
        F.concat_ws(",", *(F.when(named(name), name) for name in missing_flags)).alias(
            "missing_columns"
        ),
        F.col("_n_rows").alias("n_rows"),
        any_of(map(named, missing_flags)).alias("dropped_by_any"),
        any_of(map(named, required)).alias("dropped_by_required"),
    )


def count_distinct(df: DataFrame) -> DataFrame:
    """Each column's exact numbers of values and of different values, without null and NaN."""

    def build_metrics(column: Column, field: StructField) -> dict[str, Column]:
        value = present(column, field.dataType)
        return {"n_values": F.count(value), "n_distinct": F.count_distinct(value)}

    return summarize_columns(df, build_metrics)


def find_first_occurrences(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return each distinct `label` per column, including null, with its minimum `key`."""
    labels_df = df.select(named(key), *(named(name).cast("string") for name in columns))
    return (
        labels_df.unpivot(named(key), None, "column_name", "label")
        .groupBy("column_name", "label")
        .agg(F.min(named(key)).alias(f"first_{key}"))
    )


def distinct_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return `find_first_occurrences` plus a per-column `value_no` in order of first occurrence."""
    first_key = named(f"first_{key}")
    labels_df = find_first_occurrences(df, columns, key)
    numbered_df = number_rows(
        labels_df, [first_key], "value_no", within=["column_name"]
    )
    return numbered_df.select("column_name", "value_no", "label", first_key)


def find_unparseable_numbers(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return each non-numeric string in `column` with its count, percentage and minimum `key`."""
    raw_value = named(column)
    return (
        df.where(raw_value.isNotNull() & parse_number(raw_value).isNull())
        .groupBy(raw_value.alias("raw_text"))
        .agg(F.count("*").alias("n_rows"), F.min(named(key)).alias(f"first_{key}"))
        .withColumn(
            "pct_rows", F.try_divide(F.col("n_rows") * 100.0, F.lit(df.count()))
        )
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Classify every value in a DataFrame of string columns and infer each column's type.

    An integer column with missing values is inferred as double to allow mean imputation.
    """
    n_rows = F.count("*")

    def build_metrics(column: Column, field: StructField) -> dict[str, Column]:
        n_integers = F.count(parse_integer(column))
        n_numbers = F.count(parse_number(column))
        return {
            "column_no": F.lit(raw_df.columns.index(field.name) + 1),
            "n_missing": n_rows - F.count(column),
            "n_integer": n_integers,
            "n_decimal": n_numbers - n_integers,
            "n_text": F.count(column) - n_numbers,
        }

    inferred_type = (
        F.when(F.expr("n_text > 0"), "string")
        .when(F.expr("n_decimal > 0 OR n_missing > 0"), "double")
        .otherwise("bigint")
    )
    count_columns = ("n_missing", "n_integer", "n_decimal", "n_text")
    return summarize_columns(raw_df, build_metrics).select(
        "column_no", "column_name", *count_columns, inferred_type.alias("inferred_type")
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Return the result of `infer_types` as a schema."""
    column_types = dict(
        infer_types(raw_df).select("column_name", "inferred_type").collect()
    )
    return StructType(
        [
            StructField(name, DataType.fromDDL(column_types[name]))
            for name in raw_df.columns
        ]
    )


def _null_counts(column: Column, field: StructField) -> dict[str, Column]:
    n_rows, n_non_null = F.count("*"), F.count(column)
    n_values = F.count(present(column, field.dataType))
    return {
        "n_rows": n_rows,
        "n_null": n_rows - n_non_null,
        "n_nan": n_non_null - n_values,
        "n_values": n_values,
    }
