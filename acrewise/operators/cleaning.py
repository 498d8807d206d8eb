"""Column selection, row filtering and value cleaning. Each step is one projection or filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from acrewise.functions.columns import all_of, named
from acrewise.functions.missing import (
    MISSING_MARKERS,
    is_floating,
    nan_to_null,
    present,
)
from acrewise.functions.numbers import parse_number, truncate_to_bigint


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ValueError listing any `required` columns missing from `df` (case-sensitive)."""
    missing_columns = [name for name in required if name not in df.columns]
    if missing_columns:
        raise ValueError(f"Required columns are absent: {', '.join(missing_columns)}")


def select_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate that the `required` columns exist and select them in the given order."""
    require_columns(df, required)
    return df.select(*map(named, required))


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*map(named, numeric_columns(df)))


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a condition that none of `columns` is null or NaN. Empty strings are not missing."""
    float_columns = [name for name in columns if is_floating(df.schema[name].dataType)]
    not_null_checks = [F.isnotnull(named(name)) for name in columns]
    return all_of(
        [*not_null_checks, *(~F.isnan(named(name)) for name in float_columns)]
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of `columns` (default: all columns).

    Unlike with `dropna`, the null checks are pushed down to the scan.
    """
    return df.where(is_complete(df, df.columns if columns is None else columns))


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are greater than zero, excluding NaN."""
    return drop_incomplete(df, columns).where(
        all_of(named(name) > 0 for name in columns)
    )


def missing_to_null(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace NaN and strings that exactly match one of `markers` with null in every column."""
    return df.select(
        *(present(named(f.name), f.dataType, markers).alias(f.name) for f in df.schema)
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `columns` as doubles. Values that are not finite decimal numbers become null."""
    return df.withColumns(
        {name: parse_number(named(name).cast("string")) for name in columns}
    )


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double and impute nulls and NaNs with the column mean.

    MLlib's `Imputer` would truncate the mean of an integer column and fail on an all-missing
    column; here an all-missing column stays null.
    """
    if not columns:
        return df
    values = {name: nan_to_null(named(name).cast("double")) for name in columns}
    means = df.agg(*map(F.avg, values.values())).first()
    return df.withColumns(
        {
            name: F.coalesce(values[name], F.lit(mean))
            for name, mean in zip(values, means)
        }
    )


def cast_integer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Truncate `columns` toward zero to bigint. A missing or out-of-range value fails the job."""
    return df.withColumns(
        {name: truncate_to_bigint(named(name), name) for name in columns}
    )


def cast_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: named(name).cast("double") for name in columns})
