"""Expressions for handling missing values: null, NaN and string markers such as `N/A`."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Strings that spreadsheets and statistics tools use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def is_finite(number: Column) -> Column:
    """Test for a finite value, propagating nulls. Uses a range to allow Parquet predicate pushdown."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def marker_to_null(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace exact matches of `markers` with null. Matching is case- and whitespace-sensitive."""
    return F.when(~text.isin(*markers), text) if markers else text


def present(value: Column, data_type: DataType, markers: Sequence[str] = ()) -> Column:
    """Return the value, or null if it is NaN or one of the string `markers`."""
    if is_floating(data_type):
        return nan_to_null(value)
    if isinstance(data_type, StringType):
        return marker_to_null(value, markers)
    return value
