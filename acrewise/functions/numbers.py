"""Strict conversions between strings and numbers.

Spark's own cast also accepts `1d`, `0x1p3`, `NaN` and padding with control characters, so the
format is validated first. The patterns use possessive quantifiers, so they never backtrack,
regardless of input length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from acrewise.functions.missing import is_floating

_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_BIGINT_LIMIT = 2.0**63


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal (`12`, `+3.`, `-.5`, `1E3`) as a double, or return null."""
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    # An overflow such as 1e999 parses as infinity. Infinity * 0 is NaN, which nanvl maps to null.
    return F.nanvl(number + number * 0.0, F.lit(None))


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer with no decimal point or exponent that fits `data_type`, or return null."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if is_floating(data_type):
        return parse_number(text).cast(data_type)
    return text.try_cast(data_type)


def truncate_to_bigint(number: Column, column_name: str) -> Column:
    """Truncate to bigint. A missing or out-of-range value raises an error naming `column_name`."""
    in_range = (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT)
    error_message = F.concat(
        F.lit(f"{column_name} is missing or does not fit 64 bits: "),
        F.coalesce(number.cast("string"), F.lit("null")),
    )
    return F.when(in_range, number.cast("bigint")).otherwise(
        F.raise_error(error_message)
    )
