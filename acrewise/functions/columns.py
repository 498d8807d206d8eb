"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, list(conditions) or [F.lit(False)])


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, list(terms) or [F.lit(0)])


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def stable_hash(key: Column, salt: str) -> Column:
    """Return the first 32 bits of MD5(salt + key), a hash that is reproducible outside Spark."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
