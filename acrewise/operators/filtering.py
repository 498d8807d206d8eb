"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown, for conditions on parsed columns.

    Catalyst pushes a plain filter down by inlining the parsing expression once per column
    reference. It cannot push a filter through the generator that produces its input, so wrapping
    the condition in `explode` ensures each line is parsed once.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .where("_keep")
        .drop("_keep")
    )
