"""Row numbering and head/tail previews for unordered DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewise.functions.columns import named
from acrewise.operators.lookup import LookupTable
from acrewise.workspace import materialize

PREVIEW_ROWS = 5


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    start: int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Prepend a row number column ordered by `order_by`, restarting in each `within` group.

    A `row_number` window would sort each group in a single task. Instead, range partitioning splits
    large groups across tasks, and each partition is offset by the number of preceding rows.
    """
    return number_sorted_rows(
        df.orderBy(*within, *order_by), output_column, start, within
    )


def number_sorted_rows(
    sorted_df: DataFrame, output_column: str, start: int = 1, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows like `number_rows`, given an `orderBy` result sorted first by `within`."""
    # Range partition boundaries are sampled and vary between runs, so materialize the sorted rows.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats_df = partitioned_df.groupBy(*within, "_range").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first_id")
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_size")
    offsets_df = partition_stats_df.select(
        *within, "_range", (n_preceding - F.col("_first_id")).alias("_shift")
    )
    joined_df = LookupTable.store(offsets_df, [*within, "_range"]).attach(
        partitioned_df, match_nulls=True
    )
    row_number = F.col("_id") + F.col("_shift") + start
    return joined_df.select(
        row_number.alias(output_column), *map(named, sorted_df.columns)
    )


def head(df: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` rows by `key`, using a per-partition top-N instead of a full sort."""
    return df.orderBy(named(key)).limit(n)


def tail(df: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the last `n` rows by `key`, in ascending order."""
    return df.orderBy(named(key).desc()).limit(n).orderBy(named(key))


def head_and_tail(df: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first and last `n` rows by `key`, prepending `side` and a per-side `row_no`."""
    preview_df = head(df, key, n).withColumn("side", F.lit("head"))
    preview_df = preview_df.unionByName(
        tail(df, key, n).withColumn("side", F.lit("tail"))
    )
    row_number = F.row_number().over(Window.partitionBy("side").orderBy(named(key)))
    return preview_df.select(
        "side", row_number.alias("row_no"), *map(named, df.columns)
    )
