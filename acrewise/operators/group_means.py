"""Hierarchical group means (e.g. districts within countries), with fallback to coarser levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import named
from acrewise.operators.cleaning import is_complete
from acrewise.operators.lookup import LookupTable


def mean_at(depth: int) -> Column:
    """Return the `with_hierarchical_means` column for the first `depth` levels; 0 is global."""
    return F.col(f"_mean{depth}")


def with_hierarchical_means(
    df: DataFrame, observed_df: DataFrame, column: str, levels: Sequence[str]
) -> DataFrame:
    """Add to `df` the mean of `column` in `observed_df` at each depth of `levels` (coarsest first).

    A mean is null if the group is absent from `observed_df`; null keys match no group.
    `observed_df` is scanned once, and each coarser level is rolled up from the one below it.
    """
    value = named(column).cast("double")
    totals_df = observed_df.select(
        *levels,
        F.lit(1).alias("_n"),
        *(value.alias(name) for name in ("_sum", "_min", "_max")),
    )
    rollup_aggs = [
        F.sum("_n").alias("_n"),
        F.sum("_sum").alias("_sum"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
    ]
    # If all values are equal, use that value directly to avoid rounding error from the sum.
    mean = F.expr("if(_min = _max, _min, _sum / _n)")
    for depth in range(len(levels), 0, -1):
        lookup = LookupTable.store(
            totals_df.groupBy(*levels[:depth]).agg(*rollup_aggs), levels[:depth]
        )
        df = lookup.select(mean.alias(f"_mean{depth}")).attach(df)
        totals_df = lookup.rows
    global_mean = totals_df.agg(*rollup_aggs).select(mean).first()[0]
    return df.withColumn("_mean0", F.lit(global_mean).cast("double"))


def impute_by_group(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Impute missing values in `column` with the mean of the finest group that has observed values.

    `filled_from` is `observed`, the name of the level, `table`, or `none` if nothing is observed.
    Only rows with a missing value are joined.
    """
    is_observed = is_complete(df, [column])
    observed_df = df.where(is_observed)
    depths = range(len(levels), -1, -1)
    source_names = ["table", *levels]
    source_exprs = (
        F.when(mean_at(depth).isNotNull(), source_names[depth]) for depth in depths
    )
    imputed_df = with_hierarchical_means(
        df.where(~is_observed), observed_df, column, levels
    ).withColumns(
        {
            column: F.coalesce(*map(mean_at, depths)),
            "filled_from": F.coalesce(*source_exprs, F.lit("none")),
        }
    )
    passthrough_df = observed_df.withColumn("filled_from", F.lit("observed"))
    return passthrough_df.unionByName(
        imputed_df.select(*map(named, passthrough_df.columns))
    )
