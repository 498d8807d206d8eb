"""Prediction intervals calibrated on a model's held-out residuals.

Implements split conformal prediction (Lei et al., 2018) within groups. It makes no assumption about
the distribution of the residuals, which for yields is skewed and much wider for high-yield crops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import named
from acrewise.operators.percentiles import group_percentiles
from acrewise.workspace import temporary_table

MIN_GROUP_ROWS = 20

# Finite-sample correction: a new residual is equally likely to take any of n + 1 ranks among n
# calibration residuals, so ranks are rounded outward to keep each tail within its probability.
_RANK_EXPR = "(_percent * (_total + 1) + if(_percent > 50, 99, 0)) div 100"


def with_prediction_intervals(
    scored_df: DataFrame,
    calibration_df: DataFrame,
    target: str,
    by: Sequence[str],
    tail_percent: int = 5,
    min_group_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Add `lower_bound` and `upper_bound`, with at most `tail_percent` expected in each tail.

    Both DataFrames need a `prediction` column, and `calibration_df` also needs the target. A group
    with fewer than `min_group_rows` calibration rows, or too few to estimate the tail, falls back
    to the global interval. `own_range` is true where the group's own interval was used.
    """
    percents = (tail_percent, 100 - tail_percent)
    residual = (named(target) - F.col("prediction")).alias("_error")
    with temporary_table(
        calibration_df.select(*by, residual, F.lit(0).alias("_all"))
    ) as residuals_df:
        global_row = group_percentiles(
            residuals_df, "_error", ["_all"], percents, _RANK_EXPR
        ).rows.first()
        group_bounds = group_percentiles(
            residuals_df, "_error", by, percents, _RANK_EXPR
        )

    global_bounds = global_row[-2:] if global_row else (None, None)
    n_values = F.zeroifnull("n_values")
    has_enough_rows = (n_values >= min_group_rows) & (
        (n_values + 1) * tail_percent >= 100
    )
    lower, upper = (
        F.col("prediction")
        + F.when(has_enough_rows, F.col(f"p{percent}")).otherwise(fallback)
        for percent, fallback in zip(percents, global_bounds)
    )
    return group_bounds.attach(scored_df).select(
        *map(named, scored_df.columns),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        has_enough_rows.alias("own_range"),
    )
