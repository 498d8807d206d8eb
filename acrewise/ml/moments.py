"""Sufficient statistics for linear models, computed in a single aggregation.

Within a group of rows with the same labels, every one-hot feature is constant. The group's row
count and the means and covariances of its measures therefore determine its contribution to any
least-squares fit, and its squared error under any linear model. A group of any size can be
replaced by a few weighted rows with the same moments.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import alias_columns, named

# A measure is treated as linearly dependent on the preceding ones if they leave less than this
# fraction of its variance unexplained.
_VARIANCE_TOLERANCE = 1e-13


def moment_aggregates(measures: Sequence[str]) -> dict[str, Column]:
    """Build aggregate expressions for a group's `size` and its arrays of per-measure statistics.

    `covariances` holds the upper triangle of the covariance matrix in row-major order.
    """
    columns = [named(name) for name in measures]
    pairs = combinations_with_replacement(columns, 2)
    return {
        "size": F.count("*"),
        "means": F.array(*map(F.avg, columns)),
        "covariances": F.array(*(F.covar_pop(a, b) for a, b in pairs)),
        "lows": F.array(*map(F.min, columns)),
        "highs": F.array(*map(F.max, columns)),
    }


def compute_group_moments(
    df: DataFrame, by: Sequence[Column], measures: Sequence[str]
) -> DataFrame:
    """Return one row per group with the `moment_aggregates` of `measures`, which must be finite."""
    return df.groupBy(*by).agg(*alias_columns(moment_aggregates(measures)))


def generate_sigma_points(
    moments_df: DataFrame, keys: Sequence[str], n_measures: int
) -> DataFrame:
    """Generate rows of `measures` and `weight` that match each group's size, means and covariances.

    The points lie on both sides of the mean along each column of the covariance matrix's Cholesky
    factor, like the sigma points of Julier and Uhlmann (1997): at most two rows per measure.
    """
    indices = range(n_measures)
    cov_index = {
        pair: idx for idx, pair in enumerate(combinations_with_replacement(indices, 2))
    }

    def residual_cov_sql(i: int, j: int) -> str:
        explained_terms = (f"l{i}_{k} * l{j}_{k}" for k in range(j))
        return " - ".join([f"covariances[{cov_index[j, i]}]", *explained_terms])

    for j in indices:
        is_independent = f"{residual_cov_sql(j, j)} > {_VARIANCE_TOLERANCE} * covariances[{cov_index[j, j]}]"
        entries = {
            i: f"({residual_cov_sql(i, j)}) / sqrt({residual_cov_sql(j, j)})"
            for i in indices[j:]
        }
        moments_df = moments_df.withColumns(
            {
                f"l{i}_{j}": F.expr(f"if({is_independent}, {entry}, 0)")
                for i, entry in entries.items()
            }
        )
    cholesky_cols = (
        F.array(*(f"l{i}_{j}" if i >= j else F.lit(0.0) for i in indices))
        for j in indices
    )
    axes = F.filter(F.array(*cholesky_cols), lambda axis, j: (j == 0) | (axis[j] > 0))
    # Clamp to [min, max] so that rounding error cannot shift the mean of a constant measure.
    means = (
        F.expr(f"least(greatest(means[{i}], lows[{i}]), highs[{i}])") for i in indices
    )
    axes_df = moments_df.select(
        *keys, "size", F.array(*means).alias("means"), axes.alias("axes")
    )
    axes_df = axes_df.withColumns(
        {"n_axes": F.size("axes"), "axis": F.explode_outer("axes")}
    )
    measures_sql = ", ".join(
        f"means[{i}] + side * sqrt(n_axes) * axis[{i}]" for i in indices
    )
    return axes_df.withColumn("side", F.explode(F.lit([-1, 1]))).selectExpr(
        *keys, f"array({measures_sql}) AS measures", "size / (2 * n_axes) AS weight"
    )
