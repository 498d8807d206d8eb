"""Per-group ridge regression on the numeric features.

Rows are aggregated to moments per group and split, and each group's normal equations are solved
with column expressions. No group has to fit in a single task, nothing is collected to the driver,
and the error metrics come from the same scan.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import alias_columns
from acrewise.ml.moments import moment_aggregates
from acrewise.ml.splits import SPLITS
from acrewise.schemas import Roles


def fit_ridge_by_group(
    df: DataFrame, roles: Roles, by: Sequence[str], reg: float, min_train_rows: int = 10
) -> DataFrame:
    """Fit one model per group and return its row counts, `intercept`, `coef_<feature>` and RMSEs.

    `df` must contain only usable rows and have a `split` column. The objective is that of `linear`
    without the L1 term, and `reg` must be positive. Groups with fewer than `min_train_rows`
    training rows are dropped.
    """
    n_features = len(roles.numeric)
    feature_indices = range(n_features)
    moments = F.struct(*alias_columns(moment_aggregates(roles.measures)))
    moments_df = (
        df.groupBy(*by, "split")
        .agg(moments.alias("moments"))
        .groupBy(*by)
        .agg(
            *(
                F.expr(f"first(moments) FILTER (WHERE split = '{s}') AS {s}")
                for s in SPLITS
            )
        )
        .where(F.col("train.size") >= min_train_rows)
    )
    solved_df = _solve_normal_equations(
        _with_normal_equations(moments_df, n_features, reg), n_features
    )
    fitted_df = _add(
        solved_df, {f"b{i}": f"a{i}_{n_features} / a{i}_{i}" for i in feature_indices}
    )
    dot_product = " + ".join(f"b{i} * train.means[{i}]" for i in feature_indices)
    fitted_df = _add(
        fitted_df, {"intercept": f"train.means[{n_features}] - ({dot_product})"}
    )
    return fitted_df.select(
        *by,
        F.col("train.size").alias("n_train"),
        F.zeroifnull("test.size").alias("n_test"),
        "intercept",
        *(F.col(f"b{i}").alias(f"coef_{name}") for i, name in enumerate(roles.numeric)),
        *(
            F.expr(_rmse_sql(split, n_features)).alias(f"{split}_rmse")
            for split in SPLITS
        ),
    )


def _with_normal_equations(
    moments_df: DataFrame, n_features: int, reg: float
) -> DataFrame:
    """Add the normal equations as `a<row>_<column>`; the last column is the right-hand side.

    A constant feature's equation reduces to `b = 0`, as do all equations if the target is constant.
    """
    target_idx = n_features
    ridge_factor = f"(1 + {reg!r}D / sqrt({_covariance_sql('train', target_idx, target_idx, n_features)}))"
    entries = {}
    for i, j in product(range(n_features), range(n_features + 1)):
        has_variance = " AND ".join(
            f"train.lows[{k}] < train.highs[{k}]" for k in {i, j, target_idx}
        )
        entry = _covariance_sql("train", i, j, n_features) + (
            f" * {ridge_factor}" if i == j else ""
        )
        entries[f"a{i}_{j}"] = f"if({has_variance}, {entry}, {int(i == j)})"
    return _add(moments_df, entries)


def _solve_normal_equations(equations_df: DataFrame, n_features: int) -> DataFrame:
    """Apply Gauss-Jordan elimination. The ridge penalty keeps every pivot positive."""
    for pivot in range(n_features):
        reduced = {
            f"a{i}_{j}": f"a{i}_{j} - a{i}_{pivot} / a{pivot}_{pivot} * a{pivot}_{j}"
            for i, j in product(range(n_features), range(pivot + 1, n_features + 1))
            if i != pivot
        }
        equations_df = _add(equations_df, reduced)
    return equations_df


def _rmse_sql(split: str, n_features: int) -> str:
    """Build the SQL expression for the RMSE on `split`.

    The residual is linear in the measures, so their moments determine its mean and variance.
    """
    weights = list(enumerate([*(f"b{i}" for i in range(n_features)), "-1"]))
    bias = " + ".join(f"{w} * {split}.means[{i}]" for i, w in weights)
    variance = " + ".join(
        f"{v} * {w} * {_covariance_sql(split, i, j, n_features)}"
        for (i, v), (j, w) in product(weights, weights)
    )
    return f"sqrt(pow(intercept + {bias}, 2) + greatest({variance}, 0))"


def _covariance_sql(split: str, i: int, j: int, n_features: int) -> str:
    pairs = list(combinations_with_replacement(range(n_features + 1), 2))
    return f"{split}.covariances[{pairs.index((min(i, j), max(i, j)))}]"


def _add(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
