"""Linear model training experiments: outlier trimming, backtesting and feature ablation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import named
from acrewise.functions.statistics import error_metrics
from acrewise.ml.linear import RIDGE, LinearTrainer, Penalty, FitSpec
from acrewise.ml.splits import HashSplitter, filter_usable_rows
from acrewise.operators.cleaning import drop_incomplete, select_required
from acrewise.operators.outliers import learn_bounds, passes_all, training_steps
from acrewise.schemas import Roles
from acrewise.sources.tables import create_local_dataframe
from acrewise.workspace import temporary_table

_OUTLIERS, _KEPT = 0, 1
_TEST, _TRAIN = 0, 1
_TRIMMING_VARIANTS = {"all": (_OUTLIERS, _KEPT), "trimmed": (_KEPT,)}


def trimming_effect(
    df: DataFrame, roles: Roles, splitter: HashSplitter, penalty: Penalty = RIDGE
) -> DataFrame:
    """Train with (`all`) and without (`trimmed`) outliers, and evaluate both on the full test set.

    A variant with no training rows has null error metrics.
    """
    # Materialize the training set: trimming scans it many times, and key hashing would dominate.
    with temporary_table(
        select_required(splitter.train(df), roles.required)
    ) as train_df:
        is_inlier = passes_all(learn_bounds(train_df, training_steps(roles)))
        trainer = LinearTrainer(
            train_df, roles, F.when(is_inlier, _KEPT).otherwise(_OUTLIERS)
        )

    scored_df, results = splitter.test(df), []
    for variant, parts in _TRIMMING_VARIANTS.items():
        if n_fitted := trainer.n_rows(parts):
            model = trainer.fit(parts, penalty)
            scored_df = model.transform(scored_df).withColumnRenamed(
                "prediction", variant
            )
        else:
            scored_df = scored_df.withColumn(variant, F.lit(None).cast("double"))
        metrics = error_metrics(named(roles.target), named(variant))
        results.append(
            F.struct(
                F.lit(variant).alias("variant"),
                F.lit(n_fitted).cast("bigint").alias("n_fitted"),
                metrics["n_rows"].alias("n_test"),
                metrics["rmse"].alias("test_rmse"),
                metrics["mae"].alias("test_mae"),
            )
        )
    return scored_df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def backtest(
    df: DataFrame, roles: Roles, period: str, penalty: Penalty = RIDGE
) -> DataFrame:
    """Run an expanding-window backtest over periods, such as years, with a single input scan.

    Each period is predicted by a model trained on all earlier ones, which avoids the temporal
    leakage of a random split. Returns one row per period after the first, with `n_fitted`,
    `n_rows`, `fitted_rmse` and `rmse`. `period` is an integer column; rows where it is null are
    dropped.
    """
    trainer = LinearTrainer(drop_incomplete(df, [period]), roles, part=named(period))
    periods = sorted(trainer.sizes)
    specs = [FitSpec(periods[:i], penalty) for i in range(1, len(periods))]
    results = []
    for test_period, spec, fit in zip(periods[1:], specs, trainer.run(specs)):
        row_counts = trainer.n_rows(spec.parts), trainer.n_rows([test_period])
        results.append(
            (test_period, *row_counts, fit.rmse(spec.parts), fit.rmse([test_period]))
        )
    schema = (
        "period int, n_fitted bigint, n_rows bigint, fitted_rmse double, rmse double"
    )
    return create_local_dataframe(df.sparkSession, results, schema).withColumnRenamed(
        "period", period
    )


def feature_ablation(
    df: DataFrame,
    roles: Roles,
    extra_features: Sequence[str],
    splitter: HashSplitter,
    penalty: Penalty = RIDGE,
) -> DataFrame:
    """Fit the `base` features, then drop each (`-name`) and add each of `extra_features` (`+name`).

    All fits share one scan and use only rows that are complete in every column, so their
    `test_rmse` values are comparable. `rmse_ratio` is `test_rmse` divided by that of `base`.
    """
    base = [*roles.numeric, *roles.categorical]
    feature_sets = {"base": base}
    feature_sets |= {f"-{column}": set(base) - {column} for column in base}
    feature_sets |= {f"+{column}": [*base, column] for column in extra_features}

    extended_roles = replace(roles, numeric=(*roles.numeric, *extra_features))
    part = F.when(F.col("split") == "train", _TRAIN).otherwise(_TEST)
    trainer = LinearTrainer(
        splitter.assign(filter_usable_rows(df, extended_roles)), extended_roles, part
    )
    fits = trainer.run(
        [FitSpec([_TRAIN], penalty, columns) for columns in feature_sets.values()]
    )
    test_rmses = {
        name: fit and fit.rmse([_TEST]) for name, fit in zip(feature_sets, fits)
    }
    row_counts = trainer.n_rows([_TRAIN]), trainer.n_rows([_TEST])
    results = [
        (
            name,
            *row_counts,
            rmse,
            rmse / test_rmses["base"] if test_rmses["base"] else None,
        )
        for name, rmse in test_rmses.items()
    ]
    schema = "feature_set string, n_train long, n_test long, test_rmse double, rmse_ratio double"
    return create_local_dataframe(df.sparkSession, results, schema)
