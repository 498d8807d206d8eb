"""Queries that fit, tune and evaluate yield models on `crop_data`.

The test set is always held out from fitting and tuning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.filesystem import require_path_absent
from acrewise.jobs.train import compare_families, promote_if_better, train_linear_model
from acrewise.ml import evaluation, experiments, forest, linear
from acrewise.ml.baselines import compare_baselines
from acrewise.ml.grouped_ridge import fit_ridge_by_group
from acrewise.ml.intervals import with_prediction_intervals
from acrewise.ml.scoring import predict
from acrewise.ml.storage import load_model, load_tuning, save_model
from acrewise.plans.inputs import (
    SPLITTER,
    read_distinct_requests,
    read_labelled_rows,
    save_ridge_model,
)
from acrewise.schemas import YIELD_ROLES
from acrewise.sources.tables import read_table
from acrewise.workspace import scratch_path

_KEY = YIELD_ROLES.key
_TARGET = YIELD_ROLES.target
_LABELS = YIELD_ROLES.categorical


def train_and_evaluate(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the main job: profile the table, tune and save a linear model, and return its metrics."""
    df = read_table(spark, data_dir, "crop_data")
    return train_linear_model(df, model_path or scratch_path(spark, "model"))


def compare_models(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tune and evaluate linear and random forest models without outliers, and save the best."""
    df = read_table(spark, data_dir, "crop_data")
    return compare_families(df, model_path or scratch_path(spark, "model"))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net model with the preset penalty and score the training and test sets."""
    df = read_labelled_rows(spark, data_dir)
    model = linear.fit_linear(SPLITTER.train(df), YIELD_ROLES, linear.ELASTIC_NET)
    return model.transform(SPLITTER.assign(df)).select(
        _KEY, "split", _TARGET, "prediction"
    )


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's coefficient for each measure, country and crop."""
    model = linear.fit_linear(
        SPLITTER.train(read_labelled_rows(spark, data_dir)), YIELD_ROLES
    )
    return model.stages[-1].coefficients(spark)


def tune_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all nine penalty settings and return each one's error per fold."""
    return linear.tune_linear(
        read_labelled_rows(spark, data_dir), YIELD_ROLES, SPLITTER
    ).table(spark)


def predict_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the tuned linear model and return actual and predicted yields."""
    df = read_labelled_rows(spark, data_dir)
    tuning = linear.tune_linear(df, YIELD_ROLES, SPLITTER, linear.QUICK_PENALTY_GRID)
    predictions = tuning.model.transform(SPLITTER.test(df)).select(
        _KEY, _TARGET, "prediction"
    )
    return predictions.withColumns(
        {"reg": F.lit(tuning.best.reg), "mix": F.lit(tuning.best.mix)}
    )


def per_crop_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model for each crop, since crops respond differently to temperature and area."""
    df = SPLITTER.assign(read_labelled_rows(spark, data_dir))
    return fit_ridge_by_group(df, YIELD_ROLES, by=["crop"], reg=linear.RIDGE.reg)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ridge model on both splits by RMSE, MAE, R2 and overfitting ratio."""
    df = read_labelled_rows(spark, data_dir)
    model = linear.fit_linear(SPLITTER.train(df), YIELD_ROLES)
    return evaluation.metrics_by_split(model.transform(SPLITTER.assign(df)), _TARGET)


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ridge model's test error for each combination of country and crop."""
    return evaluation.errors_by_segment(
        _score_test_rows_with_ridge(spark, data_dir), _TARGET, _LABELS
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 test rows with the largest absolute ridge model error; many are bad records."""
    worst_df = evaluation.worst_predictions(
        _score_test_rows_with_ridge(spark, data_dir), _TARGET, _KEY
    )
    return worst_df.select(
        _KEY, "error_rank", *_LABELS, _TARGET, "prediction", "abs_error"
    )


def trimming_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with and without outliers on the same untrimmed test set."""
    return experiments.trimming_effect(
        read_labelled_rows(spark, data_dir), YIELD_ROLES, SPLITTER
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate forecast error by predicting each harvest year from the preceding years."""
    return experiments.backtest(
        read_labelled_rows(spark, data_dir), YIELD_ROLES, period="crop_year"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without each feature and with each unused one, to see which are worth collecting."""
    df = read_table(spark, data_dir, "crop_data")
    unused_cols = ["rainfall", "pesticide", "crop_year"]
    return experiments.feature_ablation(df, YIELD_ROLES, unused_cols, SPLITTER)


def select_best_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean-yield baselines: global, per crop, and per country and crop."""
    df = read_labelled_rows(spark, data_dir)
    return compare_baselines(df, _TARGET, SPLITTER, ["crop", "country"]).drop(
        "n_train", "n_test"
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the ridge model, reload it, and score each request using only the reloaded model."""
    model_path = model_path or scratch_path(spark, "model")
    save_ridge_model(spark, data_dir, model_path, overwrite)
    predictions = load_model(model_path).transform(
        read_distinct_requests(spark, data_dir)
    )
    return predictions.select("request_id", "prediction")


def saved_model_tuning(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the tuned linear model and load its tuning results back from the saved model."""
    model_path = model_path or scratch_path(spark, "model")
    df = read_labelled_rows(spark, data_dir)
    tuning = linear.tune_linear(df, YIELD_ROLES, SPLITTER, linear.QUICK_PENALTY_GRID)
    save_model(spark, tuning, model_path, overwrite)
    return load_tuning(spark, model_path).select("reg", "mix", "mean_rmse", "is_best")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Retrain on all years and promote the model only if it has lower error than the current one.

    The current model is trained without the latest harvest year and is first saved to
    `model_path`, which must not exist.
    """
    model_path = model_path or scratch_path(spark, "model")
    require_path_absent(spark, model_path)
    train_df = SPLITTER.train(read_labelled_rows(spark, data_dir))
    year = F.col("crop_year")
    counts_by_year = dict(train_df.groupBy(year).count().collect())
    latest_year = max(counts_by_year.keys() - {None}, default=0)
    if n_prior := sum(counts_by_year.values()) - counts_by_year.get(latest_year, 0):
        prior_df = train_df.where(~year.eqNullSafe(latest_year))
        save_model(spark, linear.fit_linear(prior_df, YIELD_ROLES), model_path)
    result_df = promote_if_better(read_table(spark, data_dir, "crop_data"), model_path)
    n_fitted = F.when(F.col("model_name") == "current", n_prior).otherwise(
        F.col("n_train")
    )
    return result_df.withColumn("n_train", n_fitted).withColumnRenamed(
        "n_train", "n_fitted"
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request and add a 90% prediction interval, calibrated per crop."""
    df = read_labelled_rows(spark, data_dir)
    model = linear.fit_linear(SPLITTER.train(df), YIELD_ROLES)
    predictions = predict(model, read_distinct_requests(spark, data_dir))
    intervals = with_prediction_intervals(
        predictions, predict(model, SPLITTER.test(df)), _TARGET, by=["crop"]
    )
    return intervals.select(
        "request_id", "prediction", "lower_bound", "upper_bound", "own_range"
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 50 trees and depth 10, and score the training and test sets."""
    df = read_labelled_rows(spark, data_dir)
    model = forest.fit_forest(SPLITTER.train(df), YIELD_ROLES)
    return predict(model, SPLITTER.assign(df)).select(
        _KEY, "split", _TARGET, "prediction"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank production, area, temperature, country and crop by random forest feature importance."""
    model = forest.fit_forest(
        SPLITTER.train(read_labelled_rows(spark, data_dir)), YIELD_ROLES
    )
    return forest.feature_importance(spark, model)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all nine random forest sizes and return each one's error per fold."""
    return forest.tune_forest(
        read_labelled_rows(spark, data_dir), YIELD_ROLES, SPLITTER
    ).table(spark)


def _score_test_rows_with_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_labelled_rows(spark, data_dir)
    return linear.fit_linear(SPLITTER.train(df), YIELD_ROLES).transform(
        SPLITTER.test(df)
    )
