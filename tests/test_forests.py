"""Tests for random forest accuracy on held-out rows, reproducibility and hyperparameter tuning."""

import os

import numpy as np
import pytest

from acrewise import YIELD_ROLES
from acrewise.plans import models, steps
from acrewise.plans.inputs import read_labelled_rows
from acrewise.sources.tables import read_table
from tests import brute_force
from tests.helpers import collect_column


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_forest_outperforms_crop_mean_baseline(spark, data_dir):
    labelled_pdf = brute_force.labelled_rows(data_dir).set_index("doc_id")
    train, test = brute_force.split_train_test(labelled_pdf)
    result_pdf = models.random_forest(spark, data_dir).toPandas().set_index("doc_id")

    assert (
        result_pdf[["split", "yield"]]
        .sort_index()
        .equals(labelled_pdf[["split", "yield"]].sort_index())
    )
    assert result_pdf.prediction.between(
        train["yield"].min(), train["yield"].max()
    ).all()
    for eval_split in (train, test):
        rmse = brute_force.metrics(eval_split, result_pdf.prediction)[0]
        assert rmse < brute_force.crop_mean_rmse(train, eval_split)


def test_importances_cover_all_features(spark, small_dir):
    ranking_df = models.forest_feature_importance(spark, small_dir).orderBy(
        "importance_rank"
    )
    assert set(collect_column(ranking_df, "column_name")) == {
        *YIELD_ROLES.numeric,
        *YIELD_ROLES.categorical,
    }
    importances = collect_column(ranking_df, "importance")
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_tuning_covers_param_grid_and_is_competitive_with_crop_mean_baseline(
    spark, small_dir
):
    train, _ = brute_force.split_train_test(brute_force.labelled_rows(small_dir))
    cv_splits = [
        (train[train.fold != fold], train[train.fold == fold]) for fold in range(3)
    ]
    baseline_rmse = np.mean([brute_force.crop_mean_rmse(*split) for split in cv_splits])
    result = sorted(
        models.tune_forest(spark, small_dir).collect(), key=lambda row: row.mean_rmse
    )

    assert sorted(row[:2] for row in result) == [
        (n, d) for n in (30, 50, 100) for d in (5, 10, 15)
    ]
    assert [row.mean_rmse for row in result] == pytest.approx(
        [np.mean(r[2:5]) for r in result]
    )
    assert [row.is_best for row in result] == [True] + [False] * 8
    assert result[0].mean_rmse <= 1.1 * baseline_rmse


def test_preset_model_families_are_ranked_by_test_rmse(spark, small_dir):
    result_df = steps.select_best_model(spark, small_dir).orderBy("test_rmse")
    assert collect_column(result_df, "is_best") == [True, False]
