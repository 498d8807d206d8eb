"""Tests for linear models and dependent queries, checked against a brute-force fit and MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from acrewise import YIELD_ROLES, Roles
from acrewise.ml import experiments, linear
from acrewise.ml.intervals import with_prediction_intervals
from acrewise.ml.linear import Penalty
from acrewise.ml.moments import compute_group_moments, generate_sigma_points
from acrewise.ml.tuning import select_best_params
from acrewise.plans import models, steps, streams
from acrewise.plans.inputs import SPLITTER, read_labelled_rows
from acrewise.sources.tables import create_local_dataframe
from tests import brute_force
from tests.brute_force import group_rows, metrics
from tests.helpers import assert_same_rows, collect_column

TOLERANCE = 1e-7


class RidgeCase:
    """A dataset loaded into pandas, with reference predictions from a brute-force ridge fit."""

    def __init__(self, folder: str):
        self.folder = folder
        self.rows = brute_force.labelled_rows(folder)
        self.train, self.test = brute_force.split_train_test(self.rows)
        self.splits = {"train": self.train, "test": self.test}
        self.ridge = brute_force.fit(self.train)
        self.predictions = self.ridge.predict(self.rows)
        self.best = min(
            [(0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5)],
            key=lambda penalty: np.mean(brute_force.fold_errors(self.train, *penalty)),
        )
        self.tuned = brute_force.fit(self.train, *self.best)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def case(request):
    return RidgeCase(request.getfixturevalue(request.param))


def coefficient_rows(model: brute_force.ReferenceLinearModel) -> list[tuple]:
    return [("intercept", model.intercept), *model.coefficients.items()]


def prediction_rows(rows: pd.DataFrame, model: brute_force.ReferenceLinearModel):
    return zip(rows.doc_id, rows.split, rows["yield"], model.predict(rows))


def test_ridge_coefficients(spark, case):
    result = models.linear_coefficients(spark, case.folder)
    assert_same_rows(result, coefficient_rows(case.ridge), TOLERANCE)


def test_elastic_net_predictions_and_metrics(spark, case):
    model = brute_force.fit(case.train, reg=0.01, mix=0.1)
    result = models.linear_regression(spark, case.folder)
    assert_same_rows(result, prediction_rows(case.rows, model), TOLERANCE)

    scores = {
        split: metrics(rows, model.predict(rows)) for split, rows in case.splits.items()
    }
    for i, query in enumerate([steps.metric_rmse, steps.metric_mae, steps.metric_r2]):
        expected = [
            (split, len(case.splits[split]), scores[split][i]) for split in scores
        ]
        assert_same_rows(query(spark, case.folder), expected, TOLERANCE)
    train = scores["train"][0]
    test = scores["test"][0]
    assert_same_rows(
        steps.overfit_ratio(spark, case.folder), [(train, test, test / train)], 1e-7
    )


def test_cross_validation_rmse_per_penalty_and_fold(spark, case):
    errors = {
        (reg, l1_ratio): brute_force.fold_errors(case.train, reg, l1_ratio)
        for reg in (0.001, 0.01, 0.1)
        for l1_ratio in (0.0, 0.1, 0.5)
    }
    best = min(errors, key=lambda penalty: np.mean(errors[penalty]))
    expected = [(*p, *rmse, np.mean(rmse), p == best) for p, rmse in errors.items()]
    assert_same_rows(models.tune_linear(spark, case.folder), expected, TOLERANCE)


def test_tuned_model(spark, case):
    predictions = case.tuned.predict(case.rows)
    errors = [
        (s, len(r), metrics(r, predictions)[0], *case.best)
        for s, r in case.splits.items()
    ]
    assert_same_rows(models.train_and_evaluate(spark, case.folder), errors, TOLERANCE)

    scored = list(prediction_rows(case.rows, case.tuned))
    assert_same_rows(steps.predict(spark, case.folder), scored, TOLERANCE)
    held_out = [
        (key, *values, *case.best) for key, split, *values in scored if split == "test"
    ]
    assert_same_rows(models.predict_test_rows(spark, case.folder), held_out, TOLERANCE)
    assert_same_rows(
        steps.save_model(spark, case.folder), coefficient_rows(case.tuned), TOLERANCE
    )


def test_metrics_by_split(spark, case):
    scores = {
        split: metrics(rows, case.predictions) for split, rows in case.splits.items()
    }
    expected = [
        (
            split,
            len(case.splits[split]),
            *split_scores,
            split_scores[0] / scores["train"][0],
        )
        for split, split_scores in scores.items()
    ]
    assert_same_rows(models.regression_metrics(spark, case.folder), expected, TOLERANCE)


def test_errors_by_segment(spark, case):
    expected = [
        (*key, len(rows), rows["yield"].mean(), case.predictions[rows.index].mean())
        + metrics(rows, case.predictions)[:2]
        for key, rows in group_rows(case.test, "country", "crop")
    ]
    assert_same_rows(models.errors_by_segment(spark, case.folder), expected, TOLERANCE)


def test_worst_predictions(spark, case):
    result = (
        models.worst_predictions(spark, case.folder).orderBy("error_rank").collect()
    )
    errors = (case.test["yield"] - case.predictions[case.test.index]).abs()
    by_key = dict(zip(case.test.doc_id, errors))

    assert [row.error_rank for row in result] == list(range(1, 101))
    assert result == sorted(result, key=lambda row: (-row.abs_error, row.doc_id))
    assert [row.abs_error for row in result] == pytest.approx(
        errors.nlargest(100).tolist()
    )
    assert [row.abs_error for row in result] == pytest.approx(
        [by_key[r.doc_id] for r in result]
    )


def test_per_crop_models(spark, case):
    expected = []
    for (crop,), rows in group_rows(case.rows, "crop"):
        train, test = brute_force.split_train_test(rows)
        if len(train) >= 10:
            model = brute_force.fit(train, labels=[])
            errors = [
                metrics(r, model.predict(r))[0] if len(r) else None
                for r in (train, test)
            ]
            sizes = (len(train), len(test))
            expected.append(
                (crop, *sizes, model.intercept, *model.coefficients, *errors)
            )
    assert_same_rows(models.per_crop_models(spark, case.folder), expected, TOLERANCE)


def test_trimming_effect(spark, case):
    expected = [
        (variant, len(train), len(case.test))
        + metrics(case.test, brute_force.fit(train).predict(case.test))[:2]
        for variant, train in [
            ("all", case.train),
            ("trimmed", brute_force.trim_outliers(case.train)),
        ]
    ]
    assert_same_rows(models.trimming_effect(spark, case.folder), expected, TOLERANCE)


def test_trimmed_metrics_are_null_when_all_rows_are_trimmed(spark, awkward_dir):
    subzero_df = read_labelled_rows(spark, awkward_dir).withColumn(
        "temperature", F.lit(-5.0)
    )
    untrimmed, trimmed = experiments.trimming_effect(
        subzero_df, YIELD_ROLES, SPLITTER
    ).collect()
    assert untrimmed.test_rmse > 0
    assert trimmed == ("trimmed", 0, untrimmed.n_test, None, None)


def test_backtest_trains_on_prior_years(spark, case):
    expected = []
    for year in sorted(set(case.rows.crop_year.dropna()))[1:]:
        train, test = (
            case.rows[case.rows.crop_year < year],
            case.rows[case.rows.crop_year == year],
        )
        model = brute_force.fit(train)
        errors = (metrics(rows, model.predict(rows))[0] for rows in (train, test))
        expected.append((int(year), len(train), len(test), *errors))
    assert_same_rows(models.backtest_by_year(spark, case.folder), expected, TOLERANCE)


def test_prediction_intervals(spark, case):
    def get_residual_bounds(rows: pd.DataFrame) -> np.ndarray:
        tail_rank = (len(rows) + 1) // 20
        return np.sort(rows["yield"] - case.predictions[rows.index])[
            [tail_rank - 1, -tail_rank]
        ]

    by_crop = {
        crop: get_residual_bounds(rows)
        for (crop,), rows in group_rows(case.test, "crop")
        if len(rows) >= 20
    }
    overall = get_residual_bounds(case.test)
    requests = brute_force.read_scorable_requests(case.folder)
    scored = zip(requests.request_id, requests.crop, case.ridge.predict(requests))
    expected = [
        (key, y, *(y + by_crop.get(crop, overall)), crop in by_crop)
        for key, crop, y in scored
    ]
    assert {has_crop_bounds for *_, has_crop_bounds in expected} == {True, False}
    assert_same_rows(
        models.prediction_intervals(spark, case.folder), expected, TOLERANCE
    )


def test_small_group_intervals_have_90_percent_coverage(spark):
    def make_residuals(rows_per_group: int, seed: int):
        df = spark.range(0, 3000 * rows_per_group, numPartitions=4)
        return df.selectExpr(
            "id % 3000 AS crop", f"exp(randn({seed})) AS y", "0D AS prediction"
        )

    intervals = with_prediction_intervals(
        make_residuals(10, seed=100), make_residuals(20, seed=200), "y", by=["crop"]
    )
    coverage, all_use_group_bounds = intervals.selectExpr(
        "avg(int(y BETWEEN lower_bound AND upper_bound))", "every(own_range)"
    ).first()
    assert all_use_group_bounds and 0.895 < coverage < 0.915


def test_feature_ablation(spark, case):
    numeric_cols = [*brute_force.NUMERIC, "rainfall", "pesticide", "crop_year"]
    complete = case.rows[np.isfinite(case.rows[numeric_cols]).all(axis=1)]
    train, test = brute_force.split_train_test(complete)
    base = [*brute_force.NUMERIC, *brute_force.CATEGORICAL]
    feature_sets = {"base": base} | {
        f"+{name}": [*base, name] for name in numeric_cols[3:]
    }
    feature_sets |= {
        f"-{name}": [other for other in base if other != name] for name in base
    }
    errors = {}
    for name, columns in feature_sets.items():
        numeric = [column for column in columns if column in numeric_cols]
        model = brute_force.fit(
            train, labels=set(columns) - set(numeric), numeric=numeric
        )
        errors[name] = metrics(test, model.predict(test))[0]
    expected = [
        (name, len(train), len(test), e, e / errors["base"])
        for name, e in errors.items()
    ]
    assert_same_rows(models.feature_ablation(spark, case.folder), expected, TOLERANCE)


def test_ablation_metrics_are_null_for_empty_input(spark, empty_dir):
    rows = models.feature_ablation(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, 0, None, None)] * 9


@pytest.mark.parametrize(
    "query", [models.score_with_saved_model, streams.stream_score_requests]
)
def test_saved_model_scores_each_request_once(spark, case, query):
    requests = brute_force.read_scorable_requests(case.folder)
    expected = zip(requests.request_id, case.ridge.predict(requests))
    assert_same_rows(query(spark, case.folder), expected, TOLERANCE)


def test_streaming_error_metrics_by_year(spark, case):
    expected = [
        (int(year), len(rows), *metrics(rows, case.predictions))
        for (year,), rows in group_rows(
            case.test.dropna(subset="crop_year"), "crop_year"
        )
    ]
    assert_same_rows(
        streams.stream_error_monitor(spark, case.folder), expected, TOLERANCE
    )


@pytest.mark.parametrize(
    ("n_labels", "penalty"),
    [(100, linear.ELASTIC_NET), (3000, linear.ELASTIC_NET), (5000, linear.RIDGE)],
)
def test_fit_minimizes_loss_with_high_cardinality_categories(spark, n_labels, penalty):
    assert_fits_minimize_loss(spark, 4 * n_labels, n_labels, [penalty], seed=0)


def test_non_convergence_is_logged(spark, data_dir, monkeypatch, reports):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 5)
    models.linear_regression(spark, data_dir)
    assert "did not converge" in reports.text


def test_sigma_points_preserve_group_moments(spark):
    values = np.random.default_rng(0).lognormal(size=(300, 2))
    values = np.column_stack(
        [values[:, 0], np.full(300, 0.1), 2 * values[:, 0], values[:, 1]]
    )
    group_ids = np.repeat([0, 1, 2], [1, 2, 297])
    df = spark.createDataFrame(
        pd.DataFrame(values, columns=list("abcd")).assign(cell=group_ids)
    )
    result = generate_sigma_points(
        compute_group_moments(df, [F.col("cell")], "abcd"), ["cell"], 4
    ).toPandas()
    assert result.cell.value_counts().sort_index().tolist() == [2, 2, 4]
    for group_id, group in result.groupby("cell"):
        points = np.stack(group.measures)
        samples = values[group_ids == group_id]
        assert group.weight.sum() == len(samples)
        assert np.average(points, 0, group.weight) == pytest.approx(
            samples.mean(axis=0)
        )
        covariance = np.cov(points.T, aweights=group.weight, ddof=0)
        assert covariance == pytest.approx(np.cov(samples.T, ddof=0))


def test_held_out_rows_do_not_leak_into_training(spark, awkward_dir):
    df = read_labelled_rows(spark, awkward_dir)
    corrupted_df = SPLITTER.test(df).withColumns(
        {"yield": F.lit(1e6), "crop": F.lit("Spoiled")}
    )
    tables = [df, SPLITTER.train(df).drop("fold").unionByName(corrupted_df)]
    first, second = (
        linear.tune_linear(table, YIELD_ROLES, SPLITTER) for table in tables
    )
    assert_same_rows(first.table(spark), second.table(spark))
    assert_same_rows(
        *(t.model.stages[0].coefficients(spark) for t in (first, second)), TOLERANCE
    )


@pytest.mark.parametrize(
    "roles",
    [
        Roles(("x.1",), (), "y", "id"),
        Roles((), ("code",), "y", "id"),
        Roles(("x.1",), ("code", "parity", "all"), "y", "id"),
    ],
)
def test_fit_supports_custom_column_roles(spark, roles):
    df = spark.range(60).selectExpr(
        "id",
        "id % 3 AS code",
        "id % 2 = 0 AS parity",
        "'same' AS all",
        "id % 3 * 1e0 AS `x.1`",
    )
    df = df.withColumn("y", F.expr("1e9 + 2 * `x.1`"))
    scored = linear.fit_linear(df, roles, Penalty(0.0, 0.0)).transform(df)
    assert collect_column(scored, "prediction") == pytest.approx(
        collect_column(scored, "y"), abs=1e-4
    )


def test_fit_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows"):
        models.tune_linear(spark, empty_dir)


def test_select_best_params_breaks_ties_by_lowest_penalty():
    errors = {
        Penalty(0.1, 0.0): [1.0],
        Penalty(0.01, 0.5): [1.0],
        Penalty(0.001, 0.0): [2.0],
    }
    assert select_best_params(errors) == Penalty(0.01, 0.5)


@pytest.mark.parametrize("n_rows", [5, 30, 500])
@pytest.mark.parametrize("seed", range(3))
def test_solution_satisfies_optimality_conditions(spark, n_rows, seed):
    grid = linear.build_penalty_grid([1e-5, 0.001, 0.1, 10.0], [0.0, 0.1, 0.5, 1.0])
    assert_fits_minimize_loss(spark, n_rows, 12, grid, seed)


def assert_fits_minimize_loss(
    spark, n_rows: int, n_labels: int, penalties, seed: int
) -> None:
    rng = np.random.default_rng(seed)
    labels, codes = np.unique(
        rng.integers(0, n_labels, n_rows).astype(str), return_inverse=True
    )
    x = rng.lognormal(0, 2, (n_rows, 3))
    y = (
        x @ rng.normal(size=3)
        + rng.normal(size=len(labels))[codes]
        + rng.normal(size=n_rows)
    )
    rows = zip(*x.T.tolist(), labels[codes].tolist(), y.tolist())
    df = create_local_dataframe(
        spark, rows, "a double, b double, c double, label string, y double"
    )
    trainer = linear.LinearTrainer(
        df, Roles(("a", "b", "c"), ("label",), "y", "id"), F.lit(0)
    )
    frequencies = np.bincount(codes) / n_rows
    stddevs = np.append(x.std(axis=0), np.sqrt(frequencies * (1 - frequencies)))

    for (reg, l1_ratio), fit in zip(
        penalties, trainer.run([linear.FitSpec([0], p) for p in penalties])
    ):
        intercept, weights = fit.model.stages[-1].terms()
        coef = np.array(
            [*(weights[c, None] for c in "abc"), *(weights["label", v] for v in labels)]
        )
        residuals = y - intercept - x @ coef[:3] - coef[3:][codes]
        scaled_coef = coef * stddevs
        neg_loss_grad = (
            np.append(x.T @ residuals, np.bincount(codes, residuals)) / stddevs / n_rows
        )
        neg_grad = neg_loss_grad - reg * (1 - l1_ratio) * scaled_coef / y.std()
        tol = 1e-6 * y.std()
        assert abs(residuals.mean()) < tol
        is_minimum = np.all(np.abs(neg_grad) <= reg * l1_ratio + tol)
        is_minimum &= neg_grad[scaled_coef != 0] == pytest.approx(
            reg * l1_ratio * np.sign(scaled_coef[scaled_coef != 0]), abs=tol
        )
        assert fit.converged == is_minimum
        # MLlib may not converge for a pure lasso penalty far weaker than any this library uses.
        assert is_minimum or (reg, l1_ratio) == (1e-5, 1.0)
