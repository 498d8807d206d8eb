"""Training and tuning of elastic-net models on numeric and one-hot encoded categorical features.

A single scan compresses the table to a few weighted rows per label combination (see `design`),
which stay in Spark. Regardless of data size, every fit runs MLlib's `LinearRegression` on those
rows. It minimizes

    MSE / 2 + reg * sum(mix * |u| + (1 - mix) * u**2 / (2 * sd(target)))

with an unpenalized intercept, where u is a coefficient times the standard deviation of its feature.
"""

import math
from collections.abc import Collection, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.ml.design import Design, Residuals
from acrewise.ml.splits import EmptyTrainingSetError, HashSplitter
from acrewise.ml.tuning import TuningResult, select_best_params, run_trials_in_parallel
from acrewise.reporting import log
from acrewise.schemas import Roles


class Penalty(NamedTuple):
    """Regularization strength (`reg`) and L1 ratio (`mix`: 0 is ridge, 1 is lasso)."""

    reg: float
    mix: float


def build_penalty_grid(
    regs: Sequence[float], mixes: Sequence[float]
) -> tuple[Penalty, ...]:
    return tuple(Penalty(reg, mix) for reg, mix in product(regs, mixes))


RIDGE = Penalty(reg=0.01, mix=0.0)
ELASTIC_NET = Penalty(reg=0.01, mix=0.1)
QUICK_PENALTY_GRID = build_penalty_grid(regs=(0.01, 0.1), mixes=(0.0, 0.5))
FULL_PENALTY_GRID = build_penalty_grid(regs=(0.001, 0.01, 0.1), mixes=(0.0, 0.1, 0.5))

# MLlib iterates until the objective stops decreasing, which takes at most a few thousand iterations
# for the penalties above. Regardless of why it stops, a warning is logged if the final gradient
# exceeds GRADIENT_TOLERANCE times the target's standard deviation.
MAX_ITERATIONS = 1_000_000
GRADIENT_TOLERANCE = 1e-6


class FitSpec(NamedTuple):
    """Settings for one fit: the training parts, penalty and feature columns (None for all)."""

    parts: Collection[int]
    penalty: Penalty
    columns: Collection[str] | None = None


class FitResult(NamedTuple):
    """A fitted model with the row count and sum of squared errors of each part, held out or not."""

    model: PipelineModel
    converged: bool
    sizes: dict[int, int]
    squared_errors: dict[int, float]

    def rmse(self, parts: Collection[int]) -> float | None:
        """Return the RMSE on `parts`, or None if they have no rows."""
        n_rows = sum(self.sizes.get(part, 0) for part in parts)
        sse = sum(self.squared_errors.get(part, 0.0) for part in parts)
        return math.sqrt(sse / n_rows) if n_rows else None


class LinearTrainer:
    """Fits models on a subset of a table's numbered parts, such as folds, and evaluates on all.

    Each model's labels and feature scales are learned from its training parts only.

    Attributes:
        sizes: The row count of each non-empty part.
    """

    def __init__(self, rows: DataFrame, roles: Roles, part: Column):
        """Scan usable `rows` once. `part` assigns each row a low-cardinality integer ID."""
        self._design = Design(rows, roles, part)
        self.sizes = self._design.sizes

    def n_rows(self, parts: Collection[int]) -> int:
        return sum(self.sizes.get(part, 0) for part in parts)

    def fit(self, parts: Collection[int], penalty: Penalty) -> PipelineModel:
        [fit] = self.run([FitSpec(parts, penalty)])
        if fit is None:
            raise EmptyTrainingSetError
        return fit.model

    def run(self, specs: Sequence[FitSpec]) -> list[FitResult | None]:
        """Fit `specs` in parallel and evaluate them in one pass.

        A spec with no training rows yields None.
        """
        design = self._design
        nonempty_specs = [spec for spec in specs if self.n_rows(spec.parts)]
        solutions = run_trials_in_parallel(design.spark, self._solve, nonempty_specs)
        residuals = design.residuals(solutions, [spec.parts for spec in nonempty_specs])
        fits = map(self._as_fit, nonempty_specs, solutions, residuals)
        return [next(fits) if self.n_rows(spec.parts) else None for spec in specs]

    def fold_errors(
        self, folds: Collection[int], grid: Sequence[Penalty]
    ) -> dict[Penalty, list[float | None]]:
        """Return each penalty's validation RMSE per fold, training on the remaining folds."""
        errors = {penalty: [] for penalty in grid}
        pairs = list(product(errors, folds))
        fits = self.run(
            [FitSpec(set(folds) - {fold}, penalty) for penalty, fold in pairs]
        )
        for (penalty, fold), fit in zip(pairs, fits):
            errors[penalty].append(fit and fit.rmse([fold]))
        return errors

    def cross_validate(
        self, folds: Collection[int], grid: Sequence[Penalty]
    ) -> TuningResult[Penalty]:
        """Cross-validate `grid` with `fold_errors`, then refit the best penalty on all folds."""
        errors = self.fold_errors(folds, grid)
        best_penalty = select_best_params(errors)
        return TuningResult(errors, best_penalty, self.fit(folds, best_penalty))

    def _as_fit(
        self, spec: FitSpec, solution: np.ndarray, residuals: Residuals
    ) -> FitResult:
        (reg, mix), stddevs = spec.penalty, self._design.moments(spec.parts)[1]
        is_active = (
            (stddevs[:-1] > 0) & (stddevs[-1] > 0) & self._design.slots_of(spec.columns)
        )
        scales = stddevs[:-1][is_active]
        u = solution[:-1][is_active] * scales
        neg_loss_grad = residuals.by_slot[is_active] / scales / self.n_rows(spec.parts)
        neg_grad = neg_loss_grad - reg * (1 - mix) * u / stddevs[-1]
        kkt_violation = np.where(
            u == 0,
            np.abs(neg_grad) - reg * mix,
            np.abs(neg_grad - reg * mix * np.sign(u)),
        )
        converged = bool((kkt_violation <= GRADIENT_TOLERANCE * stddevs[-1]).all())
        if not converged:
            log.warning(
                "The fit with %s did not converge: slope %.2g",
                spec.penalty,
                kkt_violation.max(),
            )
        model = self._design.model(spec.parts, solution)
        return FitResult(model, converged, self.sizes, residuals.squares)

    def _solve(self, spec: FitSpec) -> np.ndarray:
        """Return one coefficient per slot of the design matrix, followed by the intercept."""
        design, (reg, mix) = self._design, spec.penalty
        means, stddevs = design.moments(spec.parts)
        is_active = (stddevs[:-1] > 0) & design.slots_of(spec.columns)
        if not (stddevs[-1] and is_active.any()):
            return np.append(np.zeros(len(is_active)), means[-1])
        train_df = design.rows_of(spec.parts)
        is_zero = (stddevs[:-1] == 0) & (means[:-1] == 0)
        solution = _fit_coefficients(train_df, spec.penalty, is_active | is_zero)
        if not (reg and 0 < mix < 1):
            return solution

        # One-hot features are nearly collinear, so the L1 solver finds the coefficients' signs but
        # only their first few digits. With the signs fixed, the penalty is equivalent to a ridge
        # penalty with shifted centers, so a ridge fit on a correspondingly shifted target is exact.
        signs = np.sign(solution[:-1])
        shift = np.append(
            signs
            * mix
            / (1 - mix)
            * stddevs[-1]
            / np.where(is_active, stddevs[:-1], 1),
            0,
        )
        shifted_df = train_df.withColumn(
            "target", F.col("target") + design.prediction(shift)
        )
        deviation = F.col("target") - float(means[-1] + means @ shift)
        variance = shifted_df.agg(
            F.sum(deviation**2 * F.col("weight")) / F.sum("weight")
        ).first()[0]
        if not (signs.any() and variance):
            return solution
        ridge = Penalty(reg * (1 - mix) * math.sqrt(variance) / stddevs[-1], 0.0)
        exact_solution = _fit_coefficients(shifted_df, ridge, signs != 0) - shift
        return (
            exact_solution
            if np.array_equal(np.sign(exact_solution[:-1]), signs)
            else solution
        )


def fit_linear(
    rows: DataFrame, roles: Roles, penalty: Penalty = RIDGE
) -> PipelineModel:
    """Fit one model on usable `rows`."""
    return LinearTrainer(rows, roles, part=F.lit(0)).fit([0], penalty)


def tune_linear(
    rows: DataFrame,
    roles: Roles,
    splitter: HashSplitter,
    grid: Sequence[Penalty] = FULL_PENALTY_GRID,
) -> TuningResult[Penalty]:
    """Cross-validate `grid` on the training split of usable `rows`, and refit the best penalty."""
    trainer = LinearTrainer(splitter.train(rows), roles, part=F.col("fold"))
    return trainer.cross_validate(splitter.folds, grid)


def _fit_coefficients(
    rows: DataFrame, penalty: Penalty, slots: np.ndarray
) -> np.ndarray:
    """Fit coefficients and an intercept with MLlib, zeroing features outside the `slots` mask."""
    regression = LinearRegression(
        labelCol="target",
        weightCol="weight",
        regParam=penalty.reg,
        elasticNetParam=penalty.mix,
        maxIter=MAX_ITERATIONS,
        tol=0.0,
    )
    if not slots.all():
        mask = ElementwiseProduct(
            scalingVec=slots * 1.0, inputCol="features", outputCol="chosen"
        )
        rows = mask.transform(rows)
        regression = regression.setFeaturesCol("chosen")
    model = regression.fit(rows)
    return np.append(model.coefficients.toArray(), model.intercept)
