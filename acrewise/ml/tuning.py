"""Parallel execution of cross-validation fits and hyperparameter grid search results."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from acrewise.sources.tables import create_local_dataframe

# Per-fold RMSE for each parameter set; None if the validation or training split is empty.
type FoldErrors[Setting] = Mapping[Setting, Sequence[float | None]]

# Limit concurrency because each running fit holds its model in the driver JVM.
MAX_CONCURRENT_FITS = 8


def run_trials_in_parallel[Trial, Result](
    spark: SparkSession,
    run_trial: Callable[[Trial], Result],
    trials: Sequence[Trial],
    n_tasks: int = 1,
) -> list[Result]:
    """Run trials concurrently, since a single fit's small Spark jobs leave most cores idle.

    Given `n_tasks` tasks per job, the thread pool targets two tasks per core, since more would only
    compete for memory. At least two fits can overlap, cores permitting, so that one runs while the
    other is between jobs.
    """
    n_cores = spark.sparkContext.defaultParallelism
    target_concurrency = max(2, math.ceil(2 * n_cores / n_tasks))
    with ThreadPoolExecutor(
        min(MAX_CONCURRENT_FITS, n_cores, target_concurrency)
    ) as pool:
        # Wrap each trial separately: every thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), trial)
            for trial in trials
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def mean_rmse(fold_rmse: Sequence[float | None]) -> float | None:
    non_null_rmse = [rmse for rmse in fold_rmse if rmse is not None]
    return fmean(non_null_rmse) if non_null_rmse else None


def select_best_params[Setting](errors: FoldErrors[Setting]) -> Setting:
    """Return the parameter set with the lowest mean RMSE, breaking ties by ascending sort order."""
    return min(errors, key=lambda params: (mean_rmse(errors[params]) or 0.0, params))


@dataclass(frozen=True)
class TuningResult[Setting]:
    """Cross-validation errors, the best parameter set, and its model refit on all training data.

    Parameter sets are named tuples of numeric hyperparameters.
    """

    errors: FoldErrors[Setting]
    best: Setting
    model: PipelineModel

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter set, with per-fold RMSE, `mean_rmse` and `is_best`."""
        columns = [
            f"{name} {'int' if field_type is int else 'double'}"
            for name, field_type in type(self.best).__annotations__.items()
        ]
        columns += [
            f"rmse_fold{fold_index} double"
            for fold_index in range(len(self.errors[self.best]))
        ]
        rows = [
            (*params, *fold_rmse, mean_rmse(fold_rmse), params == self.best)
            for params, fold_rmse in self.errors.items()
        ]
        return create_local_dataframe(
            spark, rows, ", ".join([*columns, "mean_rmse double, is_best boolean"])
        )
