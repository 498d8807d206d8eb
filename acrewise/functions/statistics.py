"""Aggregate expressions. All support partial aggregation, so they suit skewed keys and streaming."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Whether a group holds different values; its variance can exceed 0 through rounding alone."""
    return F.min(value) < F.max(value)


def describe(value: Column) -> dict[str, Column]:
    """Return the mean, sample standard deviation, minimum and maximum of the non-null values."""
    return {
        "mean_value": F.avg(value),
        "stddev_value": F.stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return row count, RMSE, MAE and R2. R2 may be negative, and is null if `actual` is constant."""
    error = actual - predicted
    mse = F.avg(error * error)
    return {
        "n_rows": F.count("*"),
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": F.when(
            has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ),
    }
