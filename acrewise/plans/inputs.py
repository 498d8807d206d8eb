"""Shared inputs for the feature, model and streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from acrewise.ml.linear import RIDGE, fit_linear
from acrewise.ml.splits import HashSplitter, filter_usable_rows
from acrewise.ml.storage import save_model
from acrewise.schemas import YIELD_ROLES
from acrewise.sources.tables import read_table

SPLITTER = HashSplitter(YIELD_ROLES.key)


def read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of `crop_data` that are valid for training or evaluating a yield model."""
    return filter_usable_rows(read_table(spark, data_dir, "crop_data"), YIELD_ROLES)


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request ID and feature columns from `yield_requests` and deduplicate the rows."""
    requests = read_table(spark, data_dir, "yield_requests")
    return requests.select(
        "request_id", *YIELD_ROLES.numeric, *YIELD_ROLES.categorical
    ).distinct()


def save_ridge_model(
    spark: SparkSession, data_dir: str, path: str, overwrite: bool = False
) -> None:
    """Fit the ridge model on the training set and save it."""
    model = fit_linear(
        SPLITTER.train(read_labelled_rows(spark, data_dir)), YIELD_ROLES, RIDGE
    )
    save_model(spark, model, path, overwrite)
