"""Queries that run individual job steps on a full table, to inspect each step in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.functions import delimited
from acrewise.jobs.normalize import read_records, write_records
from acrewise.ml import evaluation, storage
from acrewise.ml.features import FeatureEncoder
from acrewise.ml.forest import fit_forest
from acrewise.ml.linear import ELASTIC_NET, QUICK_PENALTY_GRID, fit_linear, tune_linear
from acrewise.operators import cleaning, ordering, profiling, records
from acrewise.operators.side_tables import RAINFALL_TEXT_COLUMN
from acrewise.plans.inputs import SPLITTER, read_labelled_rows
from acrewise.plans.models import linear_regression
from acrewise.reporting import log
from acrewise.schemas import YIELD_ROLES
from acrewise.sources.collection import DocumentCollection
from acrewise.sources.csv import read_written_csv, write_csv
from acrewise.sources.tables import read_table
from acrewise.workspace import scratch_path

_KEY = YIELD_ROLES.key
_TARGET = YIELD_ROLES.target


def skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each input file's first line if it is a header."""
    return records.skip_headers(_lines(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each input line into fields, dropping trailing empty fields."""
    fields = delimited.split_fields(F.col("line_text"))
    return _lines(spark, data_dir).withColumn("fields", fields).drop("line_text")


def field_count_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the input lines that have exactly nine fields."""
    return records.split_valid_lines(_lines(spark, data_dir)).drop("fields")


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into trimmed fields, preserving blank values."""
    return records.parse_records(_lines(spark, data_dir))


def blank_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed records with blank measures defaulted to 0."""
    return records.normalize(_lines(spark, data_dir))


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite key and concatenated value used to sort each normalised record."""
    keyed_df = records.with_key_and_value(blank_to_default(spark, data_dir))
    return keyed_df.select("file_name", "line_no", "record_key", "record_value")


def text_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the normalised records as sorted text files and read them back."""
    output = output or scratch_path(spark, "records")
    write_records(blank_to_default(spark, data_dir), output)
    return read_records(spark, output)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the rainfall table with null, leaving other strings unchanged."""
    return cleaning.missing_to_null(
        read_table(spark, data_dir, "rainfall_readings"), markers=[""]
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rainfall strings as numbers, returning null for unparseable values."""
    rainfall = read_table(spark, data_dir, "rainfall_readings")
    return cleaning.coerce_numeric(rainfall, [RAINFALL_TEXT_COLUMN])


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing pesticide amounts with the mean."""
    return cleaning.impute_mean(
        read_table(spark, data_dir, "pesticide_use"), ["use_value"]
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the imputed pesticide amounts to integers."""
    return cleaning.cast_integer(impute_mean(spark, data_dir), ["use_value"])


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five temperature readings."""
    return ordering.head(read_table(spark, data_dir, "temperature_readings"), "row_id")


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the last five temperature readings, where late-arriving rows appear."""
    return ordering.tail(read_table(spark, data_dir, "temperature_readings"), "row_id")


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pesticide table as CSV with a header and read it back."""
    output = output or scratch_path(spark, "export")
    pesticides = read_table(spark, data_dir, "pesticide_use")
    write_csv(pesticides, output)
    return read_written_csv(spark, output, pesticides.schema)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of `crop_data`."""
    return _read_crop_data(spark, data_dir).agg(F.count("*").alias("n_rows"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs separately for each column."""
    return profiling.count_nulls(_read_crop_data(spark, data_dir).drop(_KEY))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's position, type and count of non-missing values."""
    return profiling.count_missing(
        _read_crop_data(spark, data_dir).drop(_KEY), markers=()
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of `crop_data`."""
    return cleaning.select_numeric(_read_crop_data(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's count, mean, standard deviation, minimum and maximum."""
    profile = profiling.profile(select_numeric(spark, data_dir).drop(_KEY))
    return profile.drop("type_name", "n_rows", "n_null", "n_nan")


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the key, feature and yield columns exist, then select them."""
    return cleaning.select_required(
        _read_crop_data(spark, data_dir), [_KEY, *YIELD_ROLES.required]
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing value in any column, as the load job does."""
    return cleaning.drop_incomplete(_read_crop_data(spark, data_dir))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing feature or yield, allowing missing values in other columns."""
    return cleaning.drop_incomplete(
        _read_crop_data(spark, data_dir), YIELD_ROLES.required
    )


def positive_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows whose numeric features and yield are all positive."""
    return cleaning.filter_positive(
        _read_crop_data(spark, data_dir), YIELD_ROLES.measures
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every numeric column except the key to double, as the models require."""
    df = _read_crop_data(spark, data_dir)
    return cleaning.cast_double(df, cleaning.numeric_columns(df.drop(_KEY)))


def collection_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite a folder-backed JSON collection with the complete rows and read them back."""
    collection = DocumentCollection.folder(output or scratch_path(spark, "collection"))
    df = drop_incomplete(spark, data_dir)
    log.info("Inserted %d documents", collection.replace(df))
    return collection.read(spark, df.schema)


def encode_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit feature encoding and scaling on the training set and apply both to the test set."""
    df = read_labelled_rows(spark, data_dir)
    fitted_encoder = FeatureEncoder(YIELD_ROLES, scale=True).fit(SPLITTER.train(df))
    return fitted_encoder.with_dense_features(SPLITTER.test(df)).select(
        _KEY, "features"
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test sets with the tuned linear model."""
    df = read_labelled_rows(spark, data_dir)
    model = tune_linear(df, YIELD_ROLES, SPLITTER, QUICK_PENALTY_GRID).model
    return model.transform(SPLITTER.assign(df)).select(
        _KEY, "split", _TARGET, "prediction"
    )


def save_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Save the tuned linear model, reload it and return its coefficients."""
    model_path = model_path or scratch_path(spark, "model")
    tuning = tune_linear(
        read_labelled_rows(spark, data_dir), YIELD_ROLES, SPLITTER, QUICK_PENALTY_GRID
    )
    storage.save_model(spark, tuning, model_path)
    return storage.load_model(model_path).stages[-1].coefficients(spark)


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the preset elastic-net model's root mean squared error on each split."""
    return _evaluate_preset_model(spark, data_dir, "rmse")


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the preset elastic-net model's mean absolute error on each split."""
    return _evaluate_preset_model(spark, data_dir, "mae")


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the preset elastic-net model's R-squared on each split."""
    return _evaluate_preset_model(spark, data_dir, "r2")


def overfit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the preset elastic-net model's ratio of test RMSE to train RMSE."""
    scorecard = evaluation.scorecard(linear_regression(spark, data_dir), _TARGET)
    return scorecard.select("train_rmse", "test_rmse", "overfit_ratio")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model family with the lower test RMSE at preset hyperparameters, before tuning."""
    df = read_labelled_rows(spark, data_dir)
    train_df = SPLITTER.train(df)
    split_df = SPLITTER.assign(df)
    models = {
        "linear": fit_linear(train_df, YIELD_ROLES, ELASTIC_NET),
        "random_forest": fit_forest(train_df, YIELD_ROLES),
    }
    scorecards = evaluation.family_scorecards(models, split_df, _TARGET)
    best = evaluation.best_family(
        {family: scores.test_rmse for family, scores in scorecards.items()}
    )
    return evaluation.comparison_table(spark, scorecards, best)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_lines").drop("landed_at")


def _read_crop_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crop_data")


def _evaluate_preset_model(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    metrics = evaluation.evaluate(
        linear_regression(spark, data_dir), _TARGET, by=["split"]
    )
    return metrics.select("split", "n_rows", metric)
