"""Queries that profile `crop_data` and prepare it for training."""

from pyspark.sql import DataFrame, SparkSession

from acrewise.jobs import prepare
from acrewise.ml.splits import HashSplitter
from acrewise.operators import outliers, sketches
from acrewise.operators.cleaning import drop_incomplete
from acrewise.operators.profiling import count_missing_patterns
from acrewise.schemas import MODEL_TABLE_SCHEMA, YIELD_ROLES
from acrewise.sources.tables import read_table

_KEY = YIELD_ROLES.key
_TARGET = YIELD_ROLES.target
_TRIMMING_STEPS = outliers.training_steps(YIELD_ROLES)


def explore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column before training: type, nulls, NaNs and statistics."""
    return prepare.explore(_read_crop_data(spark, data_dir), _KEY)


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missing-value pattern and flag which drop rules would remove them."""
    df = _read_crop_data(spark, data_dir).select(*MODEL_TABLE_SCHEMA.names)
    return count_missing_patterns(df, YIELD_ROLES.required)


def quantile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the numeric features and yield in one pass."""
    return sketches.quantile_stats(
        _read_crop_data(spark, data_dir), YIELD_ROLES.measures
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and select the feature and yield columns, dropping incomplete rows."""
    return prepare.complete_rows(_read_crop_data(spark, data_dir), YIELD_ROLES)


def prepare_trimmed_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows, then remove outliers using approximate percentiles."""
    return prepare.trimmed_rows(_read_crop_data(spark, data_dir), YIELD_ROLES)


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate bounds and remaining row count for each of the four outlier steps."""
    df = _drop_incomplete_rows(_read_crop_data(spark, data_dir))
    return outliers.bounds_table(
        df, outliers.learn_bounds(df, _TRIMMING_STEPS, exact=False)
    )


def removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the rows removed for missing values and by each outlier step."""
    raw_df = _read_crop_data(spark, data_dir)
    df = _drop_incomplete_rows(raw_df)
    return outliers.removal_audit(
        raw_df, df, outliers.learn_bounds(df, _TRIMMING_STEPS)
    )


def outlier_loss_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per crop removed by each global outlier step."""
    df = _drop_incomplete_rows(_read_crop_data(spark, data_dir))
    return outliers.losses_by_group(
        df, outliers.learn_bounds(df, _TRIMMING_STEPS), by=["crop"]
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep positive yields within the exact IQR bounds computed over all yields."""
    yields = _read_crop_data(spark, data_dir).select(_KEY, _TARGET)
    return outliers.within_bounds(yields, outliers.fence(_TARGET))


def iqr_filter_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply IQR bounds per crop so high-yield crops such as beet are not treated as outliers."""
    yields = _read_crop_data(spark, data_dir).select(_KEY, "crop", _TARGET)
    return outliers.within_bounds(yields, outliers.fence(_TARGET), by=["crop"])


def iqr_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the IQR filter on yield until it converges, reporting each iteration's bounds."""
    return outliers.repeat_until_stable(
        _read_crop_data(spark, data_dir), outliers.fence(_TARGET)
    )


def percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim both 5% tails of production, area and temperature in order, using exact percentiles."""
    features = YIELD_ROLES.numeric
    df = drop_incomplete(
        _read_crop_data(spark, data_dir).select(_KEY, *features), features
    )
    return outliers.remove_outliers(df, [outliers.tails(name) for name in features])


def implausible_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose yield is over twice or under half their production per hectare."""
    df = _read_crop_data(spark, data_dir).select(
        _KEY, "crop", "production", "area", _TARGET
    )
    return outliers.contradictions(df, rate=_TARGET, amount="production", base="area")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each row to train (80%, in three folds) or test."""
    return prepare.split_rows(
        _read_crop_data(spark, data_dir).select(_KEY), HashSplitter(_KEY)
    )


def _read_crop_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crop_data")


def _drop_incomplete_rows(table: DataFrame) -> DataFrame:
    return drop_incomplete(table, YIELD_ROLES.required)
