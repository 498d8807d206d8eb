"""Queries that fit the feature encoding on `crop_data` and apply it."""

from pyspark.sql import DataFrame, SparkSession

from acrewise.ml import labels
from acrewise.ml.features import FeatureEncoder, FeatureEncoding
from acrewise.ml.slots import FeatureSlotTable
from acrewise.plans.inputs import read_distinct_requests, read_labelled_rows
from acrewise.schemas import YIELD_ROLES
from acrewise.sources.tables import read_table


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the country and crop labels by descending frequency."""
    return labels.index_labels(
        read_labelled_rows(spark, data_dir), YIELD_ROLES.categorical
    )


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of countries and crops, which a model treats as distinct labels."""
    return labels.find_label_variants(
        read_table(spark, data_dir, "crop_data"), YIELD_ROLES.categorical
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List request labels that are absent from the training data and so ignored by a model."""
    requests = read_table(spark, data_dir, "yield_requests")
    train_df = read_labelled_rows(spark, data_dir)
    unseen_df = labels.find_unseen_labels(
        requests, train_df, YIELD_ROLES.categorical, "request_id"
    )
    return unseen_df.withColumnsRenamed(
        {"n_keys": "n_requests", "first_key": "first_request_id"}
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's country and crop as an index and as a one-hot vector."""
    encoded_df = _fit_encoding(spark, data_dir).with_indicators(
        read_distinct_requests(spark, data_dir)
    )
    return encoded_df.select(
        "request_id", "country_index", "crop_index", "country_vector", "crop_vector"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble sparse feature vectors of at most five entries, regardless of label cardinality."""
    df = read_table(spark, data_dir, "crop_data")
    assembled_df = FeatureSlotTable(
        read_labelled_rows(spark, data_dir), YIELD_ROLES
    ).assemble(df)
    return assembled_df.select(YIELD_ROLES.key, "n_slots", "slots", "slot_values")


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation used to standardise each feature slot."""
    return FeatureSlotTable(
        read_labelled_rows(spark, data_dir), YIELD_ROLES
    ).statistics()


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode requests as feature vectors, standardised with statistics from the labelled rows."""
    encoding = _fit_encoding(spark, data_dir, scale=True)
    scaled_df = encoding.with_dense_features(read_distinct_requests(spark, data_dir))
    return scaled_df.select("request_id", "features")


def _fit_encoding(
    spark: SparkSession, data_dir: str, scale: bool = False
) -> FeatureEncoding:
    return FeatureEncoder(YIELD_ROLES, scale).fit(read_labelled_rows(spark, data_dir))
