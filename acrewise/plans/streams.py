"""Streaming queries that process all available input from a table and return the sink's contents.

When rerun with the same `folder`, a query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from acrewise.filesystem import exists
from acrewise.plans.inputs import SPLITTER, read_labelled_rows, save_ridge_model
from acrewise.schemas import YIELD_ROLES
from acrewise.session import ROCKSDB_STATE_STORE_CONF, preferring
from acrewise.sources.collection import DocumentCollection
from acrewise.sources.tables import stream_table
from acrewise.streaming.deliveries import (
    append_to_collection,
    normalize_line_stream,
    track_quality,
)
from acrewise.streaming.monitoring import track_errors, track_profile
from acrewise.streaming.requests import score_request_stream, track_drift
from acrewise.workspace import scratch_path


def stream_normalize_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Normalise raw input files as they arrive, appending each valid record exactly once."""
    lines = stream_table(spark, data_dir, "record_lines")
    return normalize_line_stream(
        lines, folder or scratch_path(spark, "records")
    ).catch_up()


def stream_record_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain daily line counts by validation outcome to help detect malformed input files."""
    lines = stream_table(spark, data_dir, "record_lines")
    return track_quality(lines, folder or scratch_path(spark, "quality")).catch_up()


def stream_load_collection(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append complete rows from incoming CSV files to a collection without a full reload."""
    folder = folder or scratch_path(spark, "load")
    lines = stream_table(spark, data_dir, "crop_csv_lines")
    return append_to_collection(
        lines, DocumentCollection.folder(f"{folder}/documents"), folder
    ).catch_up()


def stream_column_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain per-crop missing-value counts and statistics for the numeric features and yield."""
    folder = folder or scratch_path(spark, "profile")
    df = stream_table(spark, data_dir, "crop_data")
    return track_profile(df, YIELD_ROLES.measures, ["crop"], folder).catch_up()


def stream_score_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate incoming requests and score them with a saved ridge model."""
    folder = folder or scratch_path(spark, "answers")
    requests = stream_table(spark, data_dir, "yield_requests")
    job = score_request_stream(
        requests, _ensure_stream_model(spark, data_dir, folder), folder
    )
    with preferring(spark, ROCKSDB_STATE_STORE_CONF):
        return job.catch_up()


def stream_request_drift(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the requests per day that cannot be scored or have drifted from the labelled data."""
    folder = folder or scratch_path(spark, "drift")
    requests = stream_table(spark, data_dir, "yield_requests")
    job = track_drift(
        requests, read_labelled_rows(spark, data_dir), YIELD_ROLES, folder
    )
    with preferring(spark, ROCKSDB_STATE_STORE_CONF):
        return job.catch_up()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track a saved ridge model's error per harvest year on incoming test rows."""
    folder = folder or scratch_path(spark, "errors")
    model_path = _ensure_stream_model(spark, data_dir, folder)
    test_df = SPLITTER.test(stream_table(spark, data_dir, "crop_data"))
    return track_errors(
        test_df, model_path, YIELD_ROLES, ["crop_year"], folder
    ).catch_up()


def _ensure_stream_model(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Return the stream's model path, fitting and saving the model if it does not exist yet."""
    path = f"{folder}/model"
    if not exists(spark, path):
        save_ridge_model(spark, data_dir, path)
    return path
