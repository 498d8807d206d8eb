"""Queries over the raw, untyped forms of the model table: CSV lines and JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from acrewise.operators import csv_lines, documents
from acrewise.operators.profiling import infer_types
from acrewise.reporting import log
from acrewise.schemas import DOCUMENT_FIELDS, MODEL_TABLE_SCHEMA, YIELD_ROLES
from acrewise.sources.tables import read_table


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values, and report value counts by type."""
    lines = read_table(spark, data_dir, "crop_csv_lines")
    valid_df = csv_lines.filter_well_formed(
        csv_lines.split_csv_lines(lines, MODEL_TABLE_SCHEMA.names)
    )
    return infer_types(valid_df.select(*MODEL_TABLE_SCHEMA.names))


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed CSV lines with their parse errors. A load reports only their count."""
    parsed_df = csv_lines.parse_csv_lines(
        read_table(spark, data_dir, "crop_csv_lines"), MODEL_TABLE_SCHEMA
    )
    return csv_lines.filter_malformed(parsed_df).select(
        "file_name", "line_no", "problem", "line_text"
    )


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse loosely typed documents into the model table schema, with null for invalid values."""
    raw_df = read_table(spark, data_dir, "crop_documents")
    log.info("Read %d documents", raw_df.count())
    return documents.parse_documents(raw_df, MODEL_TABLE_SCHEMA, DOCUMENT_FIELDS)


def collection_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a collection's schema from every document, so that rare fields are included."""
    return documents.infer_fields(read_table(spark, data_dir, "crop_documents"))


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that lack fields required for training, with the missing field names."""
    required = [DOCUMENT_FIELDS[column] for column in YIELD_ROLES.required]
    return documents.find_documents_missing_fields(
        read_table(spark, data_dir, "crop_documents"), required
    )


def rows_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each row of `crop_data` as a flat JSON document, preserving empty fields."""
    return documents.to_documents(
        read_table(spark, data_dir, "crop_data"), DOCUMENT_FIELDS
    )
