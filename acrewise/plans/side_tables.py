"""Queries over the four side tables: harvests, rainfall, temperatures and pesticide use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.jobs.clean import inspect
from acrewise.jobs.load import build_model_csv
from acrewise.operators import profiling, trends
from acrewise.operators.cleaning import missing_to_null
from acrewise.operators.group_means import impute_by_group
from acrewise.operators.ordering import head_and_tail
from acrewise.operators.side_tables import RAINFALL_TEXT_COLUMN, coverage, union_tables
from acrewise.schemas import MODEL_TABLE_SCHEMA
from acrewise.sources.csv import write_indexed_csv
from acrewise.sources.tables import read_table
from acrewise.workspace import scratch_path

SIDE_TABLES = (
    "yield_reports",
    "rainfall_readings",
    "temperature_readings",
    "pesticide_use",
)


def inspect_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each side table's columns, types and missing values to guide cleaning."""
    profiles = {
        name: inspect(read_table(spark, data_dir, name), name) for name in SIDE_TABLES
    }
    return union_tables(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )


def head_and_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five and the last five harvest reports in source order."""
    return head_and_tail(read_table(spark, data_dir, "yield_reports"), "row_id")


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pesticide column's different values exactly; more than one unit means trouble."""
    return profiling.count_distinct(
        read_table(spark, data_dir, "pesticide_use").drop("row_id")
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pesticide table's distinct domains, units and districts by first occurrence."""
    pesticides = read_table(spark, data_dir, "pesticide_use")
    return profiling.distinct_values(
        pesticides, ["domain_name", "unit", "district"], "row_id"
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-numeric rainfall strings before cleaning replaces them with the mean."""
    rainfall = read_table(spark, data_dir, "rainfall_readings")
    return profiling.find_unparseable_numbers(rainfall, RAINFALL_TEXT_COLUMN, "row_id")


def impute_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures with the district mean, falling back to the country, then global mean."""
    readings = missing_to_null(
        read_table(spark, data_dir, "temperature_readings"), markers=[""]
    )
    imputed_df = impute_by_group(readings, "avg_temp", levels=["country", "district"])
    return imputed_df.select("row_id", "avg_temp", "filled_from")


def side_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the harvest reports with no match in each side table, by country and year."""
    reports, *side_dfs = (read_table(spark, data_dir, name) for name in SIDE_TABLES)
    side_dfs_by_name = dict(zip(["rainfall", "temperature", "pesticide"], side_dfs))
    return coverage(reports, side_dfs_by_name, by=["country", "crop_year"])


def yield_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate harvests by country, crop and year, and add the linear yield trend."""
    reports = read_table(spark, data_dir, "yield_reports")
    return trends.compute_yield_trends(
        reports, by=["country", "crop"], year="crop_year"
    )


def build_model_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the side tables into the model table and write it as CSV for the loader."""
    tables = (read_table(spark, data_dir, name) for name in SIDE_TABLES)
    joined_df = build_model_csv(
        *tables, output=output or scratch_path(spark, "model-table")
    )
    country_column, *other_columns = MODEL_TABLE_SCHEMA.names
    return joined_df.select("row_id", country_column, "district", *other_columns)


def csv_sink_indexed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the harvest reports as CSV with a leading contiguous row index and read them back."""
    reports = read_table(spark, data_dir, "yield_reports")
    return write_indexed_csv(
        reports, output or scratch_path(spark, "export"), order=["row_id"]
    )
