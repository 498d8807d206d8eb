"""Queries over `record_lines`, the raw text deliveries with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.jobs.normalize import merge_load
from acrewise.operators import records
from acrewise.operators.ordering import number_sorted_rows
from acrewise.operators.sketches import estimate_distinct
from acrewise.schemas import FARM_RECORDS
from acrewise.sources.snapshots import SnapshotTable
from acrewise.sources.tables import read_table, overwrite_table
from acrewise.workspace import scratch_path


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort normalised records by key and value, and assign deterministic row numbers."""
    sorted_df = records.sort_records(records.normalize(_lines(spark, data_dir)))
    return number_sorted_rows(sorted_df, "row_no")


def records_to_typed_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid lines to a typed table, with blank or unparseable measures as null, not zero."""
    typed_df = records.to_typed(
        records.parse_records(_lines(spark, data_dir)), year="crop_year"
    )
    return overwrite_table(
        typed_df.drop("landed_at"), output or scratch_path(spark, "typed")
    )


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the lines that normalisation drops, each with an actionable rejection reason."""
    rejected_df = records.find_rejected_lines(_lines(spark, data_dir))
    return overwrite_table(rejected_df, output or scratch_path(spark, "quarantine"))


def record_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by validation outcome, and the blanks in valid lines."""
    return records.audit_files(_lines(spark, data_dir))


def repeated_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys. `n_versions` is 1 for exact duplicates and higher for conflicts."""
    return records.find_duplicate_keys(records.normalize(_lines(spark, data_dir)))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much zero-filling blank measures biases their means in each state."""
    return records.compute_zero_fill_bias(
        records.parse_records(_lines(spark, data_dir)), by="state"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of different values of each field and of the key, for sizing jobs."""
    keyed_df = records.with_key_and_value(
        records.parse_records(_lines(spark, data_dir))
    )
    estimates = estimate_distinct(keyed_df.select(*FARM_RECORDS.fields, "record_key"))
    return estimates.toDF("field_name", "n_records", "n_distinct")


def merge_record_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert deliveries into the current records table, keeping the latest delivery per key.

    Older deliveries are backfilled in one batch, then the last week of deliveries is merged in.
    """
    lines = _lines(spark, data_dir)
    table = SnapshotTable(spark, output or scratch_path(spark, "records"))
    max_landed_micros = lines.agg(F.max(F.unix_micros("landed_at"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(max_landed_micros)) - F.expr("INTERVAL 7 DAYS")
    merge_load(lines.where(F.col("landed_at") < cutoff), table)
    merge_load(lines.where(F.col("landed_at") >= cutoff), table)
    return table.read().drop("landed_at")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_lines")
