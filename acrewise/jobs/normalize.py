"""Jobs that normalise raw text deliveries and write sorted files or upsert into a table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from acrewise.filesystem import is_complete, require_path_absent
from acrewise.operators.records import (
    sort_by_record_key,
    get_latest_incoming_records,
    normalize,
    select_sort_columns,
)
from acrewise.reporting import log
from acrewise.schemas import FARM_RECORDS, RecordLayout
from acrewise.sources.snapshots import REPLACES_COLUMN, SnapshotTable
from acrewise.sources.text import read_lines, write_lines
from acrewise.workspace import temporary_table


def normalize_files(
    spark: SparkSession, source: str, output: str, layout: RecordLayout = FARM_RECORDS
) -> int:
    """Validate, trim and zero-fill the lines of a file or folder, and return the record count.

    `output` must not exist. Reading its files in name order yields the records sorted by key.
    """
    return write_records(normalize(read_lines(spark, source), layout), output, layout)


def write_records(
    records_df: DataFrame, output: str, layout: RecordLayout = FARM_RECORDS
) -> int:
    """Write records sorted by key as headerless, comma-separated lines, and return the count."""
    require_path_absent(records_df.sparkSession, output)
    observation = Observation()
    # Materialise first: the sort rescans its input to sample range partition boundaries,
    # and does so twice if the file sizes are skewed.
    with temporary_table(select_sort_columns(records_df, layout)) as staged_df:
        lines = sort_by_record_key(staged_df).select(
            F.concat_ws(",", "record_key", "record_value")
        )
        write_lines(lines.observe(observation, F.count("*").alias("n_records")), output)
    log.info("Wrote %d records to %s", observation.get["n_records"], output)
    return observation.get["n_records"]


def read_records(
    spark: SparkSession, path: str, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Read written records back as string columns, rejecting partial output from a failed run."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete output.")
    fields_df = spark.read.text(path).select(F.split("value", ",").alias("fields"))
    return fields_df.select(
        *(F.get("fields", i).alias(name) for i, name in enumerate(layout.fields))
    )


def merge_load(
    lines: DataFrame, table: SnapshotTable, layout: RecordLayout = FARM_RECORDS
) -> None:
    """Upsert a batch of complete deliveries, given as lines with `landed_at`, into a record table.

    New keys are inserted, and a newer delivery for a key replaces all its older records. Loads
    are idempotent and may arrive out of order, so an interrupted job is safe to rerun. Each load
    writes only its own records as a delta; `SnapshotTable.compact` merges the deltas.
    """
    if tuple(table.key) != layout.key:
        raise ValueError(
            f"The table's key is {table.key}, but the records' is {layout.key}."
        )
    table.write_delta(
        get_latest_incoming_records(
            table.history(), normalize(lines, layout), REPLACES_COLUMN, layout
        )
    )
    log.info("Merged a load into %s", table.folder)
