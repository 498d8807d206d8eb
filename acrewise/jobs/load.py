"""Jobs that build and read the model table's CSV files and load them into a collection."""

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from acrewise.functions.columns import named
from acrewise.operators.cleaning import drop_incomplete, is_complete
from acrewise.operators.csv_lines import parse_csv_lines, filter_well_formed
from acrewise.operators.side_tables import (
    aggregate_district_conditions,
    with_district_conditions,
)
from acrewise.reporting import log
from acrewise.schemas import DOCUMENT_FIELDS, MODEL_TABLE_SCHEMA
from acrewise.sources.collection import DocumentCollection
from acrewise.sources.csv import (
    ROW_INDEX,
    UNNAMED_COLUMN_TEMPLATE,
    group_files_by_header,
    read_columns,
    read_csv,
    write_csv,
)
from acrewise.sources.tables import create_local_dataframe
from acrewise.sources.text import read_lines
from acrewise.workspace import materialize, temporary_table


def build_model_csv(
    reports_df: DataFrame,
    rainfall_df: DataFrame,
    temperatures_df: DataFrame,
    pesticides_df: DataFrame,
    output: str,
) -> DataFrame:
    """Join harvest reports with their district's conditions and overwrite `output` with the CSV."""
    joined_df = with_district_conditions(
        reports_df,
        aggregate_district_conditions(rainfall_df, temperatures_df, pesticides_df),
    )
    write_csv(
        joined_df.select(*DOCUMENT_FIELDS).toDF(*DOCUMENT_FIELDS.values()), output
    )
    log.info("Wrote the model table to %s", output)
    return joined_df


def scan_csv_files(
    spark: SparkSession, source: str, schema: StructType = MODEL_TABLE_SCHEMA
) -> DataFrame:
    """Read CSV files with headers into typed rows, with null for each missing field.

    Malformed lines are skipped and their count is logged. The files are parsed only once.
    """
    scan = _CsvScan(read_lines(spark, source), schema, required=())
    df = materialize(scan.rows)
    scan.report()
    return df


def load_csv_files(
    spark: SparkSession,
    source: str,
    collection: DocumentCollection,
    schema: StructType = MODEL_TABLE_SCHEMA,
    allow_empty: bool = False,
) -> int:
    """Overwrite a collection with the complete rows of CSV files and return the document count.

    Columns are matched by position; see `load_by_header` for files of unknown origin.

    The collection is modified only after all files have been read. The load is idempotent: a
    rerun after an interruption starts from scratch. A source with no complete rows is probably
    a mistake, so the job fails instead of emptying the collection unless `allow_empty` is set.
    """
    scan = _CsvScan(read_lines(spark, source), schema, required=schema.names)
    with temporary_table(scan.rows) as staged_df:
        scan.report()
        return _replace(collection, staged_df, allow_empty)


def load_by_header(
    spark: SparkSession,
    source: str,
    collection: DocumentCollection,
    allow_empty: bool = False,
) -> int:
    """Load like `load_csv_files`, but match the model table's columns by each file's header.

    Matching is case-insensitive and extra columns are ignored. A header that lacks a required
    column fails the job before the collection is modified.
    """
    scans = [
        _CsvScan(
            read_lines(spark, files),
            _schema_from_header(header),
            MODEL_TABLE_SCHEMA.names,
            header,
        )
        for header, files in group_files_by_header(spark, source).items()
    ]
    dfs = (scan.rows.select(*MODEL_TABLE_SCHEMA.names) for scan in scans)
    empty_df = create_local_dataframe(spark, [], MODEL_TABLE_SCHEMA.toDDL())
    with temporary_table(reduce(DataFrame.union, dfs, empty_df)) as staged_df:
        for scan in scans:
            scan.report()
        return _replace(collection, staged_df, allow_empty)


def load_exports(
    spark: SparkSession,
    source: str,
    collection: DocumentCollection,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite a collection with the complete records of pandas-style indexed CSV exports.

    The model table's columns follow an unnamed index and are matched by each file's header.
    Fields may contain line breaks, and the trailing fields of a short line count as missing.
    Returns every record with its `row_index` and an `is_loaded` flag.
    """
    index_field = StructField(UNNAMED_COLUMN_TEMPLATE.format(0), LongType())
    fields = [
        StructField(DOCUMENT_FIELDS[field.name], field.dataType)
        for field in MODEL_TABLE_SCHEMA
    ]
    export_df = read_columns(
        spark, source, StructType([index_field, *fields]), multiline=True
    )
    records_df = materialize(export_df.toDF(ROW_INDEX, *MODEL_TABLE_SCHEMA.names))
    is_complete_row = is_complete(records_df, records_df.columns)
    _replace(
        collection,
        records_df.where(is_complete_row).toDF(*export_df.columns),
        allow_empty,
    )
    return records_df.withColumn("is_loaded", is_complete_row)


def load_inferred_csv(
    spark: SparkSession,
    source: str,
    collection: DocumentCollection,
    allow_empty: bool = False,
) -> int:
    """Load like `load_csv_files`, but infer the schema from the header and the values.

    With an inferred schema there are no type errors. A line with too many fields fails the job.
    """
    with temporary_table(drop_incomplete(read_csv(spark, source))) as staged_df:
        return _replace(collection, staged_df, allow_empty)


def _schema_from_header(header: str) -> StructType:
    """Build the model table's schema in header order, with string fields for unknown columns."""
    fields_by_name = {
        name.casefold(): field
        for field in MODEL_TABLE_SCHEMA
        for name in (field.name, DOCUMENT_FIELDS[field.name])
    }
    fields = [
        fields_by_name.get(
            name.strip().casefold(), StructField(f"_other{i}", StringType())
        )
        for i, name in enumerate(next(csv.reader([header])))
    ]
    if invalid_columns := [
        DOCUMENT_FIELDS[f.name] for f in MODEL_TABLE_SCHEMA if fields.count(f) != 1
    ]:
        raise ValueError(
            f"The header {header!r} must name {', '.join(invalid_columns)} exactly once."
        )
    return StructType(fields)


class _CsvScan:
    """A CSV scan with parsing metrics. `rows` holds the well-formed rows with all `required` values."""

    def __init__(
        self,
        lines: DataFrame,
        schema: StructType,
        required: Sequence[str],
        header: str = "",
    ):
        default_header = ",".join(
            DOCUMENT_FIELDS.get(name, name) for name in schema.names
        )
        self._header = header.replace('"', "") or default_header
        self._files = Observation()
        self._lines = Observation()
        unquoted_line = F.replace("line_text", F.lit('"'))
        is_unexpected_header = (F.col("line_no") == 0) & (unquoted_line != self._header)
        n_unexpected_headers = F.count_if(is_unexpected_header).alias("n_odd")
        lines = lines.select("line_no", "line_text").observe(
            self._files, n_unexpected_headers
        )
        parsed_df = parse_csv_lines(lines, schema).select(
            "problem", *map(named, schema.names)
        )
        metrics = [
            F.count("*").alias("n_lines"),
            F.count("problem").alias("n_malformed"),
        ]
        self.rows = filter_well_formed(
            parsed_df.observe(self._lines, *metrics), required
        )

    def report(self) -> None:
        """Log the parsing metrics. Blocks until an action on `rows` has completed."""
        log.info(
            "Skipped %(n_malformed)d malformed lines of %(n_lines)d", self._lines.get
        )
        if n_files := self._files.get["n_odd"]:
            log.warning(
                "Read %d files with another header as if it were %s",
                n_files,
                self._header,
            )


def _replace(collection: DocumentCollection, df: DataFrame, allow_empty: bool) -> int:
    if not allow_empty and df.isEmpty():
        raise ValueError("The source has no complete row; the collection is unchanged.")
    n_documents = collection.replace(df)
    log.info("Inserted %d documents", n_documents)
    return n_documents
