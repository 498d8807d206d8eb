"""Readers and writers for well-formed CSV files with a header row.

To count and skip malformed lines instead of failing, see `operators.csv_lines`.
"""

import csv
import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from acrewise.filesystem import SUCCESS_MARKER_OPTIONS
from acrewise.functions.columns import named
from acrewise.functions.delimited import split_csv
from acrewise.functions.missing import MISSING_MARKERS, is_floating
from acrewise.functions.numbers import parse_as
from acrewise.operators.cleaning import missing_to_null
from acrewise.operators.ordering import number_rows, number_sorted_rows
from acrewise.operators.profiling import infer_schema
from acrewise.sources.text import read_lines

ROW_INDEX = "row_index"
UNNAMED_COLUMN_TEMPLATE = "Unnamed: {}"

_CSV_OPTIONS = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_INFINITY_PATTERN = r"(?i)\A *[+-]?inf(?:inity)? *\z"
_ROWS_PER_FILE = 2_000_000
_HEADER_SCAN_LINES = 100
_GLOB_METACHARACTER = re.compile(r"[][*?{}\\]")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
    multiline: bool = False,
    index: str | None = None,
) -> DataFrame:
    """Read CSV into typed columns, treating `markers` and missing trailing fields as null.

    Unnamed columns are called `Unnamed: <position>`, as in pandas. A line with too many fields
    or a value of the wrong type fails the job.

    Args:
        schema: Expected columns in file order; a header mismatch fails the job. If omitted, each
            file is read using its own header, and types are inferred from all values.
        multiline: Allow line breaks inside quoted fields. This makes files non-splittable, so
            leave it off for very large single files.
        index: If set, prepend a column with this name holding the 0-based row index in file order.
    """
    if schema is None:
        raw_df = _read_by_header(spark, path, multiline)
    else:
        raw_df = _read_text(spark, [path], schema.names, multiline)
    raw_df = missing_to_null(raw_df, markers)
    columns = [
        _cast_field(field) for field in schema or infer_schema(raw_df.drop("_place"))
    ]
    if index is None:
        return raw_df.select(*columns)
    typed_df = raw_df.select(*columns, "_place")
    return number_sorted_rows(typed_df.orderBy("_place").drop("_place"), index, start=0)


def read_columns(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read the columns in `schema` by header name, using null for any that a file lacks."""
    raw_df = missing_to_null(_read_by_header(spark, path, multiline))
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in schema.names
        if name not in raw_df.columns
    }
    return raw_df.withColumns(missing_columns).select(*map(_cast_field, schema))


def group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the files at `path` by their first non-blank line, returning glob-escaped paths."""
    leading_lines = read_lines(spark, path).where(
        f"line_no < {_HEADER_SCAN_LINES} AND trim(line_text) != ''"
    )
    headers = leading_lines.groupBy("file_name").agg(F.min_by("line_text", "line_no"))
    files_by_header = {}
    for uri, header in sorted(headers.collect()):
        files_by_header.setdefault(header, []).append(
            _GLOB_METACHARACTER.sub(r"\\\g<0>", unquote(uri))
        )
    return files_by_header


def parse_header(header: str) -> list[str]:
    """Parse a header line, naming blank and duplicate columns as pandas does."""
    names, name_counts = [], Counter()
    for i, name in enumerate(next(csv.reader([header], strict=True))):
        n_seen = name_counts[name.lower()]
        name_counts[name.lower()] += 1
        names.append(
            UNNAMED_COLUMN_TEMPLATE.format(i)
            if not name
            else f"{name}.{n_seen}" if n_seen else name
        )
    return names


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with headered RFC 4180 files. Null, NaN and "" become empty fields."""
    missing_to_null(df, [""]).write.mode("overwrite").options(
        **_CSV_OPTIONS,
        **SUCCESS_MARKER_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output exactly as written, treating only empty fields as null."""
    return spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", multiLine=True, lineSep="\n"
    ).csv(path, schema)


def write_indexed_csv(df: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write `df` with a leading 0-based `row_index` ordered by `order`, and read it back."""
    indexed_df = number_rows(df, order, ROW_INDEX, start=0)
    write_csv(indexed_df, path)
    return read_written_csv(df.sparkSession, path, indexed_df.schema)


def _read_by_header(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read each group of files sharing a header, then union the results by column name."""
    dfs = [
        _read_text(spark, files, parse_header(header), multiline, check_header=False)
        for header, files in group_files_by_header(spark, path).items()
    ]
    if not dfs:
        return spark.range(0).toDF("_place")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _read_text(
    spark: SparkSession,
    paths: list[str],
    names: Sequence[str],
    multiline: bool,
    check_header: bool = True,
) -> DataFrame:
    """Read columns by position as strings, adding a `_place` sort key for file order."""
    header_names = [
        "" if check_header and name == UNNAMED_COLUMN_TEMPLATE.format(i) else name
        for i, name in enumerate(names)
    ]
    raw_df = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=not check_header, multiLine=multiline
    ).csv(
        paths,
        StructType(
            [StructField(name, StringType()) for name in [*header_names, "_uneven"]]
        ),
        columnNameOfCorruptRecord="_uneven",
    )
    corrupt_record = F.rtrim("_uneven", F.lit("\r\n"))
    is_valid = F.isnull("_uneven") | (
        F.array_size(split_csv(corrupt_record)) <= len(names)
    )
    error = F.raise_error(
        F.concat(F.lit("A line has too many fields: "), corrupt_record)
    )
    sort_keys = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    validated_df = raw_df.where(F.when(is_valid, True).otherwise(error))
    return validated_df.select(*map(named, header_names), F.struct(*sort_keys)).toDF(
        *names, "_place"
    )


def _cast_field(field: StructField) -> Column:
    raw_value = named(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    candidates = [parse_as(raw_value, field.dataType)]
    if is_floating(field.dataType):
        candidates.append(
            F.when(raw_value.rlike(_INFINITY_PATTERN), raw_value.cast(field.dataType))
        )
    error_message = F.concat(
        F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), raw_value
    )
    return F.coalesce(
        *candidates, F.when(raw_value.isNotNull(), F.raise_error(error_message))
    ).alias(field.name)
