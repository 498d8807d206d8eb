"""Config-driven cleaning of side tables, read from and written to CSV files with headers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acrewise.functions.columns import named
from acrewise.operators import cleaning, profiling
from acrewise.operators.ordering import head, head_and_tail
from acrewise.operators.side_tables import RAINFALL_TEXT_COLUMN
from acrewise.reporting import log, report_table
from acrewise.sources.csv import read_csv, read_written_csv, write_csv
from acrewise.sources.tables import overwrite_table
from acrewise.workspace import temporary_table

_PREVIEW_LABELS = 20


@dataclass(frozen=True)
class CleaningConfig:
    """Cleaning steps for a table. Blanks and missing-value markers always become null.

    Attributes:
        key: Column that identifies and orders the rows. It is never imputed and is output first.
        coerce: String columns to parse as numbers. Unparseable values are treated as missing.
        impute: Whether to fill missing values in each numeric column with the column mean.
        truncate: Columns to truncate to integers after imputation.
        count_labels: Columns whose distinct count is reported.
        list_labels: Columns whose distinct values are written to the table `<output>.labels`.
    """

    key: str = "row_id"
    coerce: tuple[str, ...] = ()
    impute: bool = True
    truncate: tuple[str, ...] = ()
    count_labels: tuple[str, ...] = ()
    list_labels: tuple[str, ...] = ()


HARVESTS = CleaningConfig()
TEMPERATURES = CleaningConfig()
RAINFALL = CleaningConfig(coerce=(RAINFALL_TEXT_COLUMN,))
PESTICIDES = CleaningConfig(
    truncate=("use_value",), count_labels=("unit",), list_labels=("domain_name",)
)


def inspect(df: DataFrame, table_name: str, key: str = CleaningConfig.key) -> DataFrame:
    """Log a table's first and last rows, and return each column's type and missing-value count."""
    report_table(f"First and last rows of {table_name}", head_and_tail(df, key))
    return profiling.count_missing(df)


def clean_table(df: DataFrame, config: CleaningConfig) -> DataFrame:
    """Apply the configured cleaning steps. No rows are dropped or merged."""
    cleaning.require_columns(df, [config.key, *config.coerce, *config.truncate])
    cleaned_df = cleaning.coerce_numeric(cleaning.missing_to_null(df), config.coerce)
    if config.impute:
        cleaned_df = cleaning.impute_mean(
            cleaned_df, cleaning.numeric_columns(cleaned_df.drop(config.key))
        )
    cleaned_df = cleaning.cast_integer(cleaned_df, config.truncate)
    return cleaned_df.select(
        *map(named, [config.key, *cleaned_df.drop(config.key).columns])
    )


def clean_csv(
    spark: SparkSession,
    source: str,
    output: str,
    config: CleaningConfig,
    schema: StructType | None = None,
    multiline: bool = False,
    add_key: bool = False,
) -> DataFrame:
    """Clean the CSV at `source`, overwrite `output` with the result, and return the written data.

    Imputation, reporting and the write share one materialised, typed copy of the source. Reports
    run first, so a value that cannot be cleaned fails the job before the output is overwritten.
    Set `add_key` if the source has no key column, to add one that numbers the rows in file order.
    """
    index_col = config.key if add_key else None
    parsed_df = read_csv(spark, source, schema, multiline=multiline, index=index_col)
    with temporary_table(parsed_df) as staged_df:
        cleaned_df = clean_table(staged_df, config)
        _report_cleaning_stats(cleaned_df, config)
        write_csv(cleaned_df, output)
        if config.list_labels:
            _report_distinct_labels(cleaned_df, config, f"{output.rstrip('/')}.labels")
    log.info("Wrote the repaired table to %s", output)
    return read_written_csv(spark, output, cleaned_df.schema)


def _report_cleaning_stats(cleaned_df: DataFrame, config: CleaningConfig) -> None:
    report_table("Missing values after the repair", profiling.count_missing(cleaned_df))
    if config.count_labels:
        labels_df = cleaning.select_required(cleaned_df, config.count_labels)
        report_table("Numbers of different values", profiling.count_distinct(labels_df))


def _report_distinct_labels(
    cleaned_df: DataFrame, config: CleaningConfig, path: str
) -> None:
    labels_df = profiling.find_first_occurrences(
        cleaned_df, config.list_labels, config.key
    )
    written_df = overwrite_table(labels_df, path)
    log.info(
        "Wrote all %d values of %s to %s",
        written_df.count(),
        ", ".join(config.list_labels),
        path,
    )
    report_table(
        "The earliest of them", head(written_df, f"first_{config.key}", _PREVIEW_LABELS)
    )
