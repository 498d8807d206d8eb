"""Validation, normalisation, sorting and auditing of raw delivery lines.

`lines` is always a batch or streaming DataFrame with `file_name`, `line_no` (zero-based within
each file) and `line_text`. `records` is the output of `parse_records` or `normalize`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import alias_columns, any_of, named, sum_of
from acrewise.functions.delimited import (
    blank_to_default,
    count_fields,
    has_control_chars,
    join_fields,
    split_fields,
    strip_padding,
)
from acrewise.functions.numbers import parse_number
from acrewise.operators.filtering import filter_without_pushdown
from acrewise.operators.lookup import LookupTable
from acrewise.schemas import FARM_RECORDS, RecordLayout


def skip_headers(lines: DataFrame, layout: RecordLayout = FARM_RECORDS) -> DataFrame:
    """Drop each file's first line if it contains the header marker. Later headers are kept."""
    return lines.where(~_is_header(layout))


def split_valid_lines(
    lines: DataFrame, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Split each line into a `fields` array and keep the lines with the expected field count."""
    split_df = lines.withColumn("fields", _split_line(layout))
    return filter_without_pushdown(
        split_df, F.array_size("fields") == len(layout.fields)
    )


def parse_records(lines: DataFrame, layout: RecordLayout = FARM_RECORDS) -> DataFrame:
    """Parse valid lines, replacing `line_text` with one trimmed string column per field."""
    valid_df = split_valid_lines(skip_headers(lines, layout), layout)
    return _with_trimmed_fields(valid_df, layout).drop("line_text")


def normalize(lines: DataFrame, layout: RecordLayout = FARM_RECORDS) -> DataFrame:
    """Parse records and fill blank measures with the default. Blank key fields stay blank."""
    filled = {
        name: blank_to_default(named(name), layout.blank_measure)
        for name in layout.measures
    }
    return parse_records(lines, layout).withColumns(filled)


def to_typed(
    records: DataFrame, year: str, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Cast parsed records to typed columns. Blank or unparseable values become null, not zero."""
    typed_cols = {name: F.nullif(named(name), F.lit("")) for name in layout.key}
    typed_cols[year] = F.when(
        named(year).rlike(r"\A[0-9]{4}\z"), named(year).cast("int")
    )
    typed_cols |= {name: parse_number(named(name)) for name in layout.measures}
    return records.withColumns(typed_cols)


def with_key_and_value(
    records: DataFrame, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Add the comma-joined key fields as `record_key` and the measures as `record_value`."""
    return records.withColumns(
        {
            "record_key": join_fields(layout.key),
            "record_value": join_fields(layout.measures),
        }
    )


def sort_records(records: DataFrame, layout: RecordLayout = FARM_RECORDS) -> DataFrame:
    """Return `record_key` and `record_value`, sorted in byte order.

    Keys are compared as comma-joined strings rather than field by field, so `A B,` < `A,`.
    """
    return sort_by_record_key(select_sort_columns(records, layout))


def select_sort_columns(
    records: DataFrame, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Select the columns that `sort_by_record_key` needs (the first step of `sort_records`).

    The last sort column is a salt, hashed from the file name and line number. It is dropped after
    sorting, but lets Spark split a long run of identical records across range partitions.
    """
    salt = F.hash("file_name", "line_no").alias("origin")
    return with_key_and_value(records, layout).select(
        "record_key", "record_value", salt
    )


def sort_by_record_key(df: DataFrame) -> DataFrame:
    return df.orderBy("record_key", "record_value", "origin").drop("origin")


def find_rejected_lines(
    lines: DataFrame, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Return the lines that `parse_records` drops, each with the first matching `reason`."""
    n_fields = F.col("n_fields")
    n_expected = len(layout.fields)
    n_with_empty = count_fields(F.col("line_text"), keep_trailing_empty=True)
    reason = (
        F.when(F.col("outcome") == "header", "header")
        .when(n_fields > n_expected, "too_many_fields")
        .when(n_fields == 0, "no_fields")
        .when(n_with_empty >= n_expected, "empty_last_field")
        .otherwise("too_few_fields")
    )
    rejected_df = filter_without_pushdown(
        with_outcome(lines, layout), F.col("outcome") != "kept"
    )
    return rejected_df.select(
        "file_name", "line_no", reason.alias("reason"), n_fields, "line_text"
    )


def with_outcome(lines: DataFrame, layout: RecordLayout = FARM_RECORDS) -> DataFrame:
    """Add `n_fields` and the line's validation `outcome`: header, short, long or kept."""
    n_fields = F.col("n_fields")
    n_expected = len(layout.fields)
    outcome = (
        F.when(_is_header(layout), "header")
        .when(n_fields < n_expected, "short")
        .when(n_fields > n_expected, "long")
        .otherwise("kept")
    )
    field_count = count_fields(F.col("line_text"), layout.keep_trailing_empty)
    return lines.withColumn("n_fields", field_count).withColumn("outcome", outcome)


def outcome_counts() -> list[Column]:
    """Return aggregates over `with_outcome`: the total `n_lines` and one count per outcome."""
    outcomes = ("header", "short", "long", "kept")
    counts = {
        f"n_{outcome}": F.count_if(F.col("outcome") == outcome) for outcome in outcomes
    }
    return alias_columns({"n_lines": F.count("*"), **counts})


def audit_files(lines: DataFrame, layout: RecordLayout = FARM_RECORDS) -> DataFrame:
    """Count lines by outcome, blank measures and lines with a blank key field for each file."""
    valid_fields = F.when(F.col("outcome") == "kept", _split_line(layout))
    is_blank = {name: named(name) == "" for name in layout.fields}
    return (
        _with_trimmed_fields(
            with_outcome(lines, layout).withColumn("fields", valid_fields), layout
        )
        .groupBy("file_name")
        .agg(
            *outcome_counts(),
            sum_of(F.count_if(is_blank[name]) for name in layout.measures).alias(
                "n_zero_filled"
            ),
            F.count_if(any_of(is_blank[name] for name in layout.key)).alias(
                "n_blank_key"
            ),
        )
    )


def find_duplicate_keys(
    records: DataFrame, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Return duplicate keys with their counts of records, files and distinct `record_value`s.

    The first shuffle is by file and key, or by full record, which reduces skew from hot keys.
    `n_versions` is the record count minus the exact duplicates, so a full record enters the second
    shuffle only if it is duplicated.
    """
    key_col = "record_key"
    file_col = "file_name"
    line_col = "record_line"
    is_file_group = F.isnull(line_col)
    count = F.col("count")
    partial_counts = (
        with_key_and_value(records, layout)
        .withColumn(line_col, F.concat_ws(",", key_col, "record_value"))
        # Shuffle data compresses better when the column that rarely changes comes first.
        .groupingSets([[file_col, key_col], [line_col]], file_col, key_col, line_col)
        .count()
        .where(is_file_group | (count > 1))
        .withColumn(
            key_col,
            F.coalesce(key_col, F.substring_index(line_col, ",", len(layout.key))),
        )
    )
    n_records = F.sum(F.when(is_file_group, count))
    n_duplicates = F.sum(F.when(is_file_group, 0).otherwise(count - 1))
    counts = partial_counts.groupBy(key_col).agg(
        n_records.alias("n_records"),
        F.count(file_col).alias("n_files"),
        (n_records - n_duplicates).alias("n_versions"),
    )
    key_fields = (
        F.get(F.split(key_col, ","), i).alias(name) for i, name in enumerate(layout.key)
    )
    return counts.where("n_records > 1").select(
        *key_fields, "n_records", "n_files", "n_versions"
    )


def compute_zero_fill_bias(
    records: DataFrame, by: str, layout: RecordLayout = FARM_RECORDS
) -> DataFrame:
    """Compute each measure's mean per group of parsed records, with and without zero-filling."""
    unpivoted_df = records.unpivot(by, list(layout.measures), "measure", "text")
    n_numbers = F.count("number")
    n_blank = F.count_if(F.col("text") == "")
    return (
        unpivoted_df.withColumn("number", parse_number(F.col("text")))
        .groupBy(by, "measure")
        .agg(
            n_numbers.alias("n_numbers"),
            n_blank.alias("n_blank"),
            (F.count("*") - n_numbers - n_blank).alias("n_other"),
            F.try_divide(F.sum("number"), n_numbers).alias("mean_reported"),
            F.try_divide(F.zeroifnull(F.sum("number")), n_numbers + n_blank).alias(
                "mean_zero_filled"
            ),
        )
    )


def get_latest_incoming_records(
    existing_df: DataFrame | None,
    incoming_df: DataFrame,
    is_update_col: str,
    layout: RecordLayout = FARM_RECORDS,
) -> DataFrame:
    """Return incoming records from each key's latest delivery, by `landed_at`, then `file_name`.

    Adds a boolean column named by `is_update_col`, true if the key is already in `existing_df`.
    A redelivery takes precedence over its stored copy. Only incoming keys are compared, and only
    keys with multiple deliveries enter the final join, so full records are not shuffled as long
    as those key sets are small.
    """
    flagged_df = incoming_df.withColumn("_arriving", F.lit(True))
    candidates_df = flagged_df.select(
        *layout.key, "landed_at", "file_name", "_arriving"
    )
    if existing_df is not None:
        key_lookup = LookupTable.store(
            incoming_df.select(*layout.key).distinct(), layout.key
        )
        matched_df = key_lookup.attach(existing_df, "inner").withColumn(
            "_arriving", F.lit(False)
        )
        candidates_df = candidates_df.union(matched_df.select(*candidates_df.columns))
    delivery_version = F.struct("landed_at", "file_name", "_arriving")
    conflicts_df = (
        candidates_df.groupBy(*layout.key)
        .agg(
            F.max(delivery_version).alias("_newest"),
            F.min(delivery_version).alias("_oldest"),
            F.bool_or(~F.col("_arriving")).alias("_is_stored"),
        )
        .where("_newest != _oldest")
        .drop("_oldest")
    )
    return (
        LookupTable.store(conflicts_df, layout.key)
        .attach(flagged_df)
        .where(F.isnull("_newest") | (F.col("_newest") == delivery_version))
        .select(
            *incoming_df.columns,
            F.col("_is_stored").eqNullSafe(True).alias(is_update_col),
        )
    )


def _is_header(layout: RecordLayout) -> Column:
    return (F.col("line_no") == 0) & F.col("line_text").contains(layout.header_marker)


def _split_line(layout: RecordLayout) -> Column:
    return split_fields(F.col("line_text"), layout.keep_trailing_empty)


def _with_trimmed_fields(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Replace the `fields` array with one trimmed column per field."""
    trimmed_cols = {
        name: strip_padding(F.get("fields", i), F.col("_controls"))
        for i, name in enumerate(layout.fields)
    }
    flagged_df = lines.withColumn("_controls", has_control_chars(F.col("line_text")))
    return flagged_df.withColumns(trimmed_cols).drop("fields", "_controls")
