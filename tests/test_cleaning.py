"""Tests for the cleaning operators, CSV reading and writing, and the cleaning job."""

import csv
import math
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acrewise.functions.numbers import parse_number
from acrewise.jobs import clean
from acrewise.operators import cleaning, profiling
from acrewise.sources.csv import (
    read_csv,
    read_written_csv,
    write_csv,
    write_indexed_csv,
)
from acrewise.sources.tables import create_local_dataframe
from tests.awkward_tables import EDGE_CASE_NAMES, NON_NUMERIC_STRINGS, NUMERIC_STRINGS
from tests.helpers import assert_same_rows, collect_column

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def read_csv_rows(csv_dir) -> list[list[str]]:
    """Parse all part files with Python's csv module and return the header followed by the rows."""
    rows = []
    for part_path in sorted(csv_dir.glob("part-*")):
        with part_path.open(newline="") as file:
            header, *part_rows = csv.reader(file, strict=True)
        rows += part_rows
    return [header, *rows]


def test_parse_number_accepts_only_plain_decimals(spark):
    df = create_local_dataframe(
        spark,
        [(text,) for text in NUMERIC_STRINGS + NON_NUMERIC_STRINGS],
        "text string",
    )
    parsed = collect_column(df.select(parse_number(F.col("text")).alias("x")), "x")
    expected = [*map(float, NUMERIC_STRINGS), *(None for _ in NON_NUMERIC_STRINGS)]
    assert repr(parsed) == repr(expected)


def test_clean_table_imputes_missing_values_and_is_idempotent(spark):
    rows = [(1, "10", 1, None, ""), (2, "", 2, None, "x"), (3, "..", None, None, "NA")]
    rows += [(4, "20", None, math.nan, " ")]
    df = create_local_dataframe(
        spark, rows, "row_id bigint, mm string, n int, void double, `a.b` string"
    )
    cleaned_df = clean.clean_table(df, clean.CleaningConfig(coerce=("mm",)))
    expected = [
        (1, 10.0, 1.0, None, None),
        (2, 15.0, 2.0, None, "x"),
        (3, 15.0, 1.5, None, None),
    ]
    assert_same_rows(cleaned_df, [*expected, (4, 20.0, 1.5, None, " ")])
    assert_same_rows(
        clean.clean_table(cleaned_df, clean.CleaningConfig(coerce=("mm",))), cleaned_df
    )


def test_cast_integer_truncates_toward_zero(spark):
    df = create_local_dataframe(
        spark, [(2.7,), (-2.7,), (5e9,), (-(2.0**63),)], "x double"
    )
    assert collect_column(cleaning.cast_integer(df, ["x"]), "x") == [
        2,
        -2,
        5 * 10**9,
        -(2**63),
    ]


@pytest.mark.parametrize("value", [None, math.nan, math.inf, 2.0**63])
def test_cast_integer_rejects_missing_or_out_of_range_values(spark, value):
    with pytest.raises(SPARK_EXCEPTIONS, match="x is missing or does not fit"):
        cleaning.cast_integer(
            create_local_dataframe(spark, [(value,)], "x double"), ["x"]
        ).collect()


def test_required_columns_are_case_sensitive(spark):
    with pytest.raises(ValueError, match="absent: Yield, Area$"):
        cleaning.select_required(
            spark.range(1).toDF("yield"), ["Yield", "yield", "Area"]
        )


def test_profile_supports_arbitrary_column_names_and_types(spark):
    df = spark.sql(
        "SELECT 1.5 AS `Plot.No`, date'2024-01-01' AS `a``b`, array(1) AS list"
    )
    profile_df = profiling.profile(df).select("column_name", "n_values", "mean_value")
    assert_same_rows(
        profile_df, [("Plot.No", 1, 1.5), ("a`b", 1, None), ("list", 1, None)]
    )


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text('whole,gappy,a.b,text\n1,NA,"2.5",1\n2,7, 3 ,1d\n')
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "double", "string"]
    assert_same_rows(df, [(1, None, 2.5, "1"), (2, 7.0, 3.0, "1d")])


@pytest.mark.parametrize("text", ["a,b\n1,1d\n", "a,b\n1,2,3\n", "b,a\n1,2\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b double")).collect()


@settings(deadline=None, derandomize=True, max_examples=6)
@given(
    rows=st.lists(
        st.tuples(st.text(',"\\\r\n\0# a﻿\x85𠮷', max_size=5), st.floats(), st.text()),
        min_size=100,
        max_size=100,
    )
)
def test_csv_round_trips_arbitrary_strings_and_doubles(spark, tmp_path_factory, rows):
    csv_dir = tmp_path_factory.mktemp("csv")
    df = create_local_dataframe(spark, rows, "a string, x double, b string")
    expected = [
        (a or None, None if math.isnan(x) else x, b or None) for a, x, b in rows
    ]
    write_csv(df, str(csv_dir))
    assert_same_rows(
        read_written_csv(spark, str(csv_dir), df.schema), expected, tolerance=0
    )
    reloaded_df = read_csv(spark, str(csv_dir), df.schema, markers=[""], multiline=True)
    assert_same_rows(reloaded_df, expected, tolerance=0)


def test_csv_round_trips_all_short_special_character_sequences(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product(',"\\\r\n\0# a', repeat=n)
    ]
    df = create_local_dataframe(
        spark, [(text, text) for text in texts], "a string, b string"
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_written_csv(spark, str(tmp_path), df.schema), df)
    assert_same_rows(read_csv_rows(tmp_path)[1:], df)


def test_export_is_indexed_across_files_and_overwrites_previous_output(
    spark, tmp_path, shuffled
):
    write_indexed_csv(spark.range(500), str(tmp_path), ["id"])
    rows = [(7 * i, name) for i, name in enumerate(EDGE_CASE_NAMES)]
    df = create_local_dataframe(spark, reversed(rows), "id bigint, name string")
    write_indexed_csv(df, str(tmp_path), ["id"])

    header, *written_rows = read_csv_rows(tmp_path)
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert header == ["row_index", "id", "name"]
    assert_same_rows(
        written_rows,
        [(str(i), str(key), name or "") for i, (key, name) in enumerate(rows)],
    )


def test_cleaning_job_adds_row_ids_cleans_values_and_logs_report(
    spark, tmp_path, reports
):
    (tmp_path / "in.csv").write_text(
        "domain_name,unit,use_value\nsales,kg,2.7\nfield,t,\n,t,-9\n"
    )
    source = str(tmp_path / "in.csv")
    output = str(tmp_path / "out")
    clean.clean_csv(spark, source, output, clean.PESTICIDES, add_key=True)
    assert read_csv_rows(tmp_path / "out") == [
        ["row_id", "domain_name", "unit", "use_value"],
        ["0", "sales", "kg", "2"],
        ["1", "field", "t", "-3"],
        ["2", "", "t", "-9"],
    ]
    for expected_text in (
        "Missing values after the repair",
        "different values",
        "sales",
    ):
        assert expected_text in reports.text


def test_failed_cleaning_job_preserves_previous_output(spark, tmp_path):
    (tmp_path / "in.csv").write_text("row_id,x\n1,1e30\n")
    write_csv(spark.range(1), str(tmp_path / "out"))
    config = clean.CleaningConfig(truncate=("x",))
    with pytest.raises(SPARK_EXCEPTIONS, match="does not fit 64 bits"):
        clean.clean_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), config)
    assert read_csv_rows(tmp_path / "out") == [["id"], ["0"]]


def test_cleaning_job_writes_all_domains_at_high_cardinality(spark, tmp_path, reports):
    lines = "".join(f"domain {i},kg,1\n" for i in range(300))
    (tmp_path / "in.csv").write_text(f"domain_name,unit,use_value\n{lines}")
    source = str(tmp_path / "in.csv")
    output = str(tmp_path / "out")
    clean.clean_csv(spark, source, output, clean.PESTICIDES, add_key=True)
    labels = collect_column(spark.read.parquet(f"{output}.labels"), "label")
    assert sorted(labels) == sorted(f"domain {i}" for i in range(300))
    assert f"all 300 values of domain_name to {output}.labels" in reports.text
