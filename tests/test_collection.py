"""Tests for serializing and parsing documents and loading them into a collection."""

import json
import math

import pyarrow.parquet as pq
import pytest

from acrewise.jobs.load import (
    load_csv_files,
    load_exports,
    load_inferred_csv,
    scan_csv_files,
)
from acrewise.operators.cleaning import drop_incomplete, missing_to_null
from acrewise.operators.documents import parse_documents, to_documents
from acrewise.plans import documents, side_tables
from acrewise.schemas import DOCUMENT_FIELDS, MODEL_TABLE_SCHEMA
from acrewise.sources.collection import DocumentCollection
from acrewise.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_column

# Synthetic data: two identical complete lines, two incomplete lines and three malformed lines.
CSV = """Country,Crop,Year,Area,Production,Rainfall,Temperature,Pesticide,Yield
"Ava, Lower","Rye ""old""\",2001, 1 ,2e1,"3",4,5,6
"Ava, Lower","Rye ""old""\",2001, 1 ,2e1,"3",4,5,6
Ava,Rye,2001,1,2,#N/A,4,5,6

Ava,"Rye,2001,1,2,3,4,5,6
Ava,Rye,2001
Ava,Rye,2001,1,2,dry,4,5,6
Ava,Rye,2001,1,2,3,4,5,6,7
"""
COMPLETE_ROW = ("Ava, Lower", 'Rye "old"', 2001, 1.0, 20.0, 3.0, 4.0, 5.0, 6.0)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "rows.csv").write_text(CSV)
    return str(tmp_path / "rows.csv")


@pytest.fixture
def collection(tmp_path):
    return DocumentCollection.folder(str(tmp_path / "collection"))


def test_scan_skips_and_reports_malformed_lines(spark, source, reports):
    assert sorted(collect_column(scan_csv_files(spark, source), "country")) == [
        *["Ava"] * 2,
        *["Ava, Lower"] * 2,
    ]
    assert "Skipped 3 malformed lines of 7" in reports.text
    assert "another header" not in reports.text


def test_mismatched_header_is_reported_and_loads_with_inferred_schema(
    spark, tmp_path, reports
):
    source = tmp_path / "rows.csv"
    collection = DocumentCollection.folder(str(tmp_path / "collection"))
    source.write_text("Yield,Plot.No,Crop\n2.5,7,Rye\nNA,8,Oats\n")
    scan_csv_files(spark, str(source))
    assert "Read 1 files with another header" in reports.text

    assert load_inferred_csv(spark, str(source), collection) == 1
    (part_path,) = (tmp_path / "collection").glob("part-*")
    assert json.loads(part_path.read_text()) == {
        "Yield": 2.5,
        "Plot.No": 7,
        "Crop": "Rye",
    }


def test_load_overwrites_existing_collection(
    spark, source, collection, tmp_path, reports
):
    stale_task_dir = tmp_path / "collection" / "_temporary" / "0" / "task_1"
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-0.json").write_text('{"Country": "From a stopped run"}')
    for _ in range(2):
        assert load_csv_files(spark, source, collection) == 2

    assert_same_rows(collection.read(spark), [COMPLETE_ROW] * 2)
    lines = next((tmp_path / "collection").glob("part-*")).read_text().splitlines()
    assert json.loads(lines[0]) == dict(zip(DOCUMENT_FIELDS.values(), COMPLETE_ROW))
    assert (
        "Inserted 2 documents" in reports.text and "Skipped 3 malformed" in reports.text
    )


def test_load_empties_collection_only_with_allow_empty(
    spark, source, collection, tmp_path
):
    load_csv_files(spark, source, collection)
    (empty_csv := tmp_path / "empty.csv").write_text(CSV.splitlines()[0])
    with pytest.raises(ValueError, match="no complete row"):
        load_csv_files(spark, str(empty_csv), collection)
    assert collection.read(spark).count() == 2
    assert load_csv_files(spark, str(empty_csv), collection, allow_empty=True) == 0
    assert collection.read(spark).isEmpty()


def test_model_table_export_loads_into_collection(
    spark, data_dir, collection, tmp_path
):
    model_df = side_tables.build_model_table(spark, data_dir, str(tmp_path / "csv"))
    assert load_csv_files(spark, str(tmp_path / "csv"), collection) > 0
    expected_df = drop_incomplete(
        missing_to_null(model_df.select(*MODEL_TABLE_SCHEMA.names))
    )
    assert_same_rows(collection.read(spark), expected_df, tolerance=0)


def test_discover_returns_only_known_fields_present_in_documents(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"Crop": 7, "Area": "1.5", "yield": 2}\n{"Area": true}\n'
    )
    df = DocumentCollection.folder(str(tmp_path)).discover(spark)
    assert df.columns == ["crop", "area"]
    assert_same_rows(df, [("7", 1.5), (None, None)])


def test_collection_supports_other_spark_data_sources(spark, source, tmp_path):
    collection = DocumentCollection("parquet", {"path": str(tmp_path / "parquet")})
    load_csv_files(spark, source, collection)
    assert_same_rows(collection.discover(spark), [COMPLETE_ROW] * 2)


def test_mongodb_uri_is_parsed_into_connector_options():
    # The host is a placeholder; no connection is made.
    collection = DocumentCollection.at(
        "mongodb://db.invalid:27017/farms.crops?tls=true"
    )
    uri = "mongodb://db.invalid:27017/?tls=true"
    assert collection == DocumentCollection.mongodb(uri, "farms", "crops")
    assert "db.invalid" not in repr(collection)
    with pytest.raises(ValueError):
        DocumentCollection.at("mongodb://db.invalid/farms")


def test_rows_round_trip_through_json_documents(spark, any_tables):
    table = pq.read_table(f"{any_tables}/crop_data.parquet")
    rows_by_id = {row.pop("doc_id"): row.values() for row in table.to_pylist()}
    result = documents.rows_to_documents(spark, any_tables).collect()
    assert sorted(row.doc_id for row in result) == sorted(rows_by_id)
    for doc_id, body, n_null_fields in result:
        values = [
            None if isinstance(v, float) and math.isnan(v) else v
            for v in rows_by_id[doc_id]
        ]
        assert list(json.loads(body).items()) == list(
            zip(DOCUMENT_FIELDS.values(), values)
        )
        assert n_null_fields == values.count(None) and "\n" not in body


def test_infinity_is_written_as_null(spark):
    result_df = to_documents(
        spark.sql("SELECT double('inf') AS x, 1 AS n"), {"x": "X", "n": "N"}
    )
    assert_same_rows(result_df, [('{"X":null,"N":1}', 1)])


def test_parse_documents_isolates_invalid_fields_and_preserves_number_formatting(spark):
    # Synthetic JSON bodies mapped to their expected rows.
    expected_by_body = {
        '{"Country":"A","Year":{"a":1,"a":2},"Yield":2}': ("A", None, None, 2.0),
        '{"Country": 1.50 ,"Crop":1E2,"Year":2001}': ("1.50", "1E2", 2001, None),
        r'{"\u0043r\u006Fp":-0.10,"\u0059ear" : "2001"}': (None, "-0.10", None, None),
        r'{"Crop":"\"Year\":\"1","Year":"1","Year":7}': (None, '"Year":"1', 7, None),
        '{"Crop":01,"Yield":2}': (None, None, None, None),
    }
    df = create_local_dataframe(spark, zip(expected_by_body), "body string")
    parsed_df = parse_documents(df, MODEL_TABLE_SCHEMA, DOCUMENT_FIELDS)
    assert_same_rows(
        parsed_df.select("country", "crop", "crop_year", "yield"),
        expected_by_body.values(),
    )


def test_load_exports_uses_per_file_headers(spark, collection, tmp_path, reports):
    (source := tmp_path / "exports").mkdir()
    field_names = list(DOCUMENT_FIELDS.values())
    header = ",".join(field_names)
    reversed_header = ",".join(reversed(field_names))
    (source / "a.csv").write_text(
        f',{header}\n0," Two\nlines",Rye,2001,1,2,3,4,5,6\n1,NA\n'
    )
    (source / "[b] 1%.csv").write_text(
        f",{reversed_header}\n2,6,5,4,3,2,1,2001,Rye,Ava\n3\n"
    )
    common_values = ("Rye", 2001, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)

    records_df = load_exports(spark, str(source), collection)

    loaded_rows = [(0, " Two\nlines", *common_values), (2, "Ava", *common_values)]
    incomplete_rows = [(i, *[None] * 9, False) for i in (1, 3)]
    assert_same_rows(
        records_df, [*((*row, True) for row in loaded_rows), *incomplete_rows]
    )
    stored_df = spark.read.json(str(tmp_path / "collection")).select(
        "Unnamed: 0", *field_names
    )
    assert_same_rows(stored_df, loaded_rows)
    assert "Inserted 2 documents" in reports.text
