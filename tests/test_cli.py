"""End-to-end tests that run the jobs through the CLI."""

from pathlib import Path

import pytest

from acrewise.cli import main
from acrewise.plans import models
from acrewise.plans.catalog import discover_queries
from acrewise.sources.collection import DocumentCollection
from acrewise.sources.snapshots import SnapshotTable
from tests.helpers import assert_same_rows, collect_column


@pytest.fixture
def run(spark, tmp_path, reports):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def model_csv(tmp_path):
    """Write a synthetic CSV where yield is temperature / 10, plus 3 for beet; return its path."""
    lines = ["Country,Crop,Year,Area,Production,Rainfall,Temperature,Pesticide,Yield"]
    for n in range(700):
        crop, yield_offset = ("Beet", 3) if n % 2 else ("Rye", 0)
        lines.append(
            f"Ava,{crop},2001,{n},{n % 11},1,{n % 29},1,{n % 29 / 10 + yield_offset}"
        )
    (tmp_path / "rows.csv").write_text("\n".join(lines))
    return str(tmp_path / "rows.csv")


def test_load_train_and_score(spark, run, model_csv, tmp_path, reports):
    assert run("load @rows.csv @collection") == 0
    assert run("train @collection @model") == 0
    for expected_text in (
        "Schema",
        "Sample rows",
        "Column profile",
        "has 700 rows",
        "Removed 0 of 700",
    ):
        assert expected_text in reports.text
    (sample,) = [
        text
        for text in reports.messages
        if text.startswith("Sample of test predictions")
    ]
    assert len(sample.splitlines()) == 2 + 100

    request_sql = "VALUES ('New', 'Beet', 1, 1, 20) AS t(country, crop, production, area, temperature)"
    spark.sql(request_sql).selectExpr("*", "7 AS request_id").write.parquet(
        str(tmp_path / "requests")
    )
    assert run("score @model @requests @scored") == 0
    scored_df = spark.read.parquet(str(tmp_path / "scored"))
    assert collect_column(scored_df, "prediction") == [pytest.approx(5, abs=0.05)]
    assert run("answer @model @requests @answers") == 0
    responses_df = spark.read.parquet(str(tmp_path / "answers" / "data"))
    assert collect_column(responses_df, "prediction") == collect_column(
        scored_df, "prediction"
    )

    assert run("train @collection @model") == 1
    assert "already exists" in reports.text


def test_train_reports_missing_fields(run, tmp_path, reports):
    (tmp_path / "a.json").write_text(
        '{"Country":"A","Crop":"B","Area":1,"Production":1,"yield":1}'
    )
    assert run("train @a.json @model") == 1
    assert "absent: temperature, yield" in reports.text
    assert not (tmp_path / "model").exists()


def test_replacing_saved_model_requires_overwrite(spark, awkward_dir, tmp_path):
    with pytest.raises(FileExistsError):
        models.score_with_saved_model(spark, awkward_dir, str(tmp_path))
    assert models.score_with_saved_model(
        spark, awkward_dir, str(tmp_path), overwrite=True
    ).count()


def test_load_matches_columns_by_header_name(spark, run, tmp_path, reports):
    header = ",Country,Crop,Year,production,Area,Rainfall,Temperature,Pesticide,Yield"
    (tmp_path / "a.csv").write_text(
        f"{header}\n0,Ava,Rye,2001,5000,10,3,4,5,6\n1,Ava\n"
    )
    (tmp_path / "b.csv").write_text(
        header.replace("Area", "Acres") + "\n0,B,Rye,2001,1,2,3,4,5,6"
    )
    assert run("load @a.csv @collection") == 0
    assert run("load @b.csv @collection") == 1 and "must name Area" in reports.text
    stored_df = DocumentCollection.folder(str(tmp_path / "collection")).read(spark)
    assert_same_rows(
        stored_df.select("country", "area", "production"), [("Ava", 10.0, 5000.0)]
    )


def test_reads_csv_with_unnamed_index_and_short_rows(spark, run, tmp_path, reports):
    (tmp_path / "export.csv").write_text(",Area,Value\n0,Hill,10\n1,Dale\n2,Fen,20\n")
    assert run("inspect @export.csv") == 0 and "Unnamed: 0" in reports.text
    assert run("clean @export.csv @clean") == 0
    cleaned_df = spark.read.csv(str(tmp_path / "clean"), header=True).select(
        "Area", "Value"
    )
    assert_same_rows(cleaned_df, [("Hill", "10.0"), ("Dale", "15.0"), ("Fen", "20.0")])
    assert run("load @export.csv @collection --infer") == 0
    loaded_df = spark.read.json(str(tmp_path / "collection"))
    assert_same_rows(loaded_df.select("Unnamed: 0", "Value"), [(0, 10.0), (2, 20.0)])


def test_query_store_option_sets_export_path(run, awkward_dir, tmp_path, reports):
    assert run(f"query csv_sink {awkward_dir} --store @export") == 0
    assert list((tmp_path / "export").glob("part-*.csv"))
    assert run(f"query row_count {awkward_dir} --store @export") == 1
    assert "stores nothing" in reports.text


def test_ingestion_jobs(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("State\ns,d,2001,Rye,1,,3,4,5\ncut\n")

    assert run("normalize @inbox @records") == 0
    assert run("normalize @inbox @records") == 1
    assert collect_column(spark.read.text(str(tmp_path / "records")), "value") == [
        "s,d,2001,Rye,1,0,3,4,5"
    ]

    assert (
        run("merge @inbox @table")
        == run("merge @inbox @table")
        == run("compact @table")
        == 0
    )
    assert collect_column(
        SnapshotTable(spark, str(tmp_path / "table")).read(), "production"
    ) == ["0"]

    assert run("watch normalize @inbox @stream") == 0
    assert collect_column(
        spark.read.parquet(str(tmp_path / "stream" / "data")), "production"
    ) == ["0"]

    assert run("ingest @inbox @record_lines.parquet") == 0
    assert run("query rejected_records @ --output @rejected") == 0
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "line_no", "reason"
    )
    assert_same_rows(rejected_df, [(0, "header"), (2, "too_few_fields")])


def test_inspect_and_clean(spark, run, tmp_path, reports):
    (tmp_path / "rain.csv").write_text("Place,mm\nHill,10\nDale,..\nFen,21\n")
    assert run("inspect @rain.csv") == 0
    assert "Fen" in reports.text
    assert run("clean @rain.csv @clean --coerce mm --truncate mm") == 0
    cleaned_df = spark.read.csv(str(tmp_path / "clean"), header=True)
    assert_same_rows(
        cleaned_df, [("0", "Hill", "10"), ("1", "Dale", "15"), ("2", "Fen", "21")]
    )


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in discover_queries().items():
        assert f"`{name}`" in query_docs and query.__doc__.splitlines()[0] in query_docs
