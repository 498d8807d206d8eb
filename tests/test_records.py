"""Tests for raw text file ingestion: line parsing rules, sorted output and merging."""

import itertools
import shutil
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from acrewise import FARM_RECORDS, RecordLayout
from acrewise.functions.delimited import split_fields
from acrewise.jobs.normalize import (
    merge_load,
    normalize_files,
    read_records,
    write_records,
)
from acrewise.operators import records
from acrewise.plans import deliveries
from acrewise.plans.deliveries_sql import LATEST_RECORDS, TRIMMED_RECORDS
from acrewise.sources.snapshots import SnapshotTable
from acrewise.sources.tables import create_local_dataframe, read_table
from acrewise.sources.text import read_lines, read_numbered_lines
from tests.awkward_tables import SCHEMAS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    connect_duckdb,
)

HEADER = "State,D,Y,C,A,P,R,T,X"

# Synthetic lines (most deliberately malformed) mapped to expected output; None means dropped.
FIRST_LINE_CASES = {
    HEADER: None,
    "United States,d,2001,Rice,1,2,3,4,5": None,
    "state,D,Y,C,A,P,R,T,X": "state,D,Y,C,A,P,R,T,X",
}
SUBSEQUENT_LINE_CASES = {
    HEADER: HEADER,
    " padded ,\td,2001,Rice,1,2,3,4,5 ": "padded,d,2001,Rice,1,2,3,4,5",
    "\xa0no-break,d,2001,Rice,1,2,3,4,5": "\xa0no-break,d,2001,Rice,1,2,3,4,5",
    "blanks,d,2001,Rice,, ,3,4,5": "blanks,d,2001,Rice,0,0,3,4,5",
    "empty last,d,2001,Rice,1,2,3,4,": None,
    "blank last,d,2001,Rice,1,2,3,4, ": "blank last,d,2001,Rice,1,2,3,4,0",
    "commas,d,2001,Rice,1,2,3,4,5,,": "commas,d,2001,Rice,1,2,3,4,5",
    "ten,d,2001,Rice,1,2,3,4,5,6": None,
    'quoted,d,2001,"Rice, paddy",1,2,3,4,5': None,
    ",,2001,Rice,abc,2,3,4,5": ",,2001,Rice,abc,2,3,4,5",
    "A,d,2001,Rice,1,2,3,4,5": "A,d,2001,Rice,1,2,3,4,5",
    "A B,d,2001,Rice,1,2,3,4,5": "A B,d,2001,Rice,1,2,3,4,5",
    "": None,
}


def read_output_lines(folder) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(folder.glob("part-*"))
    ).splitlines()


@pytest.fixture
def tiny_splits(spark):
    """Configure many small input splits, multiple splits per task and small Arrow batches."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_normalize_files_writes_sorted_records(spark, tmp_path, shuffled):
    (source := tmp_path / "in").mkdir()
    for i, (first_line, line_end) in enumerate(
        zip(FIRST_LINE_CASES, ["\n", "\r\n", "\n"])
    ):
        (source / f"{i}.csv").write_text(
            line_end.join([first_line, *SUBSEQUENT_LINE_CASES])
        )
    valid_lines = [
        line
        for line in [*FIRST_LINE_CASES.values(), *[*SUBSEQUENT_LINE_CASES.values()] * 3]
        if line
    ]
    expected = sorted(
        valid_lines, key=lambda line: ",".join(line.split(",")[:4]).encode()
    )

    assert normalize_files(spark, str(source), str(tmp_path / "out")) == len(expected)

    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == expected
    assert_same_rows(
        read_records(spark, str(tmp_path / "out")), [x.split(",") for x in expected]
    )


def test_existing_output_is_not_overwritten(spark, tmp_path):
    (tmp_path / "in.csv").write_text(HEADER)
    with pytest.raises(FileExistsError):
        normalize_files(spark, str(tmp_path / "in.csv"), str(tmp_path))
    assert (tmp_path / "in.csv").read_text() == HEADER


def test_read_records_raises_after_failed_write(spark, awkward_dir, tmp_path):
    normalized = records.normalize(read_table(spark, awkward_dir, "record_lines"))
    failing_df = normalized.withColumn(
        "area", F.expr("if(line_no = 40, raise_error('lost'), area)")
    )
    with pytest.raises(PySparkException, match="lost"):
        write_records(failing_df, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path / "out"))


def test_line_order_is_preserved_across_splits(spark, tmp_path, tiny_splits):
    sizes = [900, 3, 1, 250, 2, 30]
    for file_no, size in enumerate(sizes):
        (tmp_path / f"{file_no}.txt").write_text("".join(f"{i}\n" for i in range(size)))

    lines = read_lines(spark, str(tmp_path))
    sorted_lines = collect_column(lines.orderBy("file_name", "line_no"), "line_text")
    assert sorted_lines == [str(i) for size in sizes for i in range(size)]
    assert collect_column(lines.where("line_no = 0"), "line_text") == ["0"] * len(sizes)
    assert lines.where("line_text = '1'").where("line_no = 0").isEmpty()

    numbered = read_numbered_lines(spark, str(tmp_path)).select("line_no", "line_text")
    assert_same_rows(numbered, [(i, str(i)) for size in sizes for i in range(size)])


def test_normalize_with_custom_layout(spark):
    layout = RecordLayout(
        ("farm",), ("cows", "hens"), "Farm", "?", keep_trailing_empty=True
    )
    texts = ["Farm,Cows,Hens", "Hill,3,", "Dale,1,2,"]
    lines = create_local_dataframe(
        spark, enumerate(texts), "line_no bigint, line_text string"
    )
    assert_same_rows(records.normalize(lines, layout), [(1, "Hill", "3", "?")])


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_versions(
    spark, shuffled
):
    # Synthetic lines, some deliberately malformed or duplicated.
    rows = [
        ("a", 1, "single,d,y,c,1,2,3,4,5"),
        *[("a", 2, "copies,d,y,c,0,2,3,4,5")] * 2,
        ("b", 2, " copies,d,y,c,,2,3,4,5,,"),
        *[(file, 3, "mixed,Ül,y,c,1,2,3,4,5") for file in ("a", "b", None)],
        *[(file, 4, "mixed,Ül,y,c,1.0,2,3,4,5") for file in ("b", "")],
        ("a", 5, "mixed,Ül,y,c,abc,2,3,4,5"),
        *[(None, line_no, f"no file,d,y,c,{line_no},2,3,4,5") for line_no in (6, 7)],
        *[("a", line_no, ",,,,,,,, ") for line_no in (8, None)],
        *[("a", 9, text) for text in (None, "", "short,d,y,c")] * 2,
    ]
    lines = create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    expected = [
        ("copies", "d", "y", "c", 3, 2, 1),
        ("mixed", "Ül", "y", "c", 6, 3, 3),
        ("no file", "d", "y", "c", 2, 0, 2),
        ("", "", "", "", 2, 1, 1),
    ]
    assert_same_rows(records.find_duplicate_keys(records.normalize(lines)), expected)
    assert records.find_duplicate_keys(records.normalize(lines.limit(0))).isEmpty()


def test_find_duplicate_keys_with_custom_layout(spark):
    layout = RecordLayout(("farm",), ("cows", "hens"), "Farm")
    rows = [
        ("a", i, text) for i, text in enumerate(["Hill,3,1", "Hill,3,1", "Hill,3,2"])
    ]
    lines = create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    duplicates = records.find_duplicate_keys(records.normalize(lines, layout), layout)
    assert_same_rows(duplicates, [("Hill", 3, 1, 2)])


def test_approx_distinct_counts_are_within_five_percent(spark, any_tables):
    result = deliveries.approx_distinct_profile(spark, any_tables).collect()
    assert [row.field_name for row in result] == [*FARM_RECORDS.fields, "record_key"]
    with connect_duckdb(any_tables) as connection:
        for name, n_records, estimate in result:
            expr = (
                "(state, district, crop_year, crop)" if name == "record_key" else name
            )
            sql = f"SELECT count(*), count(DISTINCT {expr}) FROM ({TRIMMED_RECORDS})"
            [(n_lines, exact)] = connection.sql(sql).fetchall()
            assert n_records == n_lines
            assert abs(estimate - exact) <= 0.05 * exact


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, awkward_dir, tmp_path
):
    lines = read_table(spark, awkward_dir, "record_lines")
    files = sorted(set(collect_column(lines, "file_name")))
    scenarios = [
        [files],
        [files[3:], files[:4], files[:4]],
        [files[::2], files[1::2], files[:1]],
    ]
    for i, batches in enumerate(scenarios):
        table = SnapshotTable(spark, str(tmp_path / str(i)))
        for batch in batches:
            merge_load(lines.where(F.col("file_name").isin(batch)), table)
        assert_matches_sql(table.read().drop("landed_at"), LATEST_RECORDS, awkward_dir)


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    def make_batch(day: int, *texts: str):
        landed_at = itertools.repeat(datetime(2024, 1, day, tzinfo=UTC))
        rows = zip(itertools.repeat(f"{day}.csv"), itertools.count(), texts, landed_at)
        return create_local_dataframe(spark, rows, SCHEMAS["record_lines"])

    def read_snapshot():
        return table.read().select("state", "area")

    table = SnapshotTable(spark, str(tmp_path))
    merge_load(
        make_batch(1, "a,d,y,c,1,0,0,0,0", "a,d,y,c,2,0,0,0,0", "b,d,y,c,3,0,0,0,0"),
        table,
    )
    updates = make_batch(
        2, "a,d,y,c,4,0,0,0,0", "b,d,y,c,cut short", "c,d,y,c,5,0,0,0,0"
    )
    merge_load(updates, table)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert_same_rows(read_snapshot(), [("a", "1"), ("a", "2"), ("b", "3")])

    merge_load(updates, table)
    assert_same_rows(read_snapshot(), [("a", "4"), ("b", "3"), ("c", "5")])


def test_merge_writes_only_incremental_records_until_compaction(
    spark, data_dir, tmp_path
):
    lines = read_table(spark, data_dir, "record_lines")
    table = SnapshotTable(spark, str(tmp_path))
    is_latest_file = (
        F.col("file_name") == lines.orderBy(F.desc("landed_at")).first().file_name
    )
    merge_load(lines.where(~is_latest_file), table)
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    merge_load(lines.where(is_latest_file), table)

    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes_before.items()
    )
    new_files = [
        str(file) for file in tmp_path.rglob("*.parquet") if file not in mtimes_before
    ]
    assert (
        0
        < spark.read.parquet(*new_files).count()
        <= lines.where(is_latest_file).count()
    )

    obsolete_dirs = table.compact()
    assert len(obsolete_dirs) == 2 and table.compact() == obsolete_dirs
    for folder in obsolete_dirs:
        shutil.rmtree(folder)
    merge_load(lines.where(is_latest_file), table)
    assert_matches_sql(table.read().drop("landed_at"), LATEST_RECORDS, data_dir)


def test_split_fields_returns_empty_array_when_all_fields_are_empty(spark):
    lines = create_local_dataframe(spark, [("",), (",,",), (",a,",)], "line string")
    assert collect_column(
        lines.select(split_fields(F.col("line")).alias("f")), "f"
    ) == [[], [], ["", "a"]]
