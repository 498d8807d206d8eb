"""Test that streaming results are independent of batching, input order and restarts."""

import os
import shutil

import pytest

from acrewise import YIELD_ROLES
from acrewise.jobs.load import load_csv_files
from acrewise.plans import streams
from acrewise.plans.inputs import SPLITTER, save_ridge_model
from acrewise.session import ROCKSDB_STATE_STORE_CONF
from acrewise.sources.collection import DocumentCollection
from acrewise.sources.tables import stream_table
from acrewise.sources.text import stream_lines
from acrewise.streaming.deliveries import (
    append_to_collection,
    normalize_line_stream,
    track_quality,
)
from acrewise.streaming.monitoring import track_errors
from tests.awkward_tables import make_tables, write_part
from tests.helpers import assert_same_rows, collect_column

STREAMED_TABLES = {
    streams.stream_normalize_records: "record_lines",
    streams.stream_record_quality: "record_lines",
    streams.stream_load_collection: "crop_csv_lines",
    streams.stream_column_profile: "crop_data",
    streams.stream_score_requests: "yield_requests",
    streams.stream_request_drift: "yield_requests",
}


def run_incrementally_with_restart(tmp_path, table_name, run_query):
    """Stream the edge-case table in two runs, newest rows first, and return the final result.

    Simulate a failure after the first run writes its output but before it commits the batch,
    so that the second run replays it.
    """
    tables = make_tables()
    stream_dir = tmp_path / "stream"
    rows = tables.pop(table_name)[::-1]
    for name, other_rows in tables.items():
        write_part(tmp_path, name, other_rows)
    write_part(tmp_path, table_name, rows[::2], part=0)
    run_query(str(tmp_path), str(stream_dir))
    for commit in (stream_dir / "checkpoint" / "commits").iterdir():
        commit.unlink()
    write_part(tmp_path, table_name, rows[1::2], part=1)
    result = run_query(str(tmp_path), str(stream_dir))
    assert (stream_dir / "checkpoint" / "commits" / "1").exists()
    return result


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_query_handles_out_of_order_batches_and_replay(
    spark, awkward_dir, tmp_path, query
):
    result = run_incrementally_with_restart(
        tmp_path, STREAMED_TABLES[query], lambda *dirs: query(spark, *dirs)
    )
    assert_same_rows(result, query(spark, awkward_dir))


def test_error_monitor_handles_out_of_order_batches_and_replay(
    spark, awkward_dir, tmp_path
):
    save_ridge_model(spark, awkward_dir, model_path := str(tmp_path / "model"))

    def run_query(data_dir, stream_dir):
        test_df = SPLITTER.test(stream_table(spark, data_dir, "crop_data"))
        return track_errors(
            test_df, model_path, YIELD_ROLES, ["crop_year"], stream_dir
        ).catch_up()

    result = run_incrementally_with_restart(tmp_path, "crop_data", run_query)
    assert_same_rows(result, streams.stream_error_monitor(spark, awkward_dir))


def test_running_stream_ingests_new_text_files(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    job = normalize_line_stream(
        stream_lines(spark, str(input_dir)), str(tmp_path / "stream")
    )
    query = job.start("100 milliseconds")
    try:
        for name in "ab":
            (tmp_path / name).write_text(
                f"State,D,Y,C,A,P,R,T,X\n {name} ,d,y,c,,2,3,4,5\n"
            )
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [(1, "a", "0"), (1, "b", "0")]
    assert_same_rows(job.catch_up().select("line_no", "state", "area"), expected)


def test_stream_ingests_files_with_old_modification_times(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    job = normalize_line_stream(
        stream_lines(spark, str(input_dir)), str(tmp_path / "stream")
    )
    for name, mtime in [("fresh", 1.7e9), ("stale", 1e9)]:
        (input_dir / name).write_text(f"{name},d,y,c,1,2,3,4,5")
        os.utime(input_dir / name, (mtime, mtime))
        result = job.catch_up()
    assert sorted(collect_column(result, "state")) == ["fresh", "stale"]


def test_request_id_state_uses_rocksdb_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    streams.stream_score_requests(spark, awkward_dir, str(tmp_path))
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert not any(spark.conf.get(name, None) for name in ROCKSDB_STATE_STORE_CONF)


def test_empty_stream_returns_empty_result(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = track_quality(
        stream_lines(spark, str(tmp_path / "inbox")), str(tmp_path / "stream")
    )
    assert job.catch_up().collect() == []


def test_stream_appends_to_existing_collection(spark, tmp_path):
    for name in ("loaded", "streamed"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "rows.csv").write_text(
            f"header\n{name},Rye,2001,1,2,3,4,5,6\n"
        )
    collection = DocumentCollection.folder(str(tmp_path / "collection"))
    load_csv_files(spark, str(tmp_path / "loaded"), collection)

    lines = stream_lines(spark, str(tmp_path / "streamed"))
    append_to_collection(lines, collection, str(tmp_path / "stream")).catch_up()

    assert sorted(collect_column(collection.discover(spark), "country")) == [
        "loaded",
        "streamed",
    ]


def test_earlier_batches_can_be_deleted_after_log_compaction(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    job = track_quality(stream_lines(spark, str(input_dir)), str(tmp_path / "stream"))
    for i, day in enumerate([1, 2, 1, 3]):
        (input_dir / str(i)).write_text("s,d,y,c,1,2,3,4,5\ncut")
        os.utime(input_dir / str(i), (86_400 * day, 86_400 * day))
        job.catch_up()
        for folder in job.compact():
            shutil.rmtree(folder)
    assert collect_column(job.read().orderBy("landed_day"), "n_lines") == [4, 2, 2]
    assert len(list((tmp_path / "stream").glob("*/batch_id=*"))) == 2
