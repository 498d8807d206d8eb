"""Tests for scalability and fault tolerance: scans, shuffles, data skew and task retries."""

from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise import FARM_RECORDS, workspace
from acrewise.ml.linear import RIDGE, tune_linear
from acrewise.operators import records
from acrewise.operators.lookup import LookupTable
from acrewise.operators.ordering import number_sorted_rows
from acrewise.plans import documents, features, models, preparation, side_tables, steps
from acrewise.plans.inputs import read_labelled_rows
from acrewise.sources.collection import DocumentCollection
from tests.helpers import assert_same_rows, collect_column, get_query_plan

N_ROWS = 24_000


def max_partition_fraction(df: DataFrame) -> float:
    sizes = collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def count_scans(df: DataFrame, action) -> float:
    """Return the number of times `action` scans `df`."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    action(df.mapInArrow(count_rows, df.schema))
    return rows_read.value / df.count()


def rows_per_shuffle(df: DataFrame) -> list[int]:
    """Run `df` and return each shuffle's row count in order. Joins and unions are unsupported."""
    df.collect()
    row_counts = []
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName().endswith("QueryStage") or node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            row_counts.insert(0, node.metrics().apply("shuffleRecordsWritten").value())
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return row_counts


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits all its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task is lost on purpose.")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "query",
    [
        steps.blank_to_default,
        documents.collection_scan,
        documents.malformed_csv_lines,
        preparation.percentile_trim,
        side_tables.build_model_table,
        features.assemble_features,
        models.linear_regression,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, query):
    assert " Exchange " not in get_query_plan(query(spark, data_dir))


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(preparation.iqr_filter(spark, data_dir))
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert "GreaterThan(yield,0.0)" in pushed_filters
    assert "ReadSchema: struct<doc_id:bigint,yield:double>" in plan


def test_each_document_is_parsed_once(spark, data_dir):
    for query in (documents.collection_scan, documents.required_field_check):
        assert get_query_plan(query(spark, data_dir)).count("from_json(") == 1


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, shuffled, hot_key
):
    facts = spark.range(0, N_ROWS, numPartitions=24)
    facts = facts.selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key")
    table = LookupTable.store(
        spark.range(N_ROWS).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    joined = table.attach(facts)

    assert "Broadcast" not in get_query_plan(joined)
    assert max_partition_fraction(joined) < 0.3
    assert_same_rows(joined, facts.selectExpr("key", "-key"))


def test_sort_distributes_duplicate_records_across_partitions(spark, shuffled):
    fields = [
        f"if(id % 2 = 0, 'same', string(id)) AS {name}" for name in FARM_RECORDS.fields
    ]
    df = spark.range(N_ROWS).selectExpr(
        "'a.csv' AS file_name", "id AS line_no", *fields
    )
    partition_df = records.sort_records(df).select(F.spark_partition_id().alias("task"))
    partition_ids = collect_column(partition_df, "task")
    assert max(map(partition_ids.count, set(partition_ids))) < 0.25 * N_ROWS


def test_find_duplicate_keys_final_shuffle_size_for_unique_records(spark, shuffled):
    fields = [f"string(id) AS {name}" for name in FARM_RECORDS.fields]
    df = spark.range(N_ROWS).selectExpr("'a.csv' AS file_name", *fields)
    assert rows_per_shuffle(records.find_duplicate_keys(df))[-1] == N_ROWS


@pytest.mark.parametrize("variant", ["0", "id div 2", "id"])
def test_hot_record_key_is_pre_aggregated_before_final_shuffle(
    spark, shuffled, variant
):
    key_cols = [f"'same' AS {name}" for name in FARM_RECORDS.key]
    value_cols = [
        f"string({variant}) AS {name}" for name in ("file_name", *FARM_RECORDS.measures)
    ]
    duplicates = records.find_duplicate_keys(
        spark.range(N_ROWS).selectExpr(*key_cols, *value_cols)
    )
    assert rows_per_shuffle(duplicates)[-1] <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_row_numbers_are_correct_after_task_retries(spark, shuffled):
    sorted_df = fail_first_task_attempts(spark.range(1000).orderBy(F.desc("id")))
    assert_same_rows(
        number_sorted_rows(sorted_df, "no"), [(1000 - n, n) for n in range(1000)]
    )


def test_load_counts_and_writes_rows_exactly_once_with_task_retries(spark, tmp_path):
    collection = DocumentCollection.folder(str(tmp_path / "collection"))
    df = spark.range(1000)
    assert collection.replace(fail_first_task_attempts(df)) == 1000
    assert_same_rows(collection.read(spark, df.schema), df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert workspace.shared_folder(mock_spark) == "hdfs:///shared"


def test_temporary_table_cleanup_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    (unrelated_file := tmp_path / "from-another-job").touch()
    with workspace.temporary_table(spark.range(3)) as table:
        assert table.count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert list(tmp_path.iterdir()) == [unrelated_file]
