"""Test that every corpus query recovers from task failures."""

import os
import re

import pytest

from acrewise.llm import queries
from acrewise.sources.tables import read_table
from tests.helpers import assert_same_rows, get_query_plan
from tests.test_scale import fail_first_task_attempts

QUERIES = [
    queries.page_articles,
    queries.toxicity_scores,
    queries.stored_token_ids,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.shuffled_shards,
    queries.benchmark_contamination,
    queries.quality_scores,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_by_task_retries_and_repartitioning(
    spark, query, monkeypatch
):
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = query(spark, small_dir).collect()

    def read_table_with_failures(*args):
        return fail_first_task_attempts(read_table(*args).repartition(3))

    monkeypatch.setattr(queries, "read_table", read_table_with_failures)
    result = query(spark, small_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    assert_same_rows(result, expected)
