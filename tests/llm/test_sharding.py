"""Tests for the Feistel permutation and for assigning and writing shards."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from acrewise.llm import queries
from acrewise.llm.sharding import Permutation, assign_shards, write_shards
from acrewise.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((doc_id, f"text {doc_id}") for doc_id in range(100, 400)),
    *[(7, "repeated")] * 150,
    (None, "no id"),
    (None, None),
    (-1, "long " * 100_000),
]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.backward(positions), indices)


def test_permutation_is_uncorrelated_across_indices_and_seeds():
    indices = np.arange(100_000)
    first, second = (
        Permutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for a, b in [(indices, first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.02


def test_permutation_supports_a_trillion_rows_and_rejects_out_of_range_indices():
    permutation = Permutation(10**12)
    indices = np.array([0, 5, 10**12 - 1])
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)
    with pytest.raises(ValueError):
        permutation.forward(np.array([10**12]))


def assert_contiguous_shard_positions(sharded_rows: list, n_shards: int) -> None:
    assert sorted(row.slot * n_shards + row.shard for row in sharded_rows) == list(
        range(len(sharded_rows))
    )
    assert all(0 <= row.shard < n_shards for row in sharded_rows)


def test_shard_assignment_is_complete_and_independent_of_partitioning(spark, shuffled):
    sharded_rows = assign_shards(make_documents(spark, ROWS), 8).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(ROWS)
    assert_contiguous_shard_positions(sharded_rows, 8)
    assert_same_rows(
        assign_shards(make_documents(spark, ROWS[::-1], 5), 8), sharded_rows
    )


def test_inverse_permutation_recovers_row_from_shard_and_slot(spark):
    sharded_rows = assign_shards(
        make_documents(spark, [(i, "") for i in range(99)]), 4, seed=9
    ).collect()
    positions = np.array([row.slot * 4 + row.shard for row in sharded_rows])
    assert Permutation(99, 9).backward(positions).tolist() == [
        row.doc_id for row in sharded_rows
    ]


def test_write_shards_sorts_by_slot_and_preserves_columns(spark, tmp_path, shuffled):
    sharded_df = assign_shards(with_clashing_columns(make_documents(spark, ROWS)), 3)
    assert_same_rows(write_shards(sharded_df, str(tmp_path / "shards")), sharded_df)
    assert (
        sharded_df.first()["position"] == "position"
        and sharded_df.columns.count("shard") == 1
    )
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_empty_input_produces_empty_shards(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, []), 8)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_shuffled_shards_query_reports_text_sizes_and_checksums(spark, data_dir):
    result = queries.shuffled_shards(spark, data_dir).collect()
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert_contiguous_shard_positions(result, 8)
