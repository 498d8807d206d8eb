"""Deterministically shuffle a corpus into shards using a Feistel permutation of its row numbers.

A Feistel network permutes the integers below a power of four. Reapplying it to any out-of-range
result (cycle walking) restricts it to a permutation of the rows (Black and Rogaway, 2002). A row
number therefore maps to its shard and slot, and back, without a lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.functions.columns import named
from acrewise.llm.arrays import mix
from acrewise.llm.tables import corpus_session_defaults
from acrewise.operators.ordering import number_rows

_N_KEYS = 6
_SHARD_COLUMNS = ("shard", "slot")


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers in `[0, size)`."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (`slot * n_shards + shard`) back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix(np.array([self.seed % 2**64], np.uint64))
        return mix(seed + np.arange(1, _N_KEYS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to before {self.size} are permuted."
            )
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix(right + key) & mask)
            # Swap the halves at the end so that reversing the round keys inverts the network.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `shard` and `slot` (index within the shard) columns, replacing any with those names.

    Shard sizes differ by at most one row, and slots are consecutive from 0. The result depends on
    the rows and the seed, not on the input partitioning. Rows are numbered by `order_by`, nulls
    first, with ties broken by a hash of all columns; duplicate rows each get their own slot.
    Texts of any length, including nulls, pass through unchanged. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    data_columns = [name for name in docs.columns if name.lower() not in _SHARD_COLUMNS]
    aliases = {name: f"column{idx}" for idx, name in enumerate(data_columns)}
    aliased_df = docs.select(
        *(named(name).alias(alias) for name, alias in aliases.items())
    )
    string_columns = [F.col(alias).cast("string") for alias in aliases.values()]
    row_hash = F.xxhash64(
        *string_columns, *(column.isNull() for column in string_columns)
    )
    # Duplicate rows are interchangeable, so the partition id can spread them across ranges.
    aliased_df = aliased_df.withColumn("origin", F.spark_partition_id())
    with corpus_session_defaults(docs.sparkSession):
        sort_keys = [*(aliases[name] for name in order_by), row_hash, "origin"]
        numbered_df = number_rows(aliased_df, sort_keys, "number", start=0)
    permutation = Permutation(numbered_df.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return numbered_df.withColumn("position", permute("number")).select(
        *(F.col(alias).alias(name) for name, alias in aliases.items()),
        (F.col("position") % n_shards).cast("int").alias("shard"),
        F.expr(f"position div {n_shards:d}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of `assign_shards` to the new directory `path` and return the stored rows.

    Each shard is a `shard=N` partition whose Parquet files are in slot order when read by file
    name. Multiple tasks can write one shard, so the shard count does not limit parallelism.
    """
    spark: SparkSession = sharded_df.sparkSession
    with corpus_session_defaults(spark):
        sharded_df.orderBy(*_SHARD_COLUMNS).write.partitionBy("shard").parquet(path)
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(path)
        .select(*map(named, sharded_df.columns))
    )
