"""Join fact rows to a lookup table of aggregates, handling any table size and key skew."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from acrewise.functions.columns import all_of, named, sum_of
from acrewise.sources.tables import create_local_dataframe
from acrewise.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_KEY_BUCKETS = 2**16
_SALTS_PER_SHARE = 4
_STREAM_SALTS = 16


@dataclass(frozen=True)
class LookupTable:
    """A table with one row (or a small fixed number) per join key, and its measured size.

    It is broadcast only if that size is within `BROADCAST_LIMIT_BYTES`; Spark's in-memory hash
    table may be a few times larger. Bigger tables use a shuffle join with hot keys salted.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_bytes: int

    @classmethod
    def store(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize `rows` to shared storage, measuring their size during the write."""
        size_observation = Observation()
        materialized_df = materialize(
            rows.observe(
                size_observation, F.sum(_estimate_row_bytes(rows)).alias("n_bytes")
            )
        )
        return cls(materialized_df, tuple(keys), size_observation.get["n_bytes"] or 0)

    @classmethod
    def of_labels(
        cls,
        spark: SparkSession,
        key: str,
        name: str,
        values: Mapping[str, float],
        data_type: str,
    ) -> Self:
        """Build a lookup from a mapping, with its labels in column `key` and values in `name`."""
        df = create_local_dataframe(
            spark, values.items(), f"key string, value {data_type}"
        )
        fixed_bytes = _ROW_OVERHEAD_BYTES + 2 * _FIELD_BYTES
        return cls(
            df.toDF(key, name),
            (key,),
            sum(fixed_bytes + len(label.encode()) for label in values),
        )

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_LIMIT_BYTES

    def select(self, *values: Column | str) -> Self:
        """Select the join keys and `values`, which must be no wider than the current values."""
        return replace(self, rows=self.rows.select(*map(named, self.keys), *values))

    def attach(
        self, facts_df: DataFrame, how: str = "left", match_nulls: bool = False
    ) -> DataFrame:
        """Join this table's value columns onto `facts_df`, which must have the same key columns.

        Args:
            how: Join type, `left` or `inner`.
            match_nulls: Use null-safe equality on the join keys; by default nulls never match.
        """
        key_aliases = {key: f"_key{i}" for i, key in enumerate(self.keys)}
        lookup_df = self.rows.withColumnsRenamed(key_aliases)
        join_condition = all_of(
            (
                named(key).eqNullSafe(F.col(alias))
                if match_nulls
                else named(key) == F.col(alias)
            )
            for key, alias in key_aliases.items()
        )
        if self.is_small:
            return facts_df.join(F.broadcast(lookup_df), join_condition, how).drop(
                *key_aliases.values()
            )

        salting_plan = _SaltingPlan.plan(facts_df, self.keys)
        # Salt by partition ID: it spreads even exact duplicates and is stable across task retries.
        salt = F.spark_partition_id() % salting_plan.n_salts(self.keys)
        exploded_salts = F.explode(
            F.sequence(F.lit(0), salting_plan.n_salts(key_aliases.values()) - 1)
        )
        joined_df = facts_df.withColumn("_salt", salt).join(
            lookup_df.withColumn("_copy", exploded_salts).hint("merge"),
            join_condition & (F.col("_salt") == F.col("_copy")),
            how,
        )
        return joined_df.drop("_salt", "_copy", *key_aliases.values())


@dataclass(frozen=True)
class _SaltingPlan:
    """The key buckets to salt (None for all) and the number of salts to use."""

    hot_buckets: list[int] | None
    spread: int

    @classmethod
    def plan(cls, facts_df: DataFrame, keys: Sequence[str]) -> Self:
        """Find skewed buckets: those with more rows than an average shuffle partition.

        Counting a fixed number of hash buckets instead of keys bounds the result size. A stream
        cannot be counted in advance, so all of its keys are salted.
        """
        if facts_df.isStreaming:
            return cls(None, _STREAM_SALTS)
        bucket_counts = dict(facts_df.groupBy(_key_bucket(keys)).count().collect())
        n_partitions = int(
            facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_partition = max(
            1.0,
            sum(bucket_counts.values())
            / min(n_partitions, _KEY_BUCKETS // _SALTS_PER_SHARE),
        )
        n_salts = math.ceil(
            _SALTS_PER_SHARE
            * max(bucket_counts.values(), default=1)
            / rows_per_partition
        )
        return cls(
            [
                bucket
                for bucket, count in bucket_counts.items()
                if count > rows_per_partition
            ],
            n_salts,
        )

    def n_salts(self, keys: Sequence[str]) -> Column:
        if self.hot_buckets is None:
            return F.lit(self.spread)
        return F.when(_key_bucket(keys).isin(self.hot_buckets), self.spread).otherwise(
            1
        )


def _key_bucket(keys: Sequence[str]) -> Column:
    # Hash keys as strings so both sides of the join agree even if their integer widths differ.
    return F.pmod(
        F.xxhash64(*(named(key).cast("string") for key in keys)), _KEY_BUCKETS
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    string_bytes = (
        F.coalesce(F.octet_length(named(field.name).cast("string")), F.lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    )
    return sum_of(
        [F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)), *string_bytes]
    )
