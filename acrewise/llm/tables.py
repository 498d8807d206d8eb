"""Intermediate table helpers for jobs with corpus-sized shuffles."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.operators.lookup import LookupTable
from acrewise.session import preferring
from acrewise.workspace import materialize

_CORPUS_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Arrow batches of full texts are held off-heap in the JVM, with a second copy in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A materialized table no longer needs its upstream shuffle files, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def corpus_session_defaults(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply defaults that reduce disk and memory use, unless the session overrides them."""
    return preferring(spark, _CORPUS_SETTINGS)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so it is computed once and survives executor loss."""
    with corpus_session_defaults(df.sparkSession):
        return materialize(df)


def build_lookup_table(df: DataFrame, join_keys: Sequence[str]) -> LookupTable:
    """Materialize and size `df` for joins: broadcast if small, otherwise salted and shuffled."""
    with corpus_session_defaults(df.sparkSession):
        return LookupTable.store(df, join_keys)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions; unpack with `row.*`."""
    return F.struct("*").alias("row")
