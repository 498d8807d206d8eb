"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.sources.tables import create_local_dataframe

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO",
    "ÉTÉ été İstanbul Kelvin ß",
    "no break em　wide   \x85 \x1c x",
    "nul\x00inside nul\x00 nul",
    "😀 漢字かな 😀😀",
    "it's  they'll 'd  '  x's\n\n\n  end  ",
    "x" * 5000,
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "row size draw copies words score place shard slot number origin position label".split()


def make_documents(
    spark: SparkSession, rows, n_partitions: int = 3, schema: str = DOCS_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).repartition(n_partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def words(
    rng: random.Random, n_words: int, vocab_size: int = 5000, stem: str = "w"
) -> list[str]:
    return [f"{stem}{rng.randrange(vocab_size)}" for _ in range(n_words)]


def make_prose(
    rng: random.Random, n_words: int, vocab_size: int = 5000, stem: str = "w"
) -> str:
    return " ".join(words(rng, n_words, vocab_size, stem))


def lower_ascii(text: str | None) -> bytes:
    return (text or "").encode().lower()
