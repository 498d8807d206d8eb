"""Intermediate tables kept in shared storage so that they survive executor loss.

They are stored as Parquet instead of `checkpoint()` files, so later reads benefit from column
pruning and row group skipping.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from acrewise.filesystem import folder_until_exit, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folder = cache(folder_until_exit)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory that is cleaned up when the run ends."""
    return f"{_run_folder(spark, shared_folder(spark))}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path like `scratch_path`, but clean it up when the `with` block exits."""
    with temporary_folder(spark, shared_folder(spark)) as temp_dir:
        yield f"{temp_dir}/{purpose}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to Parquet and reading it back, truncating its lineage."""
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block."""
    with temporary_path(rows.sparkSession, "table") as path:
        yield _write_and_reload(rows, path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
