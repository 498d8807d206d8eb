"""Helpers for reading and writing Parquet tables and creating small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, a file stream silently skips files over a week older than the newest it has seen, and
# processes any backlog as a single micro-batch, so an interruption would lose all progress on it.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(2**40)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream that picks up new files."""
    # A file stream accepts a single file only through a glob pattern, hence the braces.
    return stream_parquet(spark, f"{data_dir}/{{{name}}}.parquet")


def stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Stream Parquet files from a directory, inferring the schema from the existing files."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return reader.options(**FILE_STREAM_OPTIONS).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to bypass Python workers."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [() for _ in fields]
    return spark.createDataFrame(
        pa.table(dict(zip(fields.names, map(list, columns)))), fields
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
