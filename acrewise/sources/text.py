"""Line-based text file I/O, using the schema expected by the record and CSV operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.filesystem import SUCCESS_MARKER_OPTIONS
from acrewise.operators.ordering import number_rows
from acrewise.sources.tables import FILE_STREAM_OPTIONS


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as one row per line: `file_name`, `line_no`, `line_text`, `landed_at`.

    Uses a single scan with no shuffle, and reads large files in parallel splits. `line_no` starts
    at 0 and increases monotonically within each file, with gaps at split boundaries. Use
    `read_numbered_lines` for consecutive numbers at the cost of a sort.
    """
    return _with_line_metadata(spark.read.text(path))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files arriving in a directory, with the same columns as `read_lines`."""
    return _with_line_metadata(
        spark.readStream.options(**FILE_STREAM_OPTIONS).text(path)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, numbering them consecutively from 0 within each file."""
    lines = read_lines(spark, path).withColumnRenamed("line_no", "place")
    numbered_df = number_rows(
        lines, ["place"], "line_no", start=0, within=["file_name"]
    )
    return numbered_df.select("file_name", "line_no", "line_text", "landed_at")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text files, failing if `path` exists."""
    lines.write.mode("errorifexists").options(**SUCCESS_MARKER_OPTIONS).text(path)


def _with_line_metadata(text_df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    # Each line is at least one byte, so numbering from a split's offset cannot overlap the next.
    first_line_no = F.when(split_start > 0, split_start + 1).otherwise(0)
    return text_df.select(
        file_path.alias("file_name"),
        (
            first_line_no + _line_index_in_split(F.xxhash64(file_path, split_start))
        ).alias("line_no"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _line_index_in_split(split_id: Column) -> Column:
    """Return each line's 0-based index within its split, in scan order.

    Spark's text source has no line offsets, and a window would shuffle every line to compute them.
    Only the split ID is sent to Python; the text stays in the JVM. Skipping this step for a file's
    later splits would read them twice, since Spark cannot prune splits by start offset.
    """

    @F.arrow_udf("bigint")
    def compute_line_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split_id, last_line_index = None, -1
        for batch in batches:
            split_ids = batch.to_numpy()
            positions = np.arange(len(split_ids))
            is_split_start = np.concatenate(
                ([split_ids[0] != last_split_id], split_ids[1:] != split_ids[:-1])
            )
            line_indices = positions - np.maximum.accumulate(
                np.where(is_split_start, positions, -1 - last_line_index)
            )
            last_split_id = split_ids[-1]
            last_line_index = line_indices[-1]
            yield pa.array(line_indices)

    return compute_line_indices.asNondeterministic()(split_id)
