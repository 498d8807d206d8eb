"""Exactly-once streaming sinks, and a handle for running a stream and reading its output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from acrewise.filesystem import SUCCESS_MARKER_OPTIONS, exists, is_complete, list_names


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that is ready to start.

    Attributes:
        read: Returns the stored output.
        compact: Merges the small outputs of earlier batches and returns the directories that the
            stream's owner may then delete. Safe to call while the stream is running.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    compact: Callable[[], list[str]] = list

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, polling for new input every `interval`."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def create_checkpointed_writer(stream: DataFrame, output_dir: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")


def append_rows(stream: DataFrame, output_dir: str) -> StreamJob:
    """Append a stateless stream to the Parquet table `<output_dir>/data`."""
    path = f"{output_dir}/data"
    writer = (
        create_checkpointed_writer(stream, output_dir)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        writer, lambda: _read_parquet(stream.sparkSession, path, stream.schema)
    )


def log_updates(
    stream: DataFrame,
    output_dir: str,
    merge: Callable[[DataFrame], DataFrame] = lambda log_df: log_df.drop("batch_id"),
    summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Log each micro-batch's updated rows, or a summary of them, partitioned by `batch_id`.

    Writes are idempotent because a replayed batch overwrites its own partition.
    `merge` builds the result from logged rows. Compaction replaces those rows with its output,
    so merging that output again must give the same result.
    """
    schema = StructType(
        [*summarize(stream).schema, StructField("batch_id", LongType())]
    )
    update_log = _UpdateLog(stream.sparkSession, output_dir, schema, merge)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        summarize(batch_df).write.mode("overwrite").parquet(
            f"{output_dir}/data/batch_id={batch_id}"
        )

    writer = (
        create_checkpointed_writer(stream, output_dir)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    return StreamJob(writer, lambda: merge(update_log.rows()), update_log.compact)


def upsert_aggregates(
    aggregates: DataFrame, output_dir: str, keys: Sequence[str]
) -> StreamJob:
    """Upsert a streaming aggregate. Batches log changed rows; reads return the latest per key."""
    values = F.struct(*aggregates.drop(*keys).columns)

    def get_latest_per_key(updates: DataFrame) -> DataFrame:
        latest_df = updates.groupBy(*keys).agg(
            F.max_by(values, "batch_id").alias("newest")
        )
        return latest_df.select(*keys, "newest.*")

    return log_updates(aggregates, output_dir, get_latest_per_key)


@dataclass(frozen=True)
class _UpdateLog:
    """A log of batches in `data`. Those up to a given ID may have been merged into `compacted`."""

    spark: SparkSession
    folder: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def rows(self) -> DataFrame:
        compacted_id, path = self._last_compacted()
        uncompacted_df = _read_parquet(
            self.spark, f"{self.folder}/data", self.schema
        ).where(f"batch_id > {compacted_id}")
        if path is None:
            return uncompacted_df
        return uncompacted_df.union(
            _read_parquet(self.spark, path, self.schema).withColumn(
                "batch_id", F.lit(compacted_id)
            )
        )

    def compact(self) -> list[str]:
        # Exclude the latest batch, which may still be running or may be replayed.
        batch_paths = self._numbered("data")
        cutoff_id = max(batch_paths, default=0) - 1
        if cutoff_id > self._last_compacted()[0]:
            merged_df = self.merge(self.rows().where(f"batch_id <= {cutoff_id}")).hint(
                "rebalance"
            )
            writer = merged_df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
            writer.parquet(f"{self.folder}/compacted/batch_id={cutoff_id}")
        stale_compactions = [
            path
            for batch_id, path in self._numbered("compacted").items()
            if batch_id < cutoff_id
        ]
        return [
            *stale_compactions,
            *(path for batch_id, path in batch_paths.items() if batch_id <= cutoff_id),
        ]

    def _last_compacted(self) -> tuple[int, str | None]:
        compactions = self._numbered("compacted").items()
        committed = (
            (batch_id, path)
            for batch_id, path in compactions
            if is_complete(self.spark, path)
        )
        return max(committed, default=(-1, None))

    def _numbered(self, subdir: str) -> dict[int, str]:
        base_dir = f"{self.folder}/{subdir}"
        names = (
            name
            for name in list_names(self.spark, base_dir)
            if name.startswith("batch_id=")
        )
        return {
            int(name.removeprefix("batch_id=")): f"{base_dir}/{name}" for name in names
        }


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
