"""Streaming ingestion of raw delivery files and the model table's CSV files."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acrewise.functions.columns import utc_date
from acrewise.operators.csv_lines import parse_csv_lines, filter_well_formed
from acrewise.operators.records import normalize, outcome_counts, with_outcome
from acrewise.schemas import FARM_RECORDS, MODEL_TABLE_SCHEMA, RecordLayout
from acrewise.sources.collection import DocumentCollection
from acrewise.streaming.outputs import (
    StreamJob,
    append_rows,
    create_checkpointed_writer,
    upsert_aggregates,
)


def normalize_line_stream(
    lines: DataFrame, output_dir: str, layout: RecordLayout = FARM_RECORDS
) -> StreamJob:
    """Append each valid line's normalised record and source location, with no state or shuffle."""
    records = normalize(lines, layout).select("file_name", "line_no", *layout.fields)
    return append_rows(records, output_dir)


def track_quality(
    lines: DataFrame, output_dir: str, layout: RecordLayout = FARM_RECORDS
) -> StreamJob:
    """Count lines by outcome per UTC arrival date. Keeps one state row per day."""
    daily_counts = (
        with_outcome(lines, layout)
        .groupBy(utc_date(F.col("landed_at")).alias("landed_day"))
        .agg(*outcome_counts())
        .withColumn("pct_malformed", F.expr("100 * (n_short + n_long) / n_lines"))
    )
    return upsert_aggregates(daily_counts, output_dir, ["landed_day"])


def append_to_collection(
    lines: DataFrame,
    collection: DocumentCollection,
    job_dir: str,
    schema: StructType = MODEL_TABLE_SCHEMA,
) -> StreamJob:
    """Append complete rows from a CSV line stream to a collection, each with its `file_name`."""
    valid_df = filter_well_formed(parse_csv_lines(lines, schema), schema.names)
    document_id = F.concat_ws(":", "file_name", "line_no").alias("_id")
    documents = valid_df.select(document_id, "file_name", *schema.names)
    # Namespace batches by stream: several may write to one collection, each starting at batch 0.
    stream_id = sha256(job_dir.rstrip("/").encode()).hexdigest()[:12]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        collection.add(batch_df, f"batch-{stream_id}-{batch_id}")

    return StreamJob(
        create_checkpointed_writer(documents, job_dir).foreachBatch(write_batch),
        lambda: collection.read(lines.sparkSession, documents.drop("_id").schema),
    )
