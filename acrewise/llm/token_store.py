"""Store a corpus as entropy-coded token ids, with parallel reads and writes.

A store is a directory of two Parquet tables, so it works on any storage that Spark supports and
task retries leave no partial output:

- `frequencies`: the frequency table used to encode all blocks. It is written last, so it also
  serves as the completion marker.
- `blocks/shard=N`: independent rANS blocks of whole documents. Shards, and the blocks in them, are
  sorted by `doc_id`. A block holds its `start` token offset in the corpus, the ids and lengths of
  its documents, its encoded `words`, and its checkpoints with their checksums.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.filesystem import require_path_absent
from acrewise.llm.arrays import batch_chunks, lengths_to_offsets, pack, unpack
from acrewise.llm.rans import Block, Coder, scale_counts
from acrewise.llm.tables import select_id_and_text, corpus_session_defaults
from acrewise.llm.tokenization import BatchTokenizer, Vocabulary, load_vocabulary
from acrewise.sources.tables import create_local_dataframe
from acrewise.workspace import temporary_path

BLOCK_TEXT_BYTES = 2**22

_BLOCK_METADATA_SCHEMA = (
    "start long, n_ids long, doc_ids array<long>, lengths array<long>"
)
_RAW_BLOCK_SCHEMA = f"{_BLOCK_METADATA_SCHEMA}, ids binary, used array<long>, counts array<long>, shard long"
_ENCODED_BLOCK_SCHEMA = (
    f"{_BLOCK_METADATA_SCHEMA}, words binary, states binary, word_offsets array<long>, checksums array<long>, "
    "shard long"
)
_FREQUENCY_SCHEMA = "id long, frequency long"
# By default Parquet buffers 100 rows before checking their size, too many for rows this large.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(32 * 2**20),
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize full texts, append `end_id` to each, and write the ids to the new directory `path`.

    Texts are sorted once and tokenized once. Only token counts and shard sizes are collected to
    the driver.

    A null or empty text is stored as just `end_id`. A text larger than the block size produces an
    oversized block. All rows are stored, including duplicates: null ids sort first, and rows with
    the same id are ordered by text hash. Empty input produces a store with no blocks.

    Args:
        docs: Rows with `doc_id` and `text`.
        tokenizer_file: A `tokenizers` JSON file. No special tokens are added.
        block_text_bytes: The approximate number of text bytes per block.
    """
    if not 0 <= end_id < 2**24:
        raise ValueError("The end id must lie between 0 and 2**24.")
    spark = docs.sparkSession
    require_path_absent(spark, path)
    vocabulary = load_vocabulary(tokenizer_file)
    id_type = np.min_scalar_type(max(vocabulary.size - 1, end_id))
    # Duplicate rows are interchangeable, so the source partition id can spread them across ranges.
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("origin", F.spark_partition_id())
        .orderBy("doc_id", F.xxhash64("text"), "origin")
    )
    # Python workers reuse broadcast values across tasks, which preserves the tokenizer's cache.
    shared = spark.sparkContext.broadcast({"vocabulary": vars(vocabulary)})
    tokenize = partial(_tokenize_blocks, shared, end_id, id_type, block_text_bytes)

    with corpus_session_defaults(spark), temporary_path(spark, "ids") as staging_path:
        sorted_docs.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA).write.options(
            **_LARGE_ROW_WRITE_OPTIONS
        ).parquet(staging_path)
        raw_blocks = spark.read.schema(_RAW_BLOCK_SCHEMA).parquet(staging_path)
        counts = raw_blocks.select(F.inline(F.arrays_zip("used", "counts")))
        frequencies = scale_counts(
            _to_dense_array(counts.groupBy("used").sum("counts"))
        )
        shard_starts = lengths_to_offsets(
            _to_dense_array(raw_blocks.groupBy("shard").sum("n_ids"))
        )
        encode = partial(_encode_blocks, frequencies, shard_starts, id_type)
        encoded_blocks = raw_blocks.drop("used", "counts").mapInArrow(
            encode, _ENCODED_BLOCK_SCHEMA
        )
        writer = encoded_blocks.sortWithinPartitions(
            "shard", "start"
        ).write.partitionBy("shard")
        writer.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{path}/blocks", compression="none"
        )
    frequency_df = create_local_dataframe(
        spark, enumerate(frequencies.tolist()), _FREQUENCY_SCHEMA
    )
    frequency_df.filter(F.col("frequency") > 0).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store in parallel. A checksum mismatch in any block fails the read.

    Returns:
        One row per document with `doc_id`, `start` (its token offset in the corpus) and `ids`
        (little-endian unsigned 32-bit integers, including the end id).
    """
    blocks, frequencies = _open(spark, path)
    decode = partial(_decode_documents, frequencies)
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range [`start`, `stop`) as one row of `start` and `ids` per overlapping block.

    Other blocks are not read, and decoding begins at the last checkpoint before `start`.
    """
    blocks, frequencies = _open(spark, path)
    overlaps_range = (
        (F.col("start") < stop)
        & (F.col("start") + F.col("n_ids") > start)
        & (start < stop)
    )
    decode = partial(_decode_range, frequencies, start, stop)
    return blocks.filter(overlaps_range).mapInArrow(decode, "start long, ids binary")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray]:
    frequencies = _to_dense_array(
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies")
    )
    return (
        spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(f"{path}/blocks"),
        frequencies,
    )


def _to_dense_array(df: DataFrame) -> np.ndarray:
    """Collect a small DataFrame of (index, value) rows into a dense array."""
    indices, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(indices.max(initial=-1) + 1, np.int64)
    dense[indices] = values
    return dense


def _single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _tokenize_blocks(
    shared: Broadcast,
    end_id: int,
    id_type: np.dtype,
    block_text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of raw token ids, with `start` offsets relative to their shard."""
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = BatchTokenizer(
            Vocabulary(**shared.value["vocabulary"])
        )
    tokenizer, start = shared.value["tokenizer"], 0
    for docs in batch_chunks(batches, "text", block_text_bytes):
        ids, lengths = tokenizer.encode(docs["text"])
        ids = np.insert(ids.astype(id_type), lengths_to_offsets(lengths)[1:], end_id)
        counts = np.bincount(ids)
        yield _single_row_batch(
            start=start,
            n_ids=len(ids),
            doc_ids=pa.scalar(docs["doc_id"].to_pylist(), pa.list_(pa.int64())),
            lengths=lengths + 1,
            ids=ids.tobytes(),
            used=np.flatnonzero(counts),
            counts=counts[counts > 0],
            shard=TaskContext.get().partitionId(),
        )
        start += len(ids)


def _encode_blocks(
    frequencies: np.ndarray,
    shard_starts: np.ndarray,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder = Coder(frequencies)
    for row in _iter_rows(batches):
        block = coder.encode(unpack(row["ids"], id_type)[0])
        shard = row["shard"][0].as_py()
        yield _single_row_batch(
            start=shard_starts[shard] + row["start"][0].as_py(),
            n_ids=block.n_ids,
            doc_ids=row["doc_ids"][0],
            lengths=row["lengths"][0],
            words=block.words.astype("<u4").tobytes(),
            states=block.states.astype("<u8").tobytes(),
            word_offsets=block.word_offsets.copy(),
            checksums=block.checksums,
            shard=shard,
        )


def _decode_documents(
    frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = Coder(frequencies)
    for row in _iter_rows(batches):
        offsets = lengths_to_offsets(row["lengths"].flatten().to_numpy())
        yield pa.record_batch(
            {
                "doc_id": row["doc_ids"].flatten(),
                "start": row["start"][0].as_py() + offsets[:-1],
                "ids": pack(
                    coder.decode(_row_to_block(row)).astype("<u4", copy=False), offsets
                ),
            }
        )


def _decode_range(
    frequencies: np.ndarray, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = Coder(frequencies)
    for row in _iter_rows(batches):
        block_start = row["start"][0].as_py()
        ids = coder.decode(
            _row_to_block(row), max(0, start - block_start), stop - block_start
        )
        yield _single_row_batch(
            start=max(start, block_start), ids=ids.astype("<u4").tobytes()
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _row_to_block(row: pa.RecordBatch) -> Block:
    checksums = row["checksums"].flatten().to_numpy()
    return Block(
        n_ids=row["n_ids"][0].as_py(),
        words=unpack(row["words"], "<u4")[0],
        states=unpack(row["states"], "<u8")[0].reshape(len(checksums), -1),
        word_offsets=row["word_offsets"].flatten().to_numpy(),
        checksums=checksums,
    )
