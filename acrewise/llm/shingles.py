"""Compute each document's word shingles and their corpus-wide document frequencies.

One row per shingle would be several times the corpus size, so shingles are shuffled as packed
arrays. Each block of documents deduplicates its shingles and hash-partitions them into buckets, so
even a very common shingle adds only one entry per block. Buckets sum the counts and return only
shingles found in multiple documents. The rest cannot be in any intersection and are only counted.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise.llm.arrays import (
    batch_chunks,
    to_list_array,
    mix,
    lengths_to_offsets,
    pack,
    find_runs,
    unpack,
)
from acrewise.llm.tables import select_id_and_text
from acrewise.llm.words import hash_ngrams, split_words

BLOCK_TEXT_BYTES = 2**22
BUCKET_TEXT_BYTES = 2**23

# Maximum documents per block, so that a document index or a negated count fits in 16 bits.
_BLOCK_ROWS = 2**14
_ENTRY_SCHEMA = "hashes binary, marks binary, doc_ids array<long>, sizes binary"
_PROFILE_SCHEMA = (
    "doc_id long, size long, digest binary, shingles array<long>, levels binary"
)


def shingle_profiles(docs: DataFrame, n_words: int, min_shared: Fraction) -> DataFrame:
    """Return one row per row of `docs`, with the `size` of its shingle set.

    Three more columns are populated if at least a `min_shared` fraction of the set occurs in other
    documents: the shared `shingles`, rarest first and then by hash; their `levels`, one byte each,
    the bit length of the document frequency; and a 128-bit `digest` that only equal sets share.
    """
    texts = select_id_and_text(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (n_bytes // (n_partitions * BUCKET_TEXT_BYTES) + 1)
    partition_shingles = partial(
        _partition_shingles, n_words, n_buckets, BLOCK_TEXT_BYTES
    )
    # Sort so that a retried task builds the same blocks regardless of input row order.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(partition_shingles, f"bucket int, block long, {_ENTRY_SCHEMA}")
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_bucket, f"block long, {_ENTRY_SCHEMA}, levels binary")
        .groupBy("block")
        .applyInArrow(
            lambda block_rows: _profile_block(block_rows, min_shared), _PROFILE_SCHEMA
        )
    )


def _partition_shingles(
    n_words: int, n_buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row per bucket plus a metadata row that its bucket passes through.

    A shingle's `marks` value is the block-local index of its only document, or its negated document
    count if it has several. The metadata row's `marks` concatenates the posting lists of the latter.
    """
    blocks = batch_chunks(batches, "text", block_bytes, -(-block_bytes // _BLOCK_ROWS))
    for block_id, docs in enumerate(blocks, TaskContext.get().partitionId() << 32):
        hashes, doc_freqs, doc_indices = _distinct_shingles(docs["text"], n_words)
        marks = np.where(
            doc_freqs == 1, doc_indices[lengths_to_offsets(doc_freqs)[:-1]], -doc_freqs
        )
        buckets = (hashes >> 32) * n_buckets >> 32
        starts, lengths = find_runs(buckets)
        yield pa.record_batch(
            {
                "bucket": buckets[starts].astype(np.int32),
                "block": np.full(len(starts), block_id),
                "hashes": pack(hashes, lengths_to_offsets(lengths)),
                "marks": pack(marks.astype(np.int16), lengths_to_offsets(lengths)),
                "doc_ids": pa.nulls(len(starts), pa.list_(pa.int64())),
                "sizes": pa.nulls(len(starts), pa.binary()),
            }
        )
        yield pa.record_batch(
            {
                "bucket": (mix(np.array([block_id], np.uint64)) % n_buckets).astype(
                    np.int32
                ),
                "block": [block_id],
                "hashes": [b""],
                "marks": [
                    doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
                    .astype(np.int16)
                    .tobytes()
                ],
                "doc_ids": to_list_array(docs["doc_id"], np.array([0, len(docs)])),
                "sizes": [np.bincount(doc_indices, minlength=len(docs)).tobytes()],
            }
        )


def _distinct_shingles(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct shingles, their document frequencies and flattened posting lists."""
    words = split_words(texts)
    hashes, doc_indices = hash_ngrams(words.hashes(), words.counts, n_words)
    distinct_hashes, ranks = np.unique(hashes, return_inverse=True)
    postings = np.sort(ranks << 16 | doc_indices)
    postings = postings[find_runs(postings)[0]]
    return distinct_hashes, np.bincount(postings >> 16), postings & 0xFFFF


def _count_bucket(mail: pa.Table) -> pa.Table:
    """Sum document frequencies and return each block's shingles that occur in multiple documents."""
    is_metadata = pc.is_valid(mail["doc_ids"])
    metadata = mail.filter(is_metadata)
    entries = mail.filter(pc.invert(is_metadata))
    hashes, offsets = unpack(entries["hashes"], np.uint64)
    marks, _ = unpack(entries["marks"], np.int16)
    _, ranks = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(ranks, np.maximum(-marks, 1))[ranks]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    shared_entries = {
        "block": entries["block"],
        "hashes": pack(hashes[shared_indices], offsets),
        "marks": pack(marks[shared_indices], offsets),
        "doc_ids": entries["doc_ids"],
        "sizes": entries["sizes"],
        "levels": pack(
            np.frexp(doc_freqs[shared_indices])[1].astype(np.uint8), offsets
        ),
    }
    tables = [
        pa.table(shared_entries).filter(np.diff(offsets) > 0),
        metadata.drop_columns("bucket"),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _profile_block(mail: pa.Table, min_shared: Fraction) -> pa.Table:
    is_metadata = pc.is_valid(mail["doc_ids"])
    metadata = mail.filter(is_metadata)
    entries = mail.filter(pc.invert(is_metadata))
    doc_ids = pc.list_flatten(metadata["doc_ids"])
    sizes = unpack(metadata["sizes"], np.int64)[0]
    hashes, marks, levels = (
        unpack(entries[name], dtype)[0]
        for name, dtype in (
            ("hashes", np.uint64),
            ("marks", np.int16),
            ("levels", np.uint8),
        )
    )
    hash_order = np.argsort(hashes)
    postings = np.repeat(hash_order, np.maximum(-marks[hash_order], 1))
    doc_indices = marks[postings].astype(np.int64)
    doc_indices[doc_indices < 0] = unpack(metadata["marks"], np.int16)[0]

    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = (sizes > 0) & (
        n_shared * min_shared.denominator >= sizes * min_shared.numerator
    )
    postings = postings[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    postings = postings[np.argsort(doc_indices << 8 | levels[postings], kind="stable")]
    shingles = hashes[postings]
    offsets = lengths_to_offsets(n_shared * is_candidate)

    digests = np.zeros((len(sizes), 2), np.uint64)
    if len(shingles):
        hash_pairs = np.column_stack([shingles, mix(shingles)])
        digests[is_candidate] = np.add.reduceat(hash_pairs, offsets[:-1][is_candidate])
    # A set with an unshared shingle cannot equal any other set, so salt its digest.
    salts = mix(
        mix(doc_ids.fill_null(0).to_numpy().view(np.uint64)) + sizes.view(np.uint64)
    )
    digests[:, 0] += salts * (n_shared < sizes)
    profile_columns = {
        "digest": pack(digests.ravel(), 2 * np.arange(len(sizes) + 1)),
        "shingles": to_list_array(shingles.view(np.int64), offsets),
        "levels": pack(levels[postings], offsets),
    }
    masked_columns = {
        name: pc.if_else(is_candidate, values, None)
        for name, values in profile_columns.items()
    }
    return pa.table({"doc_id": doc_ids, "size": sizes, **masked_columns})
