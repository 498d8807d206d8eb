"""An inverted file (IVF) index over a table's vectors, stored as rotated column blocks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise.llm.arrays import mix, lengths_to_offsets, unpack
from acrewise.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Vectors,
    normalize_vectors,
    random_rotation,
)
from acrewise.llm.tables import store

_SEGMENT_SCHEMA = (
    "shard long, list long, ids binary, originals binary, norms binary, blocks binary"
)
_MAX_BATCH_ELEMENTS = 2**22
_K_MEANS_ITERATIONS = 10


@dataclass(frozen=True)
class IndexSettings:
    """Settings for clustering and partitioning vectors.

    Attributes:
        max_lists: The cap on the number of inverted lists, which is otherwise about sqrt(n_rows).
        max_training_rows: The maximum number of vectors used to fit the cluster centres.
        segment_rows: The approximate maximum number of a list's vectors packed into one stored row.
        shard_rows: The approximate number of vectors that one task scans at a time.
    """

    max_lists: int = 4096
    max_training_rows: int = 65_536
    segment_rows: int = 256
    shard_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class ShardLayout:
    """The list-to-shard mapping. Long lists are split into segments; short ones share a shard."""

    centres: np.ndarray
    sizes: np.ndarray
    n_segments: np.ndarray
    segment_shards: np.ndarray

    @property
    def first_segments(self) -> np.ndarray:
        return lengths_to_offsets(self.n_segments)[:-1]

    def segment_of(self, ids: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        hash_buckets = (mix(ids.view(np.uint64)) >> 1).view(np.int64) % self.n_segments[
            list_ids
        ]
        return self.first_segments[list_ids] + hash_buckets

    def lists_by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(
            -normalize_vectors(vectors)[0] @ self.centres.T, axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """A table's valid `vectors`, and the same data packed into `segments` (one row per segment)."""

    vectors: DataFrame
    segments: DataFrame
    layout: ShardLayout
    rotation: np.ndarray


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index over the valid rows of `embeddings` (`vec_id`, `embedding`).

    Rows are dropped if their id is null, or their vector is null, empty or zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Empty input produces an empty index.
    """
    vectors = store(select_valid_vectors(embeddings))
    dimension_counts = vectors.groupBy(F.size("vector")).count().collect()
    dimension, n_rows = max(
        dimension_counts, key=lambda row: (row[1], row[0]), default=(1, 0)
    )
    vectors = vectors.filter(F.size("vector") == dimension)

    _, training_vectors = as_matrix(
        sample_vectors(vectors, n_rows, settings.max_training_rows), dimension
    )
    centres = _k_means(
        normalize_vectors(training_vectors)[0],
        min(settings.max_lists, math.isqrt(n_rows)),
    )
    list_sizes = np.zeros(len(centres), np.int64)
    partial_counts = vectors.mapInArrow(
        partial(_count_lists, centres), "list long, n long"
    )
    for list_id, size in partial_counts.groupBy("list").sum("n").collect():
        list_sizes[list_id] = size

    n_segments = np.maximum(1, -(-list_sizes // settings.segment_rows))
    segment_sizes = np.repeat(-(-list_sizes // n_segments), n_segments)
    segment_shards = lengths_to_offsets(segment_sizes)[:-1] // settings.shard_rows
    layout = ShardLayout(centres, list_sizes, n_segments, segment_shards)
    rotation = random_rotation(dimension, settings.seed)
    assigned = vectors.mapInArrow(
        partial(_assign_segments, layout),
        "vec_id long, vector array<double>, list long, segment long",
    )
    segments = assigned.groupBy("segment").applyInArrow(
        lambda rows: _pack_segment(rows, layout, rotation), _SEGMENT_SCHEMA
    )
    return VectorIndex(vectors, store(segments), layout, rotation)


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select finite, non-zero vectors as arrays of doubles, deduplicated by `vec_id`."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
    )


def sample_vectors(vectors: DataFrame, n_rows: int, limit: int) -> pa.Table:
    """Sample at most `limit` of the `n_rows` vectors, selected and ordered by id hash."""
    hash_fraction = F.pmod(F.xxhash64("vec_id"), F.lit(2**40)) / 2**40
    sampled = vectors.filter(hash_fraction * n_rows < 1.5 * limit)
    return sampled.orderBy(hash_fraction, "vec_id").limit(limit).toArrow()


def as_matrix(
    rows: pa.Table | pa.RecordBatch, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the `vec_id` and `vector` columns to NumPy arrays."""
    return np.asarray(rows["vec_id"]), _vectors_to_matrix(rows["vector"], dimension)


def unpack_segments(segments: pa.Table) -> Iterator[tuple[int, Vectors]]:
    """Yield the list id and vectors for each row of an index's `segments`."""
    for i in range(len(segments)):
        row = segments.slice(i, 1)
        ids = unpack(row["ids"], np.int64)[0]
        originals = unpack(row["originals"], np.float64)[0].reshape(len(ids), -1)
        blocks = unpack(row["blocks"], np.float32)[0].reshape(
            -1, len(ids), BLOCK_DIMENSIONS
        )
        norms = unpack(row["norms"], np.float64)[0]
        yield row["list"][0].as_py(), Vectors(ids, originals, norms, blocks)


def _vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimension)


def _k_means(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized with the first `n_lists` of the pre-shuffled vectors."""
    centres = (
        unit_vectors[:n_lists].copy()
        if len(unit_vectors)
        else np.eye(1, unit_vectors.shape[1])
    )
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, _nearest_centres(unit_vectors, centres), unit_vectors)
        is_nonzero = sums.any(axis=1)
        centres[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centres


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        vectors, len(vectors) * len(centres) // _MAX_BATCH_ELEMENTS + 1
    )
    return np.concatenate([(chunk @ centres.T).argmax(axis=1) for chunk in chunks])


def _count_lists(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        list_ids = _nearest_centres(
            _vectors_to_matrix(batch["vector"], centres.shape[1]), centres
        )
        yield pa.record_batch(
            list(np.unique(list_ids, return_counts=True)), ["list", "n"]
        )


def _assign_segments(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = as_matrix(batch, layout.centres.shape[1])
        list_ids = _nearest_centres(vectors, layout.centres)
        assigned = batch.append_column("list", pa.array(list_ids))
        yield assigned.append_column(
            "segment", pa.array(layout.segment_of(ids, list_ids))
        )


def _pack_segment(
    rows: pa.Table, layout: ShardLayout, rotation: np.ndarray
) -> pa.Table:
    vectors = Vectors.rotate(
        *as_matrix(rows.sort_by("vec_id"), len(rotation)), rotation
    )
    packed = {name: [values.tobytes()] for name, values in vars(vectors).items()}
    shard = layout.segment_shards[rows["segment"][0].as_py()]
    return pa.table({"shard": [shard], "list": rows["list"][:1], **packed})
