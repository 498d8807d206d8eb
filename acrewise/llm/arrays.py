"""Moving between Arrow batches and flat NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in pieces of this size, which keeps temporaries within the CPU's cache.
CHUNK_BYTES = 2**20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for every start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal neighbours."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def chunk_bounds(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Consecutive ranges of rows that each exceed `limit` in total by less than their last row."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return list(pairwise([*starts.tolist(), len(sizes)]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Whole texts in slices of about `limit` bytes."""
    for start, stop in chunk_bounds(byte_lengths(texts), limit):
        yield texts[start:stop]
    _release_memory()


def batch_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Whole rows in slices of about `limit` bytes, counting `column` and `row_bytes` for each."""
    for batch in batches:
        for start, stop in chunk_bounds(byte_lengths(batch[column]) + row_bytes, limit):
            yield batch[start:stop]
        _release_memory()


def unpack(
    cells: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary column as one array, and the offsets of the rows within it."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(cells) + 1, 8 * cells.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `unpack`."""
    borders = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An array column whose rows are the stretches of `values` between `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _release_memory() -> None:
    """Arrow's allocator would keep what is freed for as long as a Python worker lives."""
    pa.default_memory_pool().release_unused()
