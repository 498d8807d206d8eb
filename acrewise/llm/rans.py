"""Range asymmetric numeral system (rANS) coding of token ids with a static frequency table.

A block's ids are assigned round-robin to interleaved coders (lanes) that share one stream of 32-bit
words (Duda, 2013; Giesen, 2014). One vectorised NumPy step advances all lanes. A checkpoint stores
the lane states and the stream offset, so the segment of ids after it (a stretch) can be decoded and
verified against its checksum independently of the rest of the block.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from acrewise.llm.arrays import lengths_to_offsets

STEPS_PER_CHECKPOINT = 512

_MAX_LANES = 2048
_STATE_LOWER_BOUND = np.uint64(2**31)


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


@dataclass(frozen=True)
class Block:
    """Encoded token ids. `states`, `word_offsets` and `checksums` have one entry per segment."""

    n_ids: int
    words: np.ndarray
    states: np.ndarray
    word_offsets: np.ndarray
    checksums: np.ndarray

    @property
    def ids_per_stretch(self) -> int:
        return self.states.shape[1] * STEPS_PER_CHECKPOINT


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two, with at least 1 per observed id."""
    is_observed = counts > 0
    n_observed = int(is_observed.sum())
    if not n_observed:
        return np.zeros(len(counts), np.int64)
    total = 2 ** max(16, n_observed.bit_length() + 4)
    frequencies = (counts / counts.sum() * (total - n_observed)).astype(
        np.int64
    ) + is_observed
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes blocks using the `frequencies` returned by `scale_counts`."""

    def __init__(self, frequencies: np.ndarray):
        self._bits = int(frequencies.sum()).bit_length() - 1
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, ids: np.ndarray) -> Block:
        """Encode ids in reverse so they decode in order. Every id must have a nonzero frequency."""
        n_lanes = min(_MAX_LANES, -(-len(ids) // STEPS_PER_CHECKPOINT)) or 1
        state = np.full(n_lanes, _STATE_LOWER_BOUND)
        emitted = [np.empty(0, np.uint32)]
        checkpoints = []
        for step in reversed(range(-(-len(ids) // n_lanes))):
            symbols = ids[step * n_lanes : (step + 1) * n_lanes].astype(np.intp)
            lanes = state[: len(symbols)]
            frequency = self._frequency.take(symbols)
            renorm_indices = np.flatnonzero(lanes >> (63 - self._bits) >= frequency)
            renorm_states = lanes.take(renorm_indices)
            emitted.append(renorm_states.astype(np.uint32))
            lanes[renorm_indices] = renorm_states >> 32
            quotient = lanes // frequency
            lanes += quotient * (2**self._bits - frequency) + self._first_slot.take(
                symbols
            )
            if step % STEPS_PER_CHECKPOINT == 0:
                checkpoints.append(state.copy())
        emitted.reverse()
        segment_size = n_lanes * STEPS_PER_CHECKPOINT
        return Block(
            n_ids=len(ids),
            words=np.concatenate(emitted),
            states=np.array(checkpoints[::-1], np.uint64).reshape(-1, n_lanes),
            word_offsets=lengths_to_offsets([len(words) for words in emitted])[
                :-2:STEPS_PER_CHECKPOINT
            ],
            checksums=np.array(
                [
                    _checksum(ids[i : i + segment_size])
                    for i in range(0, len(ids), segment_size)
                ],
                np.int64,
            ),
        )

    def decode(
        self, block: Block, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the block's ids in `[start, stop)`, decoding only the overlapping segments."""
        stop = block.n_ids if stop is None else min(stop, block.n_ids)
        segment_size = block.ids_per_stretch
        first = start // segment_size
        last = (stop - 1) // segment_size
        segments = [self._decode_stretch(block, idx) for idx in range(first, last + 1)]
        ids = np.concatenate([np.empty(0, np.uint32), *segments])
        return ids[start - first * segment_size : stop - first * segment_size]

    def _decode_stretch(self, block: Block, segment_idx: int) -> np.ndarray:
        segment_size = block.ids_per_stretch
        ids = np.empty(
            min(segment_size, block.n_ids - segment_idx * segment_size), np.uint32
        )
        state = block.states[segment_idx].copy()
        read_pos = int(block.word_offsets[segment_idx])
        for offset in range(0, len(ids), len(state)):
            lanes = state[: len(ids) - offset]
            slot = lanes & (2**self._bits - 1)
            symbols = self._id_of_slot.take(slot.view(np.int64)).astype(np.intp)
            ids[offset : offset + len(lanes)] = symbols
            lanes >>= self._bits
            lanes *= self._frequency.take(symbols)
            lanes += slot - self._first_slot.take(symbols)
            renorm_indices = np.flatnonzero(lanes < _STATE_LOWER_BOUND)
            if read_pos + len(renorm_indices) > len(block.words):
                raise CorruptBlockError("A block's stream ends too early.")
            lanes[renorm_indices] = (
                lanes.take(renorm_indices) << 32
                | block.words[read_pos : read_pos + len(renorm_indices)]
            )
            read_pos += len(renorm_indices)
        if _checksum(ids) != block.checksums[segment_idx]:
            raise CorruptBlockError("A block's ids do not match their checksum.")
        return ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
