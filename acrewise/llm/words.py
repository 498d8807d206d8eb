"""Vectorized tokenization and hashing of text batches, operating on UTF-8 bytes.

Words and n-grams are identified by 64-bit hashes, so two distinct values collide with a
probability of 2**-64.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acrewise.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    unpack,
)

_SPACE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str, lower: bool = True) -> bytes:
    letters = string.ascii_lowercase if lower else string.ascii_uppercase
    from_chars = string.ascii_uppercase + separators
    to_chars = letters + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


# Byte translation tables for tokenization. Separators are mapped to spaces, which delimit words.
PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace)
WITHOUT_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. `counts` holds the word count of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return the hash of each word, optionally truncated to its first `max_bytes` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = self._hash_eight_bytes(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            n_tail_blocks = (lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, n_tail_blocks)
            offsets = 8 * concat_ranges(1, n_tail_blocks)
            tail_hashes = self._hash_eight_bytes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            hashes[long_idx] = mix(
                hashes[long_idx]
                + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1])
            )
        return hashes

    def _hash_eight_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = (
            sliding_windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix(blocks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)


def split_words(texts: pa.Array, translation_table: bytes = LOWER_CASE) -> Words:
    """Tokenize each text into words. A null text yields no words."""
    space_prefixed = pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    raw_bytes, offsets = unpack(space_prefixed, np.uint8)
    data = raw_bytes.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return Words(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and the text index of every word n-gram.

    A non-empty text with fewer than `n` words yields a single n-gram.
    """
    rolling_hashes = hashes.copy()
    for offset in range(1, min(n, len(hashes))):
        rolling_hashes[:-offset] = (
            rolling_hashes[:-offset] * _HASH_MULTIPLIER + hashes[offset:]
        )
    text_starts = lengths_to_offsets(counts)[:-1]
    for length in range(1, n):
        starts = text_starts[counts == length]
        rolling_hashes[starts] = 0
        for offset in range(length):
            rolling_hashes[starts] = (
                rolling_hashes[starts] * _HASH_MULTIPLIER + hashes[starts + offset]
            )
    ngram_counts = np.where(counts < n, counts > 0, counts - n + 1)
    return mix(
        rolling_hashes[concat_ranges(text_starts, ngram_counts)]
    ), lengths_to_row_indices(ngram_counts)
