"""Batch tokenization using a tokenizer file from the `tokenizers` library.

A byte-level BPE tokenizer pre-tokenizes text into words and never merges across them. Texts are
therefore split at pre-tokenizer boundaries, and each distinct piece is encoded only once. This
produces the same ids as encoding the full text and is several times faster. For other tokenizers,
and for texts that contain an added token, the full text is encoded directly.
"""

import json
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from acrewise.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_runs,
    text_chunks,
    unpack,
)

_MAX_CACHED_PIECES = 2**20
_PIECES_PER_CALL = 512
_CHUNK_BYTES = 2**21

# Per-byte bit flags for piece boundaries. A split requires the same bit to be set for the preceding
# byte in `_PIECE_END_FLAGS` and the following byte in `_PIECE_START_FLAGS`.
_ASCII_LETTERS = string.ascii_letters.encode()
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_PIECE_END_FLAGS = bytes(
    (byte in _VISIBLE_ASCII) | (byte in _ASCII_LETTERS) << 1 for byte in range(256)
)
_PIECE_START_FLAGS = bytes(
    (byte in b" \n") | (byte in string.punctuation.encode()) << 1 for byte in range(256)
)
# Bytes that cannot start a UTF-8 whitespace character.
_IS_WORD_START = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer sent to tasks. `token_bytes` is None unless texts are safe to split."""

    definition: str
    size: int
    added_tokens: tuple[str, ...]
    token_bytes: np.ndarray | None


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local tokenizer file with truncation and padding disabled."""
    config = json.loads(Path(path).read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    definition = json.dumps(config)
    token_to_id = Tokenizer.from_str(definition).get_vocab()
    token_bytes = None
    if _splits_into_words(config):
        token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        token_bytes[list(token_to_id.values())] = [len(token) for token in token_to_id]
    added_tokens = tuple(token["content"] for token in config.get("added_tokens", ()))
    return Vocabulary(
        definition, max(token_to_id.values()) + 1, added_tokens, token_bytes
    )


def _splits_into_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


class BatchTokenizer:
    """A tokenizer with a bounded cache of encoded pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more non-null texts into concatenated token ids and per-text counts."""
        needs_fallback = np.full(len(texts), self._vocabulary.token_bytes is None)
        for token in self._vocabulary.added_tokens:
            needs_fallback |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        results = [
            (self._encode_whole if needs_fallback[start] else self._encode_cut)(chunk)
            for start, n in zip(*find_runs(needs_fallback))
            for chunk in text_chunks(texts[start : start + n], _CHUNK_BYTES)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
            list(map(len, ids))
        )

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts, np.uint8)
        boundaries = _find_piece_boundaries(data, text_offsets)
        pieces = pack(data, boundaries).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = self._offsets[cache_indices]
        counts = (self._offsets[cache_indices + 1] - starts).take(piece_indices)
        ids = self._ids.take(concat_ranges(starts.take(piece_indices), counts))
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `pieces`, encoding and caching any misses."""
        if len(self._pieces) > _MAX_CACHED_PIECES or len(self._ids) > 2**24:
            self._forget()
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        words = new_pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = (
            self._tokenizer.encode_batch_fast(
                [words[i : i + _PIECES_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0]
            for i in range(0, len(words), _PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        # A piece's tokens cover exactly its bytes, so byte offsets locate the end of its ids.
        token_byte_offsets = lengths_to_offsets(self._vocabulary.token_bytes[ids])
        ends = np.searchsorted(
            token_byte_offsets, lengths_to_offsets(byte_lengths(new_pieces))[1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return cache_indices

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)


def _find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where the byte-level pre-tokenizer starts a word regardless of wider context.

    These are: between a visible ASCII character and a space or newline, between an ASCII letter
    and ASCII punctuation, and before a space followed by non-whitespace in the same text.
    """
    raw = data.tobytes()
    end_flags, start_flags = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_PIECE_END_FLAGS, _PIECE_START_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (end_flags[:-1] & start_flags[1:]) != 0
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~is_boundary[:-2])
    is_boundary[spaces[_IS_WORD_START[data[spaces + 1]] & ~is_boundary[spaces + 1]]] = (
        True
    )
    return np.flatnonzero(is_boundary)
