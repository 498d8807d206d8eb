"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-coordinate learning rates, and its L1
penalty leaves most weights at exactly zero. Every word is hashed twice, by spelling and by word
shape, since all caps, symbol noise and repeated words look the same in any vocabulary.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from acrewise.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    text_chunks,
)
from acrewise.llm.classification import (
    SLOT_BITS,
    Examples,
    SparseRows,
    probability,
    sigmoid,
)
from acrewise.llm.words import PRESERVE_CASE, LOWER_CASE, hash_ngrams, split_words

_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_CHAR_CLASS_TABLE = bytes.maketrans(
    _LETTERS + (string.ascii_uppercase + string.digits).encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: learning rate `alpha`, smoothing `beta`, penalties and training limits."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    min_updates: int = 20_000
    max_epochs: int = 30


@dataclass(frozen=True)
class QualityModel:
    """A sparse linear model: an intercept and the nonzero `weights` at feature indices `slots`."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray
    max_n: int

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each full text, using a sparse dot product.

        Null, empty and blank texts have no n-grams and are scored by the intercept alone.
        Identical texts get identical scores, and length alone does not affect the score.
        """
        return probability(text, self.log_odds)

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        dense_weights = np.zeros(2**SLOT_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        features = ngram_features(texts, self.max_n)
        return self.intercept + features.row_sums(
            dense_weights[features.slots] * features.values
        )


def fit_quality(
    examples: Examples, max_n: int = 2, settings: FtrlSettings = FtrlSettings()
) -> QualityModel:
    """Train on n-grams of up to `max_n` words. With no examples, every text scores 0.5."""
    bias_slot = 2**SLOT_BITS
    prior = examples.prior_log_odds
    linear_acc = np.zeros(bias_slot + 1)
    squared_acc = np.zeros(bias_slot + 1)

    def compute_weights(slots: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        soft_thresholded = linear_acc[slots] - np.clip(
            linear_acc[slots], -settings.l1, settings.l1
        )
        inverse_rate = (settings.beta + np.sqrt(squared_acc[slots])) / settings.alpha
        return -soft_thresholded / (inverse_rate + settings.l2)

    def iter_features() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in text_chunks(examples.texts):
            features = ngram_features(texts, max_n)
            for start, stop in pairwise(lengths_to_offsets(features.counts)):
                yield np.append(features.slots[start:stop], bias_slot), np.append(
                    features.values[start:stop], 1
                )

    n_epochs = math.ceil(settings.min_updates / max(1, len(examples.labels)))
    for _ in range(min(n_epochs, settings.max_epochs)):
        for (slots, values), label, sample_weight in zip(
            iter_features(), examples.labels, examples.weights
        ):
            weights = compute_weights(slots)
            gradient = (
                sample_weight * (sigmoid(prior + weights @ values) - label) * values
            )
            old_sq_sum = squared_acc[slots]
            new_sq_sum = old_sq_sum + gradient * gradient
            linear_acc[slots] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.alpha * weights
            )
            squared_acc[slots] = new_sq_sum

    nonzero = np.flatnonzero(np.abs(linear_acc[:bias_slot]) > settings.l1)
    return QualityModel(
        prior + float(compute_weights(np.array([bias_slot]))[0]),
        nonzero,
        compute_weights(nonzero),
        max_n,
    )


def ngram_features(texts: pa.Array, max_n: int) -> SparseRows:
    """Return the square root of each n-gram's relative frequency, giving rows unit L2 norm."""
    words = split_words(texts, LOWER_CASE)
    word_hashes = words.hashes()
    row_indices = lengths_to_row_indices(words.counts)
    char_classes = np.frombuffer(
        split_words(texts, PRESERVE_CASE).data.translate(_CHAR_CLASS_TABLE), np.uint8
    )
    shapes = np.zeros((len(row_indices), 8), np.uint8)
    ends = words.starts + words.lengths
    shapes[:, 0], shapes[:, 1], shapes[:, 2] = (
        char_classes[words.starts],
        char_classes[ends - 2],
        char_classes[ends - 1],
    )
    shapes[:, 3] = np.frexp(words.lengths)[1]
    shapes[1:, 4] = (word_hashes[1:] == word_hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    views = (word_hashes, mix(shapes.view("<u8").ravel()))
    ngrams = (
        hash_ngrams(view, words.counts, n)
        for view in views
        for n in range(1, max_n + 1)
    )
    features = SparseRows.count(ngrams, len(texts))
    totals = np.repeat(
        features.row_sums(features.values).astype(np.float32), features.counts
    )
    return SparseRows(
        features.counts, features.slots, np.sqrt(features.values / totals)
    )
