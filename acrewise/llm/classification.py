"""Shared text classifier utilities: bounded training samples, sparse features, and scoring."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
    text_chunks,
)
from acrewise.llm.tables import select_id_and_text, corpus_session_defaults, store
from acrewise.workspace import temporary_table

MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 40 * 2**20
SLOT_BITS = 22


@dataclass(frozen=True)
class Examples:
    """Shuffled, untruncated labelled texts, with sample weights that restore the class priors."""

    texts: pa.Array | pa.ChunkedArray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, class_counts: dict[float, int]) -> Self:
        labels = table["label"].to_numpy()
        weights = np.ones(len(table))
        for label, total in class_counts.items():
            weights[labels == label] = total / max(1, (labels == label).sum())
        return cls(table["text"], labels, weights / weights.mean())

    @property
    def prior_log_odds(self) -> float:
        pos_weight = self.weights @ self.labels
        return float(
            np.log((pos_weight + 0.5) / (self.weights.sum() - pos_weight + 0.5))
        )


@dataclass(frozen=True)
class Sample:
    """A materialized, bounded sample (`rows`) and the class counts before sampling (`totals`)."""

    rows: DataFrame
    totals: dict[float, int]

    def fit[Model](self, train_fn: Callable[[Examples], Model]) -> Model:
        """Run `train_fn` in a single task, so that only the model is collected to the driver."""
        class_counts = self.totals

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples = Examples.of(pa.Table.from_batches(batches), class_counts)
            yield pa.record_batch({"model": [cloudpickle.dumps(train_fn(examples))]})

        if self.rows.isEmpty():
            return train_fn(
                Examples(pa.array([], pa.string()), np.empty(0), np.empty(0))
            )
        ordered = self.rows.coalesce(1).sortWithinPartitions("draw")
        [row] = ordered.mapInArrow(train_partition, "model binary").collect()
        return cloudpickle.loads(row.model)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> Sample:
    """Deterministically sample labelled training documents by a hash of their ids.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are dropped. Examples are
    deduplicated on label and text, and null text is treated as an empty string.

    Args:
        docs: Rows with `doc_id` and `text`.
        labels: Rows with `doc_id` and the column named by `label_col`.
        max_rows: Maximum number of examples. Each class gets half, so that a minority class is
            not crowded out.
        max_bytes: Maximum total text size. Examples larger than an eighth of this are dropped.
    """
    label_value = F.col(label_col).cast("double")
    valid_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg(label_value).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(select_id_and_text(docs), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    with (
        corpus_session_defaults(docs.sparkSession),
        temporary_table(valid_labels) as labelled,
    ):
        class_counts = dict(labelled.groupBy("label").count().collect())
        negatives, positives = (
            labelled.filter(F.col("label") == label)
            .orderBy("draw")
            .limit(max_rows // 2)
            for label in (0, 1)
        )
        sampled = select_id_and_text(docs).join(
            F.broadcast(negatives.union(positives)), "doc_id"
        )
        rehashed = sampled.select(
            "label", "text", F.xxhash64("label", "text").alias("draw")
        )
        return Sample(
            _limit_examples(store(rehashed.distinct()), max_rows, max_bytes),
            class_counts,
        )


def _limit_examples(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    # Drop oversized texts so that no single example uses most of the byte budget.
    examples = examples.filter(F.octet_length("text") <= max_bytes // 8)
    sizes = (
        examples.select("draw", F.octet_length("text")).orderBy("draw").take(max_rows)
    )
    n_rows = np.searchsorted(np.cumsum([size for _, size in sizes]), max_bytes, "right")
    return (
        examples.filter(F.col("draw") <= sizes[n_rows - 1].draw)
        if n_rows
        else examples.limit(0)
    )


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix: entries per row (`counts`), column indices (`slots`), `values`."""

    counts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, terms: Iterable[tuple[np.ndarray, np.ndarray]], n_rows: int) -> Self:
        """Build a hashed term-frequency matrix from (term hashes, row indices) array pairs."""
        bucketed = (
            ((hashes >> 64 - SLOT_BITS).view(np.int64), rows) for hashes, rows in terms
        )
        packed_keys = np.concatenate(
            [rows << SLOT_BITS | slots for slots, rows in bucketed]
        )
        packed_keys.sort()
        starts, term_counts = find_runs(packed_keys)
        packed_keys = packed_keys[starts]
        return cls(
            np.bincount(packed_keys >> SLOT_BITS, minlength=n_rows),
            (packed_keys & 2**SLOT_BITS - 1).astype(np.int32),
            term_counts.astype(np.float32),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array, featurize: Callable[[pa.Array], Self]) -> Self:
        """Apply `featurize` to `texts` in bounded chunks and concatenate the results."""
        parts = [featurize(chunk) for chunk in text_chunks(texts)] or [featurize(texts)]
        return cls(
            *map(np.concatenate, zip(*((p.counts, p.slots, p.values) for p in parts)))
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row. `values` must be aligned with `slots`."""
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        if len(values):
            sums[non_empty] = np.add.reduceat(
                values, lengths_to_offsets(self.counts)[:-1][non_empty], dtype=float
            )
        return sums

    def where(self, mask: np.ndarray) -> Self:
        counts = np.bincount(
            lengths_to_row_indices(self.counts)[mask], minlength=len(self.counts)
        )
        return type(self)(counts, self.slots[mask], self.values[mask])


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def probability(text: Column, log_odds: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return the predicted probability for each text, in a single pass with no shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(np.concatenate([[], *map(log_odds, text_chunks(texts))]))
        )

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it again.
    return score.asNondeterministic()(text.cast("string"))
