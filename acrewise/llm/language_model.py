"""Score documents with a hidden Markov language model trained on the full corpus with Baum-Welch.

Tokens are words (with A-Z lowercased) plus one end token per document. Every word is counted, and
each frequent word gets its own symbol. All other words share the RARE symbol, whose probability is
split among them in proportion to count + 0.5, with unseen words as one extra outcome of count 0.
This bounds the size of the model sent to tasks, while rare word counts stay in a Spark table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.llm.arrays import (
    batch_chunks,
    chunk_bounds,
    to_list_array,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from acrewise.llm.hmm import Hmm, Sequences, add_expected_counts, log_likelihoods
from acrewise.llm.tables import build_lookup_table, store, text_or_empty
from acrewise.llm.words import split_words
from acrewise.operators.lookup import LookupTable

PSEUDO_COUNT = 0.5
END, RARE, FIRST_WORD = 0, 1, 2

_ENCODED_SCHEMA = "doc_id long, trains boolean, symbols binary, rare_words array<long>"
_CHUNK_BYTES = 2**22
_TRAINING_TOKENS = 2**17


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    Attributes:
        max_words: Maximum number of words that get their own symbol; at most 65,534.
        segment_tokens: Baum-Welch splits longer documents into consecutive segments of this length
            to bound memory use. Every token is still used, and scoring never splits a document.
        smoothing: Interpolation weight of the corpus unigram distribution in each state's emissions.
    """

    n_states: int = 12
    n_iterations: int = 6
    max_words: int = 50_000
    segment_tokens: int = 256
    smoothing: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Training vocabulary, with symbol counts in memory and rare word counts in a Spark table."""

    frequent_words: np.ndarray
    symbol_counts: np.ndarray
    rare_words: LookupTable
    n_rare_words: int

    @property
    def n_tokens(self) -> int:
        return int(self.symbol_counts.sum())

    @property
    def n_distinct(self) -> int:
        return (
            len(self.frequent_words) + self.n_rare_words + bool(self.symbol_counts[END])
        )

    @property
    def smoothed_counts(self) -> np.ndarray:
        smoothed = self.symbol_counts + PSEUDO_COUNT
        smoothed[RARE] += PSEUDO_COUNT * self.n_rare_words
        return smoothed


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model together with its materialized, symbol-encoded corpus."""

    lexicon: Lexicon
    hmm: Hmm
    corpus: DataFrame

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score each document in `docs`, defaulting to the corpus passed to `fit_language_model`.

        Null or empty text is scored as a single end token. Every input row produces an output row,
        including duplicates and null ids. Documents of any length are scored in full without
        underflow. Empty input returns no rows.

        Returns:
            A DataFrame with `doc_id`, `trains` (whether the row was used for training), `n_tokens`,
            `n_known` (tokens seen in training), `score` (log10 probability under the model) and
            `unigram_score` (log10 probability under the smoothed unigram counts).
        """
        lexicon = self.lexicon
        encoded = (
            self.corpus
            if docs is None
            else _encode(_select_texts(docs, F.lit(False)), lexicon)
        )
        symbol_scores = encoded.drop("rare_words").mapInArrow(
            partial(_score_symbols, self.hmm, lexicon.symbol_counts),
            "row_no long, doc_id long, trains boolean, n_tokens long, n_rare long, n_known long, "
            "log_counts double, likelihood double",
        )
        rare_tokens = encoded.select("row_no", F.explode("rare_words").alias("word"))
        seen_rare_stats = (
            lexicon.rare_words.attach(rare_tokens, "inner")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_seen"),
                F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("gain"),
            )
        )
        # Score every rare word as unseen, then add a correction for its training count.
        rare_correction = F.coalesce("gain", F.lit(0.0))
        smoothed_total = lexicon.n_tokens + PSEUDO_COUNT * (lexicon.n_distinct + 1)
        unseen_log_prob = float(np.log10(PSEUDO_COUNT / lexicon.smoothed_counts[RARE]))
        unigram_score = (
            F.col("log_counts")
            + rare_correction
            - F.col("n_tokens") * float(np.log10(smoothed_total))
        )
        return symbol_scores.join(seen_rare_stats, "row_no", "left").select(
            "doc_id",
            "trains",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_seen", F.lit(0))).alias("n_known"),
            (
                F.col("likelihood")
                + F.col("n_rare") * unseen_log_prob
                + rare_correction
            ).alias("score"),
            unigram_score.alias("unigram_score"),
        )


def fit_language_model(
    docs: DataFrame,
    train_filter: Column | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> LanguageModel:
    """Fit a model on `docs` (`doc_id`, `text`), using only rows that match `train_filter` if given.

    The text is read twice: once to count words and once to encode them. Each iteration reads the
    materialized symbols (two bytes per token) and sums the per-task expected counts in Spark.
    Rows are not deduplicated. With no training rows, the model is uniform over all outcomes.
    """
    if not 0 <= settings.max_words <= 2**16 - FIRST_WORD:
        raise ValueError(
            "Symbols are stored in two bytes, which leaves 65,534 for words."
        )
    texts = _select_texts(docs, F.lit(True) if train_filter is None else train_filter)
    lexicon = _build_lexicon(texts.filter("trains"), settings.max_words)
    corpus = _encode(texts, lexicon)
    unigram_probs = lexicon.smoothed_counts / lexicon.smoothed_counts.sum()
    model = _init_model(unigram_probs, settings)
    for _ in range(settings.n_iterations):
        counts = _e_step(
            corpus.filter("trains").select("symbols"), model, settings.segment_tokens
        )
        model = _m_step(counts, unigram_probs, settings.smoothing)
    return LanguageModel(lexicon, model, corpus)


def _select_texts(docs: DataFrame, train_filter: Column) -> DataFrame:
    is_training = F.coalesce(train_filter, F.lit(False)).alias("trains")
    return docs.select(
        F.col("doc_id").cast("long"), is_training, text_or_empty().alias("text")
    )


def _build_lexicon(texts: DataFrame, max_words: int) -> Lexicon:
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word long, count long"
    )
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # A log-scale histogram (eight buckets per doubling) finds the top words without a global sort.
    bucket = F.floor(8 * F.log2("count"))
    histogram = word_counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect()
    n_words = 0
    n_rare_words = 0
    n_rare_tokens = 0
    max_rare_bucket = 0
    for bucket_id, bucket_size, n_tokens in sorted(histogram, reverse=True):
        n_words += bucket_size
        if n_words > max_words or bucket_id == 0:
            n_rare_words = n_rare_words + bucket_size
            n_rare_tokens = n_rare_tokens + n_tokens
            max_rare_bucket = max(max_rare_bucket, bucket_id)
    frequent = word_counts.filter(bucket > max_rare_bucket).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    return Lexicon(
        frequent["word"].to_numpy(),
        np.concatenate([[texts.count(), n_rare_tokens], frequent["count"].to_numpy()]),
        build_lookup_table(word_counts.filter(bucket <= max_rare_bucket), ["word"]),
        n_rare_words,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batch_chunks(batches, "text", 8 * _CHUNK_BYTES):
        chunks = batch_chunks([docs], "text", _CHUNK_BYTES)
        hashes = np.concatenate(
            [split_words(chunk["text"]).hashes() for chunk in chunks]
        )
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _encode(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    encoded = texts.mapInArrow(
        partial(_encode_texts, lexicon.frequent_words), _ENCODED_SCHEMA
    )
    return store(encoded.withColumn("row_no", F.monotonically_increasing_id()))


def _encode_texts(
    frequent_words: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in batch_chunks(batches, "text", _CHUNK_BYTES):
        words = split_words(docs["text"])
        hashes = words.hashes().view(np.int64)
        offsets = lengths_to_offsets(words.counts)
        vocab_indices = pc.index_in(hashes, value_set=pa.array(frequent_words))
        symbols = (
            vocab_indices.fill_null(RARE - FIRST_WORD).to_numpy() + FIRST_WORD
        ).astype(np.uint16)
        rare_positions = np.flatnonzero(symbols == RARE)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "trains": docs["trains"],
                "symbols": pack(
                    np.insert(symbols, offsets[1:], END),
                    lengths_to_offsets(words.counts + 1),
                ),
                "rare_words": to_list_array(
                    hashes[rare_positions], np.searchsorted(rare_positions, offsets)
                ),
            }
        )


def _init_model(unigram_probs: np.ndarray, settings: TrainingSettings) -> Hmm:
    """Initialize an HMM with strong self-transitions and randomly perturbed unigram emissions."""
    n = settings.n_states
    noise = np.random.default_rng(settings.seed).lognormal(
        0, 0.5, (len(unigram_probs), n)
    )
    emission = unigram_probs[:, None] * noise
    return Hmm(
        np.full((2, n), 1 / n),
        0.99 * np.eye(n) + 0.01 / n,
        emission / emission.sum(axis=0),
    )


def _e_step(symbols: DataFrame, model: Hmm, segment_tokens: int) -> Hmm:
    """Sum expected counts across partitions, one row per initial distribution, state and symbol."""
    states = [f"state{i}" for i in range(len(model.transition))]
    schema = ", ".join(["row long", *(f"{state} double" for state in states)])
    partial_counts = symbols.mapInArrow(
        partial(_e_step_partition, model, segment_tokens, states), schema
    )
    row_indices, *sums = partial_counts.groupBy("row").sum(*states).toArrow().columns
    stacked_counts = _zero_counts(model)
    stacked_counts[row_indices.to_numpy()] = np.column_stack(sums)
    return _unstack(stacked_counts)


def _e_step_partition(
    model: Hmm,
    segment_tokens: int,
    states: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stacked_counts = _zero_counts(model)
    for docs in batch_chunks(batches, "symbols", _CHUNK_BYTES):
        symbols, offsets = unpack(docs["symbols"], np.uint16)
        n_segments = -(-np.diff(offsets) // segment_tokens)
        segment_indices = concat_ranges(0, n_segments)
        starts = np.repeat(offsets[:-1], n_segments) + segment_indices * segment_tokens
        lengths = np.diff(starts, append=len(symbols))
        for first, stop in chunk_bounds(lengths, _TRAINING_TOKENS):
            chunk_symbols = symbols[
                starts[first] : starts[stop - 1] + lengths[stop - 1]
            ]
            # Continuation segments use the second row of `initial` as their initial distribution.
            segments = Sequences(
                chunk_symbols,
                lengths[first:stop],
                np.minimum(segment_indices[first:stop], 1),
            )
            add_expected_counts(model, segments, _unstack(stacked_counts))
    nonzero_rows = np.flatnonzero(stacked_counts.any(axis=1))
    yield pa.record_batch(
        [nonzero_rows, *stacked_counts[nonzero_rows].T], ["row", *states]
    )


def _zero_counts(model: Hmm) -> np.ndarray:
    return np.zeros_like(
        np.vstack([model.initial, model.transition, model.emission]), order="F"
    )


def _unstack(stacked_counts: np.ndarray) -> Hmm:
    return Hmm(*np.split(stacked_counts, [2, 2 + stacked_counts.shape[1]]))


def _m_step(counts: Hmm, unigram_probs: np.ndarray, smoothing: float) -> Hmm:
    def normalize(weights: np.ndarray, axis: int) -> np.ndarray:
        return np.ascontiguousarray(weights / weights.sum(axis, keepdims=True))

    state_emission = normalize(counts.emission + unigram_probs[:, None], 0)
    emission = (1 - smoothing) * state_emission + smoothing * unigram_probs[:, None]
    return Hmm(
        normalize(counts.initial + 0.1, 1),
        normalize(counts.transition + 0.1, 1),
        emission,
    )


def _score_symbols(
    model: Hmm, symbol_counts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    non_rare_counts = np.where(np.arange(len(symbol_counts)) == RARE, 0, symbol_counts)
    is_known = non_rare_counts > 0
    log_counts = np.log10(non_rare_counts + PSEUDO_COUNT)
    for docs in batch_chunks(batches, "symbols", _CHUNK_BYTES):
        symbols, offsets = unpack(docs["symbols"], np.uint16)
        sequences = Sequences(symbols, np.diff(offsets), np.zeros(len(docs), np.intp))
        yield pa.record_batch(
            {
                **{name: docs[name] for name in ("row_no", "doc_id", "trains")},
                "n_tokens": sequences.lengths,
                "n_rare": np.add.reduceat(
                    symbols == RARE, offsets[:-1], dtype=np.int64
                ),
                "n_known": np.add.reduceat(
                    is_known[symbols], offsets[:-1], dtype=np.int64
                ),
                "log_counts": np.add.reduceat(log_counts[symbols], offsets[:-1]),
                "likelihood": log_likelihoods(model, sequences) / np.log(10),
            }
        )
