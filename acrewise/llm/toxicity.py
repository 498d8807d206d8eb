"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult and a group name that are toxic only together. The pairwise sum takes time linear in the
number of terms.

Terms are words with punctuation removed, plus their stems, which match inflected and obfuscated
forms. Features are based on presence, so a slur is not diluted by a long text. A repeated term adds
a separate feature, which distinguishes sustained abuse from a single mention.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from acrewise.llm.arrays import mix, lengths_to_row_indices
from acrewise.llm.classification import (
    SLOT_BITS,
    Examples,
    SparseRows,
    probability,
    sigmoid,
)
from acrewise.llm.words import WITHOUT_PUNCTUATION, split_words

STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for feature selection and training.

    Attributes:
        n_factors: The latent vector dimension; 0 gives a linear model.
        max_terms: The maximum number of terms to select, ranked by association with the label.
        min_evidence: The minimum G statistic for a term to be selected.
    """

    n_factors: int = 4
    max_terms: int = 2048
    min_evidence: float = 6.0
    n_steps: int = 300
    rate: float = 0.1
    l1: float = 0.1
    l2: float = 0.002
    factor_l2: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with a feature value (`scales`), weight and `factors` row per selected slot."""

    intercept: float
    slots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each full text.

        Null and empty texts, and those without a known term, are scored by the intercept alone.
        Identical texts get identical scores.
        """
        return probability(text, self.log_odds)

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        features = _build_features(hashed_terms(texts), self.slots, self.scales)
        return self.intercept + _forward(features, self.weights, self.factors)[0]


def hashed_terms(texts: pa.Array) -> SparseRows:
    words = split_words(texts, WITHOUT_PUNCTUATION)
    text_indices = lengths_to_row_indices(words.counts)
    terms = [(words.hashes(), text_indices)]
    for n_bytes in STEM_BYTES:
        has_stem = words.lengths >= n_bytes
        terms.append((mix(words.hashes(n_bytes)[has_stem]), text_indices[has_stem]))
    term_counts = SparseRows.count(terms, len(texts))
    hashes = term_counts.slots.astype(np.uint64) << 64 - SLOT_BITS
    rows = lengths_to_row_indices(term_counts.counts)
    is_repeated = term_counts.values > 1
    return SparseRows.count(
        [(hashes, rows), (mix(hashes[is_repeated]), rows[is_repeated])], len(texts)
    )


def fit_toxicity(
    examples: Examples, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Minimize the regularized log loss with Adam. With no examples, every text scores 0.5."""
    terms = SparseRows.of_texts(examples.texts, hashed_terms)
    slots, scales = _select_terms(terms, examples.labels, settings)
    features = _build_features(terms, slots, scales)
    text_indices = lengths_to_row_indices(features.counts)

    intercept = np.array([examples.prior_log_odds])
    weights = np.zeros(len(slots))
    factors = np.random.default_rng(settings.seed).normal(
        0, 0.1, (len(slots), settings.n_factors)
    )
    moments = [
        (np.zeros_like(p), np.zeros_like(p)) for p in (intercept, weights, factors)
    ]

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(features.slots, values, len(slots))

    for step in range(1, settings.n_steps + 1):
        log_odds, factor_sums = _forward(features, weights, factors)
        errors = examples.weights * (sigmoid(intercept + log_odds) - examples.labels)
        linear_grad = errors[text_indices] * features.values
        pair_grad = linear_grad * _pair_damping(features)[text_indices]
        factor_grad = (settings.factor_l2 - sum_by_term(pair_grad * features.values))[
            :, None
        ] * factors
        for i, factor_sum in enumerate(factor_sums):
            factor_grad[:, i] += sum_by_term(pair_grad * factor_sum[text_indices])
        weight_grad = (
            sum_by_term(linear_grad)
            + settings.l2 * weights
            + settings.l1 * np.tanh(20 * weights)
        )

        learning_rate = settings.rate * min(
            1.0, 3 * (1 - (step - 1) / settings.n_steps)
        )
        gradients = (errors.sum(keepdims=True), weight_grad, factor_grad)
        for param, grad, (mean, mean_sq) in zip(
            (intercept, weights, factors), gradients, moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.05 * (grad * grad - mean_sq)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.95**step)) + 1e-8)
            )
    return ToxicityModel(float(intercept[0]), slots, scales, weights, factors)


def _select_terms(
    terms: SparseRows, labels: np.ndarray, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top slots by G statistic, and feature scales that increase with it.

    Without feature selection, noise from thousands of irrelevant words would accumulate in long
    texts. Expected counts use each label's fraction of all terms, which avoids bias when one label
    has longer texts.
    """
    is_positive = np.repeat(labels == 1, terms.counts)
    doc_freq = np.bincount(terms.slots)
    slots = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[slots]
    n_positive = np.bincount(terms.slots[is_positive], minlength=2**SLOT_BITS)[slots]
    prior = (is_positive.sum() + 0.5) / (len(is_positive) + 1)
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (doc_freq * expected_rate))
        for observed, expected_rate in (
            (n_positive, prior),
            (doc_freq - n_positive, 1 - prior),
        )
    )
    selected = np.argsort(-g_statistic, kind="stable")[: settings.max_terms]
    selected = selected[g_statistic[selected] >= settings.min_evidence]
    odds = (n_positive[selected] + prior) / (
        doc_freq[selected] - n_positive[selected] + 1 - prior
    )
    effect_size = np.abs(np.log(odds * (1 - prior) / prior))
    scales = (
        effect_size
        * g_statistic[selected]
        / (g_statistic[selected] + 5 * settings.min_evidence)
    )
    return slots[selected], scales / scales.max(initial=1e-9)


def _build_features(
    terms: SparseRows, slots: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Filter each row to the selected terms and reindex them by position in `slots`."""
    slot_to_feature = np.zeros(2**SLOT_BITS, np.int32)
    slot_to_feature[slots] = np.arange(1, len(slots) + 1)
    selected = terms.where(slot_to_feature[terms.slots] > 0)
    feature_indices = slot_to_feature[selected.slots].astype(np.intp) - 1
    return SparseRows(selected.counts, feature_indices, scales[feature_indices])


def _pair_damping(features: SparseRows) -> np.ndarray:
    """Return per-row damping so interactions, which grow quadratically, don't dominate linear terms."""
    return 1 / np.sqrt(np.maximum(features.row_sums(features.values**2), 1))


def _forward(
    features: SparseRows, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each row's log odds (excluding the intercept) and per-factor sums."""
    terms, values = features.slots, features.values
    factor_sums = [features.row_sums(factor[terms] * values) for factor in factors.T]
    self_interactions = features.row_sums((factors**2).sum(axis=1)[terms] * values**2)
    interactions = 0.5 * (sum(total**2 for total in factor_sums) - self_interactions)
    return (
        features.row_sums(weights[terms] * values)
        + _pair_damping(features) * interactions,
        factor_sums,
    )
