"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched, longest first, so that each timestep is a single matrix product.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from acrewise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class Hmm:
    """HMM parameters, stored as either probabilities or expected counts.

    Attributes:
        initial: Initial state distributions, one row per start context.
        transition: Transition matrix, indexed by [state, next state].
        emission: Emission matrix, indexed by [symbol, state].
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


@dataclass(frozen=True)
class Sequences:
    """Concatenated non-empty sequences, with their lengths and row indices into `Hmm.initial`."""

    symbols: np.ndarray
    lengths: np.ndarray
    openings: np.ndarray


def log_likelihoods(model: Hmm, sequences: Sequences) -> np.ndarray:
    """Return each sequence's exact natural log-likelihood, marginalized over all state paths."""
    order, steps = _batch_by_timestep(sequences)
    log_probs = np.zeros(len(order))
    for _, scale in _forward(model, sequences.openings[order], steps):
        log_probs[: len(scale)] += np.log(scale)
    return log_probs[np.argsort(order)]


def add_expected_counts(model: Hmm, sequences: Sequences, counts: Hmm) -> None:
    """Add the sequences' expected counts to `counts` in place (the Baum-Welch E-step)."""
    order, steps = _batch_by_timestep(sequences)
    initial_rows = sequences.openings[order]
    steps = list(steps)
    beliefs, scales = zip(*_forward(model, initial_rows, steps))
    transition_sums = np.zeros_like(model.transition)
    weighted_beta = np.empty((0, len(transition_sums)))
    for symbols, belief, scale in zip(
        reversed(steps), reversed(beliefs), reversed(scales)
    ):
        transition_sums += belief[: len(weighted_beta)].T @ weighted_beta
        beta = np.ones_like(belief)
        np.matmul(weighted_beta, model.transition.T, out=beta[: len(weighted_beta)])
        belief *= beta
        weighted_beta = model.emission.take(symbols, axis=0) * beta / scale[:, None]

    counts.transition[:] += transition_sums * model.transition
    np.add.at(counts.initial, initial_rows, beliefs[0])
    symbols = np.concatenate(steps)
    for state, posterior in enumerate(np.concatenate(beliefs).T):
        counts.emission[:, state] += np.bincount(
            symbols, posterior, len(counts.emission)
        )


def _batch_by_timestep(sequences: Sequences) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the longest-first sort order, and the active sequences' symbols at each timestep."""
    order = np.argsort(-sequences.lengths, kind="stable")
    n_active = len(order) - np.cumsum(np.bincount(sequences.lengths))[:-1]
    indices = lengths_to_offsets(sequences.lengths)[order][
        concat_ranges(0, n_active)
    ] + lengths_to_row_indices(n_active)
    symbols = sequences.symbols[indices].astype(np.intp)
    return order, (
        symbols[start:stop] for start, stop in pairwise(lengths_to_offsets(n_active))
    )


def _forward(
    model: Hmm, initial_rows: np.ndarray, steps: Iterable[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each timestep's filtered state distribution and scale, P(symbol | earlier symbols)."""
    prior = model.initial[initial_rows]
    ones = np.ones(len(model.transition))
    for symbols in steps:
        belief = prior[: len(symbols)] * model.emission.take(symbols, axis=0)
        scale = belief @ ones
        belief /= scale[:, None]
        prior = belief @ model.transition
        yield belief, scale
