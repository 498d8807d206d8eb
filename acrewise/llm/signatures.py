"""Prefix signatures of token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

A set of n tokens can have n - ceil(t * n) mismatches and still be t-similar to another. Standard
prefix filtering indexes one token more than that, which prunes poorly when even a set's rarest
tokens are frequent. Here a token of frequency class k is indexed only in combinations of k tokens
from its group. Two sets without a common combination share at most k - 1 tokens of a group, so only
tokens beyond those count as mismatches, and the prefix is extended until they exceed the limit.

The number of groups grows with set size, which keeps the number of combinations linear in it. Sizes
are banded by powers of two, and a set emits signatures for every band a smaller match can be in.
"""

from fractions import Fraction

import numpy as np

from acrewise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)

# Tokens in fewer than 2**5 sets are indexed singly, up to 2**10 in pairs, and the rest in triples.
CLASS_LEVELS = (5, 10)


def prefix_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    class_levels: tuple[int, ...] = CLASS_LEVELS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate signatures such that any two sets with similarity >= `threshold` share one.

    Args:
        tokens: Each set's tokens that also occur in another set, sorted in one global order and
            concatenated by set.
        levels: The bit length of each token's frequency. The global order ascends by this value.
        counts: The number of entries in `tokens` for each set.
        sizes: The full size of each set.

    Returns:
        Each signature, the index of its set, and its overlap bound: the maximum overlap with a set
        that shares no earlier signature.
    """
    set_indices = lengths_to_row_indices(counts)
    classes = np.searchsorted(class_levels, levels) + 1
    min_overlaps = _ceil_fraction(sizes, threshold)
    size_bands, min_bands = (
        np.frexp(n)[1].astype(np.int64) - 1 for n in (sizes, min_overlaps)
    )
    uncounted_per_group = max(1, sum(range(len(class_levels) + 1)))

    results = []
    for band_offset in range((size_bands - min_bands).max(initial=0) + 1):
        band_min_sizes = 1 << np.maximum(size_bands - band_offset, 0)
        band_overlaps = _ceil_fraction(band_min_sizes, threshold)
        # Cap the number of groups so a set's counted tokens always exceed its mismatch limit.
        n_groups = np.minimum(
            band_min_sizes - band_overlaps + 1,
            (band_overlaps - 1) // uncounted_per_group,
        )
        active = np.flatnonzero((size_bands - band_offset >= min_bands)[set_indices])
        token = tokens[active]
        set_idx = set_indices[active]
        token_class = classes[active]
        k = np.where(n_groups[set_idx] > 0, token_class, 1)

        group_key = (set_idx * (len(class_levels) + 2) + k) << 32 | token % np.maximum(
            n_groups, 1
        )[set_idx]
        order = np.argsort(group_key, kind="stable")
        rank = concat_ranges(0, find_runs(group_key[order])[1])
        is_counted = np.empty(len(token), bool)
        is_counted[order] = rank >= k[order] - 1
        counted_before = lengths_to_offsets(is_counted)[:-1]
        starts, lengths = find_runs(set_idx)
        max_overlaps = (
            counts[set_idx]
            - counted_before
            + np.repeat(counted_before[starts], lengths)
        )
        # Rare tokens have the same signature in every band, so emit them only once.
        should_emit = (
            is_counted
            & (max_overlaps >= min_overlaps[set_idx])
            & ((band_offset == 0) | (token_class > 1))
        )

        for n_tokens in range(1, len(class_levels) + 2):
            last_idx = np.flatnonzero((should_emit & (k == n_tokens))[order])
            signatures, last_idx = _combination_signatures(
                token[order], rank, last_idx, n_tokens
            )
            results.append(
                (signatures, set_idx[order[last_idx]], max_overlaps[order[last_idx]])
            )
    return tuple(map(np.concatenate, zip(*results)))


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _combination_signatures(
    tokens: np.ndarray, rank: np.ndarray, last_idx: np.ndarray, n_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and last index of each in-group `n_tokens`-combination ending at `last_idx`."""
    sums, first_idx = tokens[last_idx], last_idx
    for _ in range(n_tokens - 1):
        n_choices = rank[first_idx]
        first_idx = concat_ranges(first_idx - n_choices, n_choices)
        sums = np.repeat(sums, n_choices) + tokens[first_idx]
        last_idx = np.repeat(last_idx, n_choices)
    return sums, last_idx
