"""Adaptive dimension scan: blockwise vector comparison with early pruning (Gao and Long, 2023).

After a random rotation, the first k of D dimensions account for about k/D of any squared distance.
Once a candidate's partial distance far exceeds that fraction of the largest distance at which it
could still be a nearest neighbour, a hypothesis test prunes it and its remaining blocks are
skipped. Distances are computed between unit vectors; each pair's norms convert the inner product
threshold into such a distance.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from acrewise.llm.arrays import concat_ranges, find_runs

BLOCK_DIMENSIONS = 16

_CANDIDATE_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 2**18
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Vectors:
    """Original vectors, their norms, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    @classmethod
    def rotate(
        cls, ids: np.ndarray, originals: np.ndarray, rotation: np.ndarray
    ) -> Self:
        unit_vectors, norms = normalize_vectors(originals)
        blocks = np.hsplit(
            unit_vectors @ rotation, rotation.shape[1] // BLOCK_DIMENSIONS
        )
        return cls(ids, originals, norms, np.array(blocks, np.float32))


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms. Vectors must be non-zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / scaled_norms, (max_abs * scaled_norms).ravel()


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random orthonormal matrix that spreads distances evenly over whole blocks."""
    padded_dim = -(-dimension // BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dim, dimension))
    )[0].T


class TopKCandidates:
    """The running top `k` candidates per query, ordered by descending score, then ascending id."""

    def __init__(
        self, queries: Vectors, k: int, min_scores: np.ndarray | float = -np.inf
    ):
        self.queries = queries
        self.floors = np.broadcast_to(min_scores, len(queries.ids))
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def to_beat(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.floors[rows], self.scores[rows, -1])

    def offer(self, rows: np.ndarray, candidates: Vectors, columns: np.ndarray) -> None:
        """Score query-candidate pairs exactly and update the top k, excluding self-matches."""
        scores = np.empty(len(rows))
        for chunk in _parts(
            len(rows), _MAX_BATCH_ELEMENTS // candidates.originals.shape[1] + 1
        ):
            products = (
                self.queries.originals[rows[chunk]]
                * candidates.originals[columns[chunk]]
            )
            scores[chunk] = products.sum(axis=1)
        ids = candidates.ids[columns]
        eligible = (scores >= self.to_beat(rows)) & (ids != self.queries.ids[rows])
        updated_rows = np.unique(rows[eligible])
        k = self.scores.shape[1]
        rows = np.concatenate([np.repeat(updated_rows, k), rows[eligible]])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores[eligible]])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids[eligible]])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            concat_ranges(find_runs(rows[order])[0], np.full(len(updated_rows), k))
        ].reshape(-1, k)
        self.scores[updated_rows], self.ids[updated_rows] = scores[top_k], ids[top_k]


def scan_candidates(
    top_k: TopKCandidates, rows: np.ndarray, candidates: Vectors, epsilon: float
) -> int:
    """Update `top_k` for the queries at `rows`, and return the number of pairs scored exactly.

    Only pairs that pass every pruning test are scored. The probability that a test prunes a true
    neighbour decays like exp(-epsilon**2).
    """
    queries = top_k.queries
    n_blocks = len(candidates.blocks)
    dim_fraction = np.arange(1, n_blocks + 1) / n_blocks
    rel_error = np.sqrt(
        (1 - dim_fraction) / (dim_fraction * n_blocks * BLOCK_DIMENSIONS)
    )
    prune_ratios = (
        (dim_fraction * (1 + epsilon * rel_error) ** 2).clip(max=1).astype(np.float32)
    )
    query_block = queries.blocks[0][rows]
    query_sq_norms = (query_block * query_block).sum(axis=1, keepdims=True)

    n_scored = 0
    for batch in _parts(len(candidates.ids), _CANDIDATE_BATCH_SIZE):
        cosines = np.outer(
            top_k.to_beat(rows) / queries.norms[rows], 1 / candidates.norms[batch]
        )
        radii = (2 + _ROUNDING_TOLERANCE - 2 * cosines.clip(-1e6, 2)).astype(np.float32)
        block = candidates.blocks[0][batch]
        sq_dists = (
            query_sq_norms + (block * block).sum(axis=1) - 2 * query_block @ block.T
        )
        keep = sq_dists <= radii * prune_ratios[0]
        row, column = np.nonzero(keep)
        row = rows[row]
        column = column + batch.start
        sq_dists = sq_dists[keep]
        radii = radii[keep]
        for block_idx in range(1, n_blocks):
            for chunk in _parts(len(row), _MAX_BATCH_ELEMENTS // BLOCK_DIMENSIONS):
                diffs = queries.blocks[block_idx].take(row[chunk], axis=0)
                diffs -= candidates.blocks[block_idx].take(column[chunk], axis=0)
                sq_dists[chunk] += np.einsum("ij,ij->i", diffs, diffs)
            keep = np.flatnonzero(sq_dists <= radii * prune_ratios[block_idx])
            row = row[keep]
            column = column[keep]
            sq_dists = sq_dists[keep]
            radii = radii[keep]
        top_k.offer(row, candidates, column)
        n_scored += len(row)
    return n_scored


def _parts(n: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, n, size)]
