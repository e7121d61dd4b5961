"""Cosine similarity search between two tiles of vectors, with early upper-bound pruning."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_BLOCK_ROWS = 512
_STEPS = 4

# Bounds are computed in float32, so the tolerance is set well above its rounding error.
_PRUNING_TOLERANCE = 1e-3


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Tile:
    """Unit vectors, plus their coordinates along ``axes`` split into chunks of dimensions."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray | None):
        self.units = unit_vectors(vectors)
        rotated = (self.units if axes is None else self.units @ axes).astype(np.float32)
        boundaries = np.linspace(0, rotated.shape[1], _STEPS + 1).astype(int)
        self.runs = [
            rotated[:, start:end].copy() for start, end in pairwise(boundaries)
        ]
        self.suffix_norms = [
            np.linalg.norm(rotated[:, end:], axis=1) for end in boundaries[1:]
        ]

    def blocks(self) -> list[np.ndarray]:
        rows = np.arange(len(self.units))
        return np.split(rows, rows[_BLOCK_ROWS::_BLOCK_ROWS])


def _block_links(
    left: Tile, rows: np.ndarray, right: Tile, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs in two blocks, pruning vectors that can no longer reach ``threshold``.

    Dot products are accumulated chunk by chunk. By Cauchy-Schwarz, the remaining coordinates
    contribute at most the product of their norms.
    """
    dot_products = 0
    for step in range(_STEPS):
        dot_products += left.runs[step][rows] @ right.runs[step][columns].T
        upper_bounds = np.outer(
            left.suffix_norms[step][rows], right.suffix_norms[step][columns]
        )
        upper_bounds += dot_products
        is_candidate = upper_bounds >= threshold - _PRUNING_TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not rows.size:
            return rows, columns
        dot_products = dot_products[row_mask][:, column_mask]
    row_indices, column_indices = np.nonzero(
        left.units[rows] @ right.units[columns].T >= threshold
    )
    return rows[row_indices], columns[column_indices]


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (left, right) row indices with cosine similarity of at least ``threshold``.

    Comparing a tile with itself yields each pair of distinct rows once.
    """
    right_blocks = right.blocks()
    for block_index, rows in enumerate(left.blocks()):
        for columns in right_blocks[block_index if left is right else 0 :]:
            a, b = _block_links(left, rows, right, columns, threshold)
            yield (a[a < b], b[a < b]) if left is right else (a, b)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge linked components in place. ``roots`` maps each row to its component's minimum row."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
