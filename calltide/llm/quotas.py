"""Quota allocation for dataset mixing: per-source quotas and their assignment to shards."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap.

    If the caps of all positive-weight entries sum to less than ``total``, each gets its cap.
    """
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: caps[index] / exact_weights[index]
    ):
        shares[index] = min(
            caps[index], total * exact_weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return shares


def multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    Each round selects every item with equal probability. An oversized sample is subsampled the
    same way, and an undersized one is filled from the remaining items. All items are treated
    symmetrically, so the distribution is exact. Unlike NumPy's sampler, this supports populations
    of more than a billion items.
    """
    counts = np.zeros_like(population)
    while sample_size:
        sample = rng.binomial(population, sample_size / population.sum())
        if sample.sum() > sample_size:
            population = sample
        else:
            counts = counts + sample
            population = population - sample
            sample_size = sample_size - sample.sum()
    return counts


def shard_draws(
    quotas: Sequence[int], shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source offset and count of the consecutive draws assigned to ``shard``.

    Quotas are split down a binary tree, with one hypergeometric sample per node. Each node is
    seeded by its shard range, so shards compute their assignments independently while every draw
    is still used exactly once. Shard totals differ by at most one.
    """
    counts = np.array(quotas, np.int64)
    offsets = np.zeros_like(counts)
    total = sum(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        sample_size = total * middle // num_shards - total * low // num_shards
        left_counts = multivariate_hypergeometric(rng, counts, sample_size)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts
