"""Maximum-likelihood weights for a Poisson process whose rate is a weighted sum of components.

The log-likelihood is the sum of ``events * log(rates . weights)`` over all event times, minus
``exposure . weights``. It is concave, so Newton's method converges in a few iterations. Each
iteration is a single pass over the data in which every task aggregates its own partition.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_STEPS = 50

# The fit has converged when a step reassigns at most this fraction of events between components.
_TOLERANCE = 1e-3

# A step never shrinks a weight below this fraction of its value, which keeps all rates positive.
_MIN_RETAINED_FRACTION = 0.1

_COORDINATE_SWEEPS = 200


def fit_weights(
    observations: DataFrame, exposure: Sequence[float], start: Sequence[float]
) -> list[float]:
    """Fit the weight of each component, using the positive initial weights in ``start``.

    The first column of ``observations`` is the event count at each event time. The others hold each
    component's rate at weight 1. ``exposure`` is each component's rate integrated over all time.
    """
    exposure = np.array(exposure, dtype=float)
    weights = np.where(exposure > 0, start, 0.0)
    best_weights = weights
    best_log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        log_rate_sum, gradient, neg_hessian = _sums(observations, weights)
        log_likelihood = log_rate_sum - exposure @ weights
        if log_likelihood < best_log_likelihood:
            weights = (weights + best_weights) / 2
            continue
        best_weights = weights
        best_log_likelihood = log_likelihood
        step = _newton_step(
            gradient - exposure,
            neg_hessian,
            lowest=(_MIN_RETAINED_FRACTION - 1) * weights,
        )
        weights = weights + step
        if exposure @ np.abs(step) <= _TOLERANCE * (exposure @ weights):
            return weights.tolist()
    raise RuntimeError(f"the likelihood did not settle within {_MAX_STEPS} steps")


def _sums(
    observations: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the sum of log rates over all events, with its gradient and negative Hessian."""
    size = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 + size + size * size)
        for batch in batches:
            event_counts, *components = (column.to_numpy() for column in batch.columns)
            rates = np.einsum("i,in->n", weights, components)
            ratios = np.array(components) / rates
            weighted_ratios = ratios * event_counts
            totals[0] += np.sum(event_counts * np.log(rates))
            totals[1 : size + 1] += weighted_ratios.sum(axis=1)
            totals[size + 1 :] += np.einsum(
                "in,jn->ij", weighted_ratios, ratios
            ).ravel()
        yield pa.record_batch({"entry": np.arange(len(totals)), "total": totals})

    partial_sums = observations.mapInArrow(
        aggregate_partition, "entry long, total double"
    )
    total_rows = partial_sums.groupBy("entry").sum("total").collect()
    totals = np.array([total for _, total in sorted(total_rows)])
    return totals[0], totals[1 : size + 1], totals[size + 1 :].reshape(size, size)


def _newton_step(
    gradient: np.ndarray, neg_hessian: np.ndarray, lowest: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by coordinate ascent, subject to the lower bounds in ``lowest``."""
    zero_curvature = np.diag(neg_hessian) == 0
    step = np.where(zero_curvature, lowest, 0.0)
    for _ in range(_COORDINATE_SWEEPS):
        for i in np.flatnonzero(~zero_curvature):
            slope = gradient[i] - neg_hessian[i] @ step
            step[i] = max(step[i] + slope / neg_hessian[i, i], lowest[i])
    return step
