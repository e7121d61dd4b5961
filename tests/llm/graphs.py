import numpy as np


def min_reachable_ids(ids, adjacency):
    """Return the minimum non-null id in each node's connected component, or None if it has none."""
    reachable = adjacency | adjacency.T | np.eye(len(ids), dtype=bool)
    while (
        (expanded := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = expanded
    return [
        min(
            (ids[node] for node in np.flatnonzero(row) if ids[node] is not None),
            default=None,
        )
        for row in reachable
    ]
