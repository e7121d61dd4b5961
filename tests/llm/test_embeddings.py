import math

import numpy as np
import pytest

from calltide.llm import queries
from calltide.llm.embeddings import group_similar_vectors, principal_axes
from calltide.llm.tiles import Tile, find_similar_pairs, unit_vectors
from tests.llm.corpus import in_order
from tests.llm.graphs import min_reachable_ids

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(num_rows, dimensions):
    """Generate clusters with cosine similarities around 0.95; one holds a third of the rows."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(num_rows // 6, dimensions))
    cluster_ids = np.where(
        np.arange(num_rows) % 3, rng.integers(len(centroids), size=num_rows), 0
    )
    vectors = centroids[cluster_ids] + 0.22 * rng.normal(size=(num_rows, dimensions))
    vectors[::50] = vectors[1]
    return vectors


def brute_force_groups(ids, vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    groups = min_reachable_ids(ids, adjacency)
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, n, group, vec_id == group)
        for vec_id, n, group in zip(ids, degrees, groups)
    ]


def test_block_pruning_misses_no_similar_pairs():
    vectors = make_clustered_vectors(1300, 32)
    tile = Tile(vectors, np.linalg.svd(vectors, full_matrices=False).Vh.T)
    pairs = sorted(
        pair for a, b in find_similar_pairs(tile, tile, 0.95) for pair in zip(a, b)
    )
    normalized = unit_vectors(vectors)
    assert pairs == list(
        zip(*np.nonzero(np.triu(normalized @ normalized.T >= 0.95, 1)))
    )


@pytest.mark.parametrize("dimensions", [4, 48])
def test_grouping_with_small_tiles_matches_brute_force(spark, dimensions):
    vectors = make_clustered_vectors(600, dimensions)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    grouped = group_similar_vectors(df, tile_rows=40).drop("embedding")
    assert in_order(grouped.collect()) == in_order(
        brute_force_groups(range(600), vectors)
    )


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    rows = queries.read_corpus_table(spark, sample_dir, "embeddings").collect()
    expected = brute_force_groups(
        [row.vec_id for row in rows], np.array([r.embedding for r in rows])
    )
    assert in_order(
        queries.embedding_duplicates(spark, sample_dir).collect()
    ) == in_order(expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 20),
        *[(3, [1.0, 1.0])] * 2,
        (4, [1e300, 1e300]),
        (5, [1e-310, 1e-310]),
        (None, [2.0, 2.1]),
        (None, [-1.0, -1.0]),
        (1, [1.0, 1.0, 0.0]),
        (2, [1.0, 1.0, 0.1]),
        (6, [5.0]),
    ]
    grouped = group_similar_vectors(spark.createDataFrame(rows, SCHEMA), tile_rows=2)
    assert in_order(grouped.drop("embedding").collect()) == in_order(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(20, 32)),
            *[(3, 4, 3, True)] * 2,
            *((vec_id, 4, 3, False) for vec_id in (4, 5, None)),
            (None, 0, None, True),
            (1, 1, 1, True),
            (2, 1, 1, False),
            (6, 0, 6, True),
        ]
    )


def test_principal_axes_are_ordered_by_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 3)) * [0.1, 5, 1]
    axes = principal_axes(
        spark.createDataFrame(zip(vectors.tolist()), "vector array<double>")
    )
    assert np.abs(axes[3]).argmax(axis=0).tolist() == [1, 2, 0]
