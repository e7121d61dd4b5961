"""Exact near-duplicate detection for embeddings, using tiles sorted by principal components."""

from collections.abc import Iterator, Mapping
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import quotient
from calltide.llm.groups import propagate_component_min
from calltide.llm.rows import number_rows, unwrap_rows, wrap_rows
from calltide.llm.tiles import Tile, find_similar_pairs, unit_vectors, union_components
from calltide.sources.scratch import materialize, temporary_tables

THRESHOLD = 0.95
TILE_ROWS = 8192

_BOUNDING_BOX_DIMENSIONS = 3

# Maps a vector dimension to a matrix whose columns are the principal axes.
Axes = Mapping[int, np.ndarray]


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, vector matrix) for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, pc.list_flatten(vectors.take(rows)).to_numpy().reshape(-1, dim)


def principal_axes(vectors: DataFrame) -> Axes:
    """Compute the principal axes of the normalized vectors with the most common dimension.

    Axes are sorted by descending eigenvalue. Vectors of other dimensions are not projected, which
    makes them slower to compare but does not affect the results.
    """
    dim = vectors.agg(F.mode(F.size("vector"))).first()[0]
    if dim is None:
        return {}

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            for _, _, matrix in _group_by_dimension(batch["vector"]):
                normalized = unit_vectors(matrix)
                moments += normalized.T @ normalized
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.take(flat_indices)}
        )

    same_dim = vectors.select("vector").filter(F.size("vector") == dim)
    sums = same_dim.mapInArrow(
        compute_second_moments, "cell long, moment double"
    ).groupBy("cell")
    sums = sums.agg(F.sum("moment").alias("moment")).toArrow()
    lower_triangle = np.zeros((dim, dim))
    lower_triangle.put(sums["cell"], sums["moment"])
    return {dim: np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()}


def _assign_tiles(
    deduped: DataFrame, axes: Axes, radius: float, tile_rows: int
) -> DataFrame:
    """Assign vectors to tiles in grid order on the leading axes to keep bounding boxes small."""

    @F.arrow_udf("array<double>")
    def project_onto_leading_axes(vectors: pa.Array) -> pa.Array:
        leading = np.zeros((len(vectors), _BOUNDING_BOX_DIMENSIONS))
        for dim, rows, matrix in _group_by_dimension(vectors):
            if dim in axes:
                leading[rows, :dim] = (
                    unit_vectors(matrix) @ axes[dim][:, :_BOUNDING_BOX_DIMENSIONS]
                )
        return pa.array(leading.tolist(), pa.list_(pa.float64()))

    projected = deduped.withColumn("leading", project_onto_leading_axes("vector"))
    leading = F.col("leading")
    sort_keys = {
        "slab": F.floor(leading[0] / radius),
        "strip": F.floor(leading[1] / radius),
        "height": leading[2],
    }
    numbered, _ = number_rows(projected.withColumns(sort_keys), list(sort_keys))
    return numbered.withColumn("tile", quotient(F.col("number"), tile_rows))


def _neighbouring_tiles(tiled: DataFrame, radius: float) -> DataFrame:
    """Return tile pairs (``left`` <= ``right``) with bounding boxes at most ``radius`` apart."""
    coordinates = [F.col("leading")[axis] for axis in range(_BOUNDING_BOX_DIMENSIONS)]
    boxes = tiled.groupBy("tile").agg(
        F.min("slab").alias("slab"),
        F.max("slab").alias("last_slab"),
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
    )
    boxes_by_slab = boxes.withColumn(
        "slab", F.explode(F.sequence("slab", F.col("last_slab") + 1))
    )

    def axis_distance(axis: int) -> Column:
        gap_above = F.col("r.low")[axis] - F.col("l.high")[axis]
        gap_below = F.col("l.low")[axis] - F.col("r.high")[axis]
        return F.greatest(gap_above, gap_below, F.lit(0.0))

    in_range = (
        sum(axis_distance(axis) ** 2 for axis in range(_BOUNDING_BOX_DIMENSIONS))
        <= radius**2
    )
    pairs = boxes_by_slab.alias("l").join(boxes.alias("r"), "slab")
    pairs = pairs.filter((F.col("l.tile") <= F.col("r.tile")) & in_range)
    return pairs.select(F.col("l.tile").alias("left"), F.col("r.tile").alias("right"))


def _compare_tiles(
    tiled: DataFrame, pairs: DataFrame, axes: Axes, threshold: float
) -> DataFrame:
    """Return the link count and union-find ``root`` of each matched vector in each tile pair.

    Linked vectors share a root, so a near-duplicate cluster yields one row per vector instead of
    one per matching pair.
    """

    def compare_tile_pair(
        key: tuple[pa.Scalar, pa.Scalar], table: pa.Table
    ) -> pa.Table:
        left_tile, right_tile = (part.as_py() for part in key)
        tiles, copies, row_numbers = (
            table[name].to_numpy() for name in ("tile", "copies", "number")
        )
        roots = np.arange(len(table))
        n_links = np.zeros(len(table), np.int64)
        for dim, rows, matrix in _group_by_dimension(table["vector"]):
            in_left = tiles[rows] == left_tile
            in_right = tiles[rows] == right_tile
            left = Tile(matrix[in_left], axes.get(dim))
            right = (
                left
                if left_tile == right_tile
                else Tile(matrix[in_right], axes.get(dim))
            )
            left_rows = rows[in_left]
            right_rows = rows[in_right]
            for a, b in find_similar_pairs(left, right, threshold):
                a, b = left_rows[a], right_rows[b]
                np.add.at(n_links, a, copies[b])
                np.add.at(n_links, b, copies[a])
                union_components(roots, a, b)
        matches = pa.table(
            {"number": row_numbers, "root": row_numbers[roots], "n_links": n_links}
        )
        return matches.filter(n_links > 0)

    pair_tiles = pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("left", "right")))
    )
    pair_vectors = tiled.select("tile", "number", "copies", "vector").join(
        pair_tiles, "tile"
    )
    schema = "number long, root long, n_links long"
    return pair_vectors.groupBy("left", "right").applyInArrow(compare_tile_pair, schema)


def group_similar_vectors(
    df: DataFrame,
    *,
    threshold: float = THRESHOLD,
    tile_rows: int = TILE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group rows by linking every pair with double-precision cosine similarity >= ``threshold``.

    Adds ``n_links`` (the number of other rows matched), ``component_id`` (the minimum id in the
    connected component) and ``kept`` (whether the row has that id). Identical vectors are
    deduplicated first. Each task holds two tiles of ``tile_rows`` vectors. The search is exact, and
    its cost is quadratic in the row count unless the leading axes allow tile pairs to be pruned.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows are counted separately.
    ``component_id`` is null only if all ids in the component are null. Empty input returns no rows.
    """
    vector = F.col(vector_column)
    wrapped = wrap_rows(
        df, id=F.col(id_column), vector=F.when(_is_finite_nonzero(vector), vector)
    )
    # Maximum Euclidean distance between matching unit vectors, plus a rounding tolerance.
    radius = sqrt(2 - 2 * threshold) + 1e-6
    with temporary_tables(df.sparkSession) as write_temp:
        grouped = wrapped.filter(F.col("vector").isNotNull()).groupBy("vector")
        deduped = write_temp(
            grouped.agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        )
        axes = principal_axes(deduped)
        tiled = _assign_tiles(deduped, axes, radius, tile_rows)
        matches = write_temp(
            _compare_tiles(tiled, _neighbouring_tiles(tiled, radius), axes, threshold)
        )

        edges = matches.select("number", "root").toDF("a", "b").distinct()
        min_ids = propagate_component_min(
            tiled.select("number", "first"), "number", edges
        )
        link_counts = matches.groupBy("number").agg(F.sum("n_links").alias("n_links"))
        components = materialize(
            min_ids.join(link_counts, "number", "left").fillna({"n_links": 0})
        )

    vector_components = tiled.select("number", "vector", "copies").join(
        components, "number"
    )
    component_id = F.coalesce("first", "id")
    return unwrap_rows(
        wrapped.join(vector_components, "vector", "left"),
        n_links=F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)),
        component_id=component_id,
        kept=F.col("id").eqNullSafe(component_id),
    )
