"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into a neighbour, shrinking the graph by a constant factor: a
chain of length n needs about log n iterations, each cheaper than the last.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.operators.joins import null_safe_join
from calltide.sources.scratch import materialize, temporary_tables


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours, ranking by a seeded hash.

    Seed 0 uses the natural node order, which contracts a star around its smallest node in one step.
    """

    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(node_col, F.lit(seed)) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    candidate = F.least(rank_node("a"), rank_node("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = null_safe_join(
        df, representatives.toDF(column, "_leader"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an edge ``a``, ``b``.

    A component's ID is an arbitrary one of its nodes. Every iteration is checkpointed to the shared
    scratch directory, so losing an executor costs at most part of one iteration. Only the final
    result is retained.
    """
    mappings = []
    with temporary_tables(edges.sparkSession) as checkpoint:
        for seed in count():
            edges = checkpoint(edges.filter(F.col("a") != F.col("b")))
            if edges.isEmpty():
                break
            representatives = checkpoint(_select_representatives(edges, seed))
            mappings.append(representatives)
            contracted = _relabel(
                _relabel(edges, "a", representatives), "b", representatives
            )
            edges = (
                contracted.select(F.least("a", "b"), F.greatest("a", "b"))
                .toDF("a", "b")
                .distinct()
            )

        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for representatives in reversed(mappings):
            components = _relabel(representatives, "component", components)
        return materialize(components)


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column. An isolated node forms its own component."""
    singletons = nodes.withColumn("component", F.col(node_col))
    return _relabel(singletons, "component", connected_components(edges))
