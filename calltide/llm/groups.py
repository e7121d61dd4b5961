"""Build near-duplicate groups from similarity edges between distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltide.operators.components import with_components
from calltide.operators.joins import with_group_aggregates


def propagate_component_min(
    nodes: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Set ``first`` to its minimum within each connected component of the (``a``, ``b``) edges."""
    components = with_components(nodes, node_column, edges)
    with_min = with_group_aggregates(
        components, ["component"], F.min("first").alias("least")
    )
    return with_min.drop("component", "first").withColumnRenamed("least", "first")
