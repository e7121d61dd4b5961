"""Helpers for wrapping, hashing and numbering an operator's input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltide.sources.scratch import materialize


def wrap_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unwrap_rows(wrapped_df: DataFrame, *names: str, **computed: Column) -> DataFrame:
    """Restore the input columns and append the result columns, replacing any with the same name."""
    result_names = [*names, *computed]
    replaced = {name.lower() for name in result_names}
    input_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return wrapped_df.withColumns(computed).select(
        *(F.col("row")[n].alias(n) for n in input_names), *result_names
    )


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns to get a deterministic tiebreaker that is independent of partitioning."""
    hash_inputs = [F.lit(seed)]
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return F.xxhash64(*hash_inputs)


def number_rows(
    wrapped_df: DataFrame, order: Sequence[str], **extra_columns: Column
) -> tuple[DataFrame, int]:
    """Add a zero-based row ``number`` by ``order``, and return the DataFrame and its row count.

    Rows are range-partitioned, sorted and materialized, then each partition is offset by the row
    count of the preceding partitions. Ties are distributed by source partition ID, so any fraction
    of the rows may share a sort key. ``extra_columns`` are computed once, during materialization.
    """
    sorted_df = (
        wrapped_df.withColumn("range", F.spark_partition_id())
        .repartitionByRange(*order, "range")
        .sortWithinPartitions(*order)
        .withColumns(
            {"range": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    materialized_df = materialize(sorted_df.withColumns(extra_columns))

    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    sizes = materialized_df.groupBy("range").agg(
        F.count("*").alias("rows"), F.min("number").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("range")) - F.col("rows")
    offsets = sizes.select("range", (preceding_rows - F.col("first")).alias("shift"))
    numbered_df = materialized_df.join(F.broadcast(offsets), "range")
    numbered_df = numbered_df.withColumn("number", F.col("number") + F.col("shift"))
    return numbered_df.drop("range", "shift"), materialized_df.count()
