"""Deterministic global shuffle into evenly sized shards, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import quotient
from calltide.llm.permutation import permute, unpermute
from calltide.llm.rows import number_rows, row_hash, unwrap_rows, wrap_rows
from calltide.sources.parquet import write_parquet


def assign_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` (position within the shard) columns.

    Rows are numbered in ID order, shuffled with a Feistel permutation, and assigned to shards
    round-robin. Shard sizes differ by at most one row, slots are contiguous, and the result
    depends only on the input rows and ``seed``.

    Null IDs sort first. Rows with the same ID are ordered by row hash, and each duplicate row gets
    its own slot. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    wrapped_df = wrap_rows(df, id=F.col(id_column), tie=row_hash(df))
    numbered_df, num_rows = number_rows(wrapped_df, ["id", "tie"])
    shuffled_df = numbered_df.withColumn(
        "position", permute(F.col("number"), F.lit(num_rows), F.lit(seed))
    )
    return unwrap_rows(
        shuffled_df,
        row_number=F.col("number"),
        shard=(F.col("position") % num_shards).cast("int"),
        slot=quotient(F.col("position"), num_shards),
    )


def row_number_at(
    shard: Column, slot: Column, num_shards: int, num_rows: int, *, seed: int = 0
) -> Column:
    """Return the row number ``assign_shards`` maps to a shard and slot, without reading data."""
    return unpermute(slot * num_shards + shard, F.lit(num_rows), F.lit(seed))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard, with files ordered by slot.

    Large shards are written by multiple tasks, each handling a range of slots.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, path, by=["shard"])
