"""Skew-tolerant joins, and lookup tables that are broadcast only after a size check."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Pass the potentially skewed side as ``left``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of an aggregate joined on its own grouping key. Null-safe keys are
    hashed differently from grouping keys, so these joins remain eligible for skew handling.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row via a join; a window would put each group in one task."""
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def _estimate_row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*")))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``max_bytes``; otherwise leave it to be shuffled."""
    size_bytes = df.agg(F.sum(_estimate_row_bytes())).first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else df


class Lookup:
    """A table with unique keys, validated once and then joined to batch or streaming DataFrames.

    A duplicate key would fan out the join, so it raises ``ValueError``. The table is broadcast if
    its estimated size is at most ``max_bytes``, and shuffled otherwise.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        row_sizes = df.select(*keys, _estimate_row_bytes().alias("size"))
        key_stats = row_sizes.groupBy(*keys).agg(
            F.count("*").alias("uses"), F.sum("size").alias("size")
        )
        duplicate_key_expr = F.when(F.col("uses") > 1, F.to_json(F.struct(*keys)))
        duplicate_key, size_bytes = key_stats.agg(
            F.min(duplicate_key_expr), F.sum("size")
        ).first()
        if duplicate_key is not None:
            raise ValueError(f"the lookup table holds {duplicate_key} more than once")
        self._keys = list(keys)
        self._rows = F.broadcast(df) if (size_bytes or 0) <= max_bytes else df

    def label(self, df: DataFrame) -> DataFrame:
        """Left join the lookup's non-key columns onto ``df``; they are null for unmatched keys."""
        return null_safe_join(df, self._rows, self._keys, "left")
