"""Hot key detection, so only keys too large for one task incur the overhead of skew handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.session import get_hot_key_threshold

# Any key outside the top N accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate that is true for exactly the rows with a hot key.

    Key counts are estimated from a sample. This only affects partitioning, so a misclassified key
    does not change results. If there are no hot keys the predicate is a constant, and the optimizer
    prunes the hot key branch from the plan.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    sampled_keys = df.select(*keys).sample(
        min(_SAMPLES_PER_HOT_KEY / threshold, 1.0), seed=0
    )
    counts = sampled_keys.groupBy(F.xxhash64(*keys).alias("key")).count()
    hot_keys = counts.filter(F.col("count") >= min(_SAMPLES_PER_HOT_KEY, threshold))
    hashes = [row.key for row in hot_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)]
    return F.xxhash64(*keys).isin(hashes) if hashes else F.lit(False)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations whose grouping columns all include ``keys``.

    Regular keys are shuffled once for the whole chain. Hot keys are aggregated map-side before
    each step, which costs one shuffle per step but never sends all of a key's rows to one task.
    """
    is_hot = is_hot_key(df, keys)
    return aggregate(df.filter(~is_hot).repartition(*keys)).union(
        aggregate(df.filter(is_hot))
    )
