"""A cheap pre-filter for jobs that match rows by key and time proximity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows_with_neighbours(
    df: DataFrame, keys: Sequence[str], predicate: Column | None = None
) -> DataFrame:
    """Keep rows whose key has another row in the same or an adjacent time ``slot``.

    Most calls have no neighbour and are filtered out by counting key hashes with map-side
    aggregation. Hash collisions cause a few false positives, so the downstream job must still
    compare keys. With ``predicate``, a pair of slots qualifies only if one of its rows matches.
    """
    slot, slot_pair = F.col("slot"), F.col("_pair")
    has_match = F.lit(True) if predicate is None else F.bool_or(predicate)
    hashed = df.withColumn("_key", F.xxhash64(*keys))
    candidate_slots = (
        hashed.withColumn("_pair", F.explode(F.array(slot, slot + 1)))
        .groupBy("_key", "_pair")
        .agg((has_match & (F.count("*") > 1)).alias("_is_crowded"))
        .filter("_is_crowded")
        .select("_key", F.explode(F.array(slot_pair - 1, slot_pair)).alias("slot"))
    )
    return hashed.join(candidate_slots, ["_key", "slot"], "semi").select(*df.columns)
