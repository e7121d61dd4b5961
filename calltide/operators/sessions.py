"""Gap-based sessionization whose cost for a hot key scales with time range, not row count.

A span has ``first`` and ``last`` timestamps in epoch microseconds; for a single event they are
equal. Slots are one gap wide, so spans that start in the same slot always share a session. A hot
key's spans are therefore pre-aggregated into one span per slot, and only those are sorted.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltide.functions.times import epoch_micros, floor_div, micros
from calltide.operators.joins import null_safe_join
from calltide.operators.skew import is_hot_key


def event_span(time_col: str) -> list[Column]:
    """Return the ``first`` and ``last`` span columns for a single event."""
    return [epoch_micros(time_col).alias("first"), epoch_micros(time_col).alias("last")]


def with_time_slot(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add the ``slot`` in which each span starts."""
    return spans.withColumn("slot", floor_div(F.col("first"), micros(gap)))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each key's spans into one covering span, with any additional ``aggregates``."""
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return spans.groupBy(*keys).agg(*bounds, *aggregates)


def previous_span_end(keys: Sequence[str]) -> Column:
    """Return the latest end time among the key's preceding spans, or null for its first span."""
    window = Window.partitionBy(*keys).orderBy("first")
    return F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))


def aggregate_session_parts(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    part_col: str,
    *aggregates: Column
) -> DataFrame:
    """Sessionize ``spans`` and return one merged span per key, session and ``part_col`` value.

    A ``session`` is a sequence of spans at most ``gap`` apart, identified by its start time. The
    ``aggregates`` must be safe to reapply to their own partial results, as a sum is.
    """
    is_hot = is_hot_key(spans, keys)
    slot_keys = [*keys, "slot"]
    hot_spans = merge_spans(
        with_time_slot(spans.filter(is_hot), gap), [*slot_keys, part_col], *aggregates
    )
    slot_sessions = _assign_sessions(
        merge_spans(hot_spans, slot_keys), keys, gap
    ).select(*slot_keys, "session")
    regular_spans = _assign_sessions(spans.filter(~is_hot), keys, gap)

    def merge_parts(sessionized: DataFrame) -> DataFrame:
        return merge_spans(sessionized, [*keys, "session", part_col], *aggregates)

    return merge_parts(regular_spans).union(
        merge_parts(null_safe_join(hot_spans, slot_sessions, slot_keys))
    )


def _assign_sessions(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    within_gap = F.col("first") - previous_span_end(keys) <= micros(gap)
    with_starts = spans.withColumn(
        "session", F.when(within_gap, None).otherwise(F.col("first"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return with_starts.withColumn("session", F.max("session").over(window))
