"""Detection of all repeated windows in a corpus by suffix sorting in bounded-size collections.

1. Split texts into segments and filter out those whose anchor occurs only once.
2. Deduplicate and count identical segments before fetching their bytes.
3. Group each anchor's segments into one collection and use its BWT to find repeated windows.
4. Split skewed anchors, which have too many distinct segments for one collection, by searching
   recursively with longer anchors. The longest is the whole window, which has only one segment.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.llm.repeats.passes import find_repeated_ranges
from calltide.llm.repeats.segments import MIN_ANCHOR_BYTES, describe_segments
from calltide.operators.joins import null_safe_join, with_group_aggregates
from calltide.sources.scratch import materialize, temporary_tables

_MAX_WINDOW_BYTES = 2**14


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("uses"))
    return null_safe_join(
        segments, anchor_counts.filter(F.col("uses") > 1), ["anchor"], "left_semi"
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, keeping one location each and counting ``variants`` per anchor."""
    distinct_df = segments.groupBy("digest", "anchor", "anchor_at", "length").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    return with_group_aggregates(
        distinct_df, ["anchor"], F.count("*").alias("variants")
    )


def _fetch_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's ``data``, shuffling each text once regardless of its segment count."""

    def with_data(segment: Column) -> Column:
        data = F.substring("data", segment.place.start + 1, segment["length"])
        return segment.withField("data", data).dropFields("place", "length")

    by_text = segments.groupBy(F.col("place.key").alias("key"))
    segment_lists = by_text.agg(
        F.collect_list(F.struct(*segments.columns)).alias("wanted")
    )
    joined_df = (
        texts.select("key", "data").dropDuplicates(["key"]).join(segment_lists, "key")
    )
    return joined_df.select(F.inline(F.transform("wanted", with_data)))


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeated windows of ``window`` bytes. Other settings only affect performance.

    Each collection holds fewer than ``2 * collection_size`` segments and is materialized after
    every ``columns_per_pass`` insertions.
    """

    window: int = 200
    collection_size: int = 1024
    columns_per_pass: int = 25

    def __post_init__(self):
        if not MIN_ANCHOR_BYTES <= self.window <= _MAX_WINDOW_BYTES:
            raise ValueError(
                f"a window has {MIN_ANCHOR_BYTES} to {_MAX_WINDOW_BYTES} bytes"
            )

    def covered(self, texts: DataFrame) -> DataFrame:
        """Return the ``[start, end)`` byte ranges covered by repeated windows, per ``key``.

        Ranges may overlap or be duplicated. ``texts`` must have ``key``, ``copies`` and ``data``
        columns. Rows with the same key must have the same data, and their copies are summed.
        """
        min_length = max(self.window // 4, MIN_ANCHOR_BYTES)
        anchor_lengths = {
            min_length,
            self.window - isqrt(self.window - min_length),
            self.window,
        }
        return self._search(texts, *sorted(anchor_lengths))

    def _search(
        self, texts: DataFrame, anchor_bytes: int, *longer_anchors: int
    ) -> DataFrame:
        with temporary_tables(texts.sparkSession) as store:
            with temporary_tables(texts.sparkSession) as store_staging:
                segments = store_staging(
                    describe_segments(texts, self.window, anchor_bytes)
                )
                candidates = store(_filter_shared_anchors(segments))
            distinct_df = store(_fetch_bytes(_deduplicate_segments(candidates), texts))

            is_skewed = (F.col("variants") > self.collection_size) & F.lit(
                bool(longer_anchors)
            )
            settings = self.window, self.collection_size, self.columns_per_pass
            ranges = find_repeated_ranges(
                distinct_df.filter(~is_skewed), *settings, store
            )
            skewed_df = distinct_df.filter(is_skewed).withColumnRenamed("digest", "key")
            if not skewed_df.isEmpty():
                ranges = ranges.union(
                    self._search(skewed_df.select(texts.columns), *longer_anchors)
                )

            joined_df = null_safe_join(
                candidates, ranges.toDF("digest", "from", "to"), ["digest"]
            )
            start = F.col("start") + F.col("from")
            end = F.col("start") + F.col("to")
            return materialize(
                joined_df.select("key", start.alias("start"), end.alias("end"))
            )
