"""Removal of repeated substrings from documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import content_hash, utf8_bytes
from calltide.llm.repeats.search import RepeatSearch
from calltide.llm.rows import unwrap_rows, wrap_rows
from calltide.operators.joins import null_safe_join


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into maximal ``spans``.

    Assumes that sorting a text's ranges by start also sorts them by end.
    """
    ranges = F.col("ranges")

    def is_span_start(interval: Column, index: Column) -> Column:
        return (index == 0) | (F.get(ranges, index - 1).end < interval.start)

    def is_span_end(interval: Column, index: Column) -> Column:
        return (index == F.size(ranges) - 1) | (
            interval.end < F.get(ranges, index + 1).start
        )

    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    starts = F.filter(ranges, is_span_start).start
    ends = F.filter(ranges, is_span_end).end
    spans = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return (
        ranges_df.groupBy("key")
        .agg(sorted_ranges.alias("ranges"))
        .select("key", spans.alias("spans"))
    )


def _to_character_start(position: Column, direction: int) -> Column:
    """Align an offset in ``data`` to a UTF-8 boundary, skipping up to three continuation bytes."""
    aligned = position + 3 * direction
    for candidate in (position + 2 * direction, position + direction, position):
        is_continuation = F.substring("data", candidate + 1, 1).between(
            b"\x80", b"\xbf"
        )
        aligned = F.when(is_continuation, aligned).otherwise(candidate)
    return aligned


def _slice_bytes(start: Column, end: Column) -> Column:
    return F.substring("data", start + 1, end - start)


def _slice_whole_characters(start: Column, end: Column) -> Column:
    return _slice_bytes(_to_character_start(start, 1), _to_character_start(end, -1))


def _concat_between_spans(slice_fn: Callable[[Column, Column], Column]) -> Column:
    """Apply ``slice_fn`` to each range of ``data`` outside ``spans`` and concatenate the slices."""
    starts = F.array_prepend("spans.end", 0).cast("array<int>")
    ends = F.array_append("spans.start", F.length("data")).cast("array<int>")
    return F.array_join(F.zip_with(starts, ends, slice_fn).cast("array<string>"), "")


def remove_repeats(
    docs: DataFrame, search: RepeatSearch = RepeatSearch(), *, text_column: str = "text"
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 bytes that occurs more than once.

    All occurrences are removed, within and across texts, including overlapping ones. Windows are
    matched against the original input and never cross text boundaries. Adds ``n_bytes``, ``spans``
    (the maximal removed ranges, as ``[start, end)``), ``n_removed``, ``kept_bytes`` (the exact
    remaining bytes) and ``kept_text`` (the remaining text, excluding characters split by a span).

    Null text is treated as empty, but its ``kept_text`` stays null. Texts shorter than a window are
    unchanged. Any other text that occurs twice is removed entirely, even if it comes from a
    duplicate row. Other columns do not affect the result. Empty input produces empty output.
    """
    data = utf8_bytes(text_column)
    key = content_hash(text_column)
    eligible_docs = docs.filter(F.length(data) >= search.window)
    texts = eligible_docs.select(key, F.lit(1).cast("long"), data).toDF(
        "key", "copies", "data"
    )
    spans_df = _merge_ranges(search.covered(texts))
    joined_df = null_safe_join(wrap_rows(docs, key=key), spans_df, ["key"], "left")
    spans = F.coalesce("spans", F.array())
    joined_df = joined_df.withColumns(
        {"spans": spans, "data": utf8_bytes(f"row.{text_column}")}
    )
    num_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    unchanged_text = F.when(F.size("spans") == 0, F.col("row")[text_column])
    return unwrap_rows(
        joined_df,
        "spans",
        n_bytes=F.length("data").cast("long"),
        n_removed=num_removed,
        kept_bytes=_concat_between_spans(_slice_bytes).cast("binary"),
        kept_text=unchanged_text.otherwise(
            _concat_between_spans(_slice_whole_characters)
        ),
    )
