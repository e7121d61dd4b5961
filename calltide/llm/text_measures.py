"""Text quality metrics, computed with DataFrame functions and no shuffle."""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import content_hash, count_matches, let, text_or_empty

REPEAT_WINDOW = 5

_SYMBOL = r"[#*$%&|<>]"
_LINE_ENDINGS = list(".!?:\"'”»)。！？")
_OTHER_WHITESPACE = "\t\n\v\f\r"

# Text is mostly spaces and a-z. Strip these first so that slower regexes scan less input.
_COMMON = f"[ {ascii_lowercase}]+"

# Match a run of punctuation or symbols, unless it is at most one punctuation mark with an optional
# bracket or quote on either side.
_SIGN = r"[^\p{L}\p{M}\p{N}\s]"
_QUOTE = "[()\"'“”’«»¿¡]"
_MARK = "[-–—/.,;:!?。、，！？]"
_ODD_SIGNS = f"(?<!{_SIGN})(?={_SIGN})(?!{_QUOTE}?{_MARK}?{_QUOTE}?(?!{_SIGN})){_SIGN}"

_START_BITS = 31


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be sorted ascending."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep items whose ``key`` occurs more than once. Items must sort primarily by that key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_sorted)


def _window_hashes(hashes: Column) -> Column:
    """Combine per-word hashes into one hash per sliding window."""

    def hash_window(start: Column) -> Column:
        parts = (
            F.shiftleft(hashes[start + shift], shift) for shift in range(REPEAT_WINDOW)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), parts)

    return F.transform(
        F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW), hash_window
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count words in repeated windows. Only windows with matching hashes are compared in full."""

    def extract_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**_START_BITS - 1).cast("int")
        window = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(window.alias("words"), start.alias("start"))

    def count_repeated_words(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, _START_BITS) + start
        )
        candidates = _filter_duplicate_keys(
            packed, lambda x: F.shiftright(x, _START_BITS)
        )
        repeated = _filter_duplicate_keys(
            F.transform(candidates, extract_window), lambda x: x.words
        )
        has_duplicate_hashes = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicate_hashes,
            let(F.sort_array(repeated.start), _count_covered_words),
        )

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), _window_hashes)
    return F.zeroifnull(
        F.when(F.size(words) > REPEAT_WINDOW, let(hashes, count_repeated_words))
    ).cast("long")


def _adjacent_duplicates(words: Column) -> Column:
    """Return an array with one entry for each word that equals the next word."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_remove(
        F.zip_with(words, next_words, lambda a, b: a.eqNullSafe(b)), False
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(_LINE_ENDINGS)


def compute_text_metrics(docs: DataFrame, text_column: str) -> DataFrame:
    """Return each row's content hash as ``key`` and its full-text metrics (all 0 for null text)."""
    text = text_or_empty(text_column)
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _OTHER_WHITESPACE,
        text,
    )
    words = F.col("words")
    lines = F.col("lines")
    uncommon = F.col("uncommon")
    tokenized_df = docs.select(
        content_hash(text_column).alias("key"),
        F.length(text).alias("characters"),
        F.split(normalized, " ").alias("between_blanks"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, _COMMON, " ").alias("uncommon"),
    ).withColumn("words", F.array_remove("between_blanks", ""))
    metrics = {
        "n_words": _count(words),
        "word_chars": F.col("characters") - (_count(F.col("between_blanks")) - 1),
        "n_symbols": count_matches(uncommon, _SYMBOL),
        "n_capitals": count_matches(uncommon, r"\p{Lu}"),
        "n_non_letters": count_matches(uncommon, r"[^\s\p{L}\p{M}]"),
        "n_odd_signs": count_matches(uncommon, _ODD_SIGNS),
        "n_lines": _count(lines),
        "n_dup_lines": _count(lines) - _count(F.array_distinct(lines)),
        "n_ended_lines": _count(F.filter(lines, _has_terminal_punctuation)),
        "n_echo_words": _count(_adjacent_duplicates(words)),
        "n_repeat_words": _count_repeated_window_words(words),
    }
    return tokenized_df.withColumns(metrics).select("key", *metrics)
