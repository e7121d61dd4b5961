"""Column expressions shared by the corpus operators. Null text is treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s matches the space and the ASCII characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def unicode_text(col_name: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(col_name))


def utf8_bytes(col_name: str) -> Column:
    return text_or_empty(col_name).cast("binary")


def content_hash(col_name: str) -> Column:
    """Return a 128-bit hash of the text. Unlike an ID, it is never null or shared by other texts."""
    return F.substring(F.unhex(F.sha2(utf8_bytes(col_name), 256)), 1, 16)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.size(find_matches(text, pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division on non-negative integers."""
    return F.call_function("div", dividend, F.lit(divisor))
