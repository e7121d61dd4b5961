"""Validation and normalisation expressions for manually entered text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_filled(name: str) -> Column:
    """Check whether a column contains a non-space character; never returns null."""
    return F.col(name).isNotNull() & (F.trim(name) != "")


def has_call_number() -> Column:
    """Check whether ``crime_id`` is neither null nor empty; never returns null."""
    return F.col("crime_id").isNotNull() & (F.col("crime_id") != "")


def call_number_prefix() -> Column:
    """Drop the call number's last four digits. Calls in the same hour usually share this prefix."""
    return F.left("crime_id", F.length("crime_id") - 4)


def trim_and_lower(text: Column) -> Column:
    """Trim spaces and apply locale-independent Unicode lowercasing."""
    return F.lower(F.collate(F.trim(text), "UTF8_LCASE")).cast("string")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def normalize_text(text: Column) -> Column:
    """Normalise text to Unicode NFC, collapse whitespace, trim and lowercase.

    Spark has no NFC function, so this uses a pandas UDF. Apply it to distinct values to limit cost.
    """

    @F.pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return trim_and_lower(collapse_whitespace(normalize_nfc(text)))


def address_key(address: Column) -> Column:
    """Trim and lowercase an address, sorting the two streets of an intersection such as ``b/a``."""
    normalized = trim_and_lower(address)
    streets = F.split(normalized, "/")
    return F.when(
        F.size(streets) == 2, F.array_join(F.sort_array(streets), "/")
    ).otherwise(normalized)


def minute_of_day(time_text: Column) -> Column:
    """Parse a strict ``HH:MM`` string into minutes since midnight; return null otherwise."""
    return F.when(
        time_text.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"),
        time_text.substr(1, 2).try_cast("int") * 60
        + time_text.substr(4, 2).try_cast("int"),
    )
