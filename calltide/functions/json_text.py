"""Parse JSON text into typed values, with stricter rules than Spark's defaults.

``from_json`` parses ``"12:30"`` as a timestamp on the current date, and a type mismatch in one
field marks the whole record as corrupt. Fields are therefore parsed as strings, which accept any
value, and the expressions here cast them to their declared types.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from calltide.functions.times import SECOND, from_epoch_micros, micros
from calltide.schemas import build_schema

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Date and timestamp formats accepted from producers.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)?"
_DATE = rf"\A{_DAY}(?:T\d\d:\d\d(?::\d\d(?:\.\d+)?)?{_ZONE})?\z"
_TIMESTAMP = rf"\A{_DAY}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,9}})?{_ZONE}\z"

# From the first second of year 1 to the last second of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_MARKER = " "

# Randomly generated so that producers cannot forge values tagged with it.
SENTINEL_TOKEN = secrets.token_hex(8)

# Patterns for a JSON string and for any numeric value other than a plain integer.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LOSSY_NUMBER = (
    r"(?<=[:,\[\s])(?!(?:0|-?[1-9]\d*+)[^.eE])"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_UP_TO_LOSSY_NUMBER = rf'\G((?:{_STRING}|(?!{_LOSSY_NUMBER})[^"])*+)({_LOSSY_NUMBER})'
_LOSSY_NUMBER_SUFFIX = r"[-+.eE]\d++\s*+[,\]}]"


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only JSON whitespace."""
    return F.coalesce(F.btrim(text, F.lit(" \t\r\n")) == "", F.lit(True))


def text_schema(field_names: Iterable[str]) -> StructType:
    """Build an all-string schema, which reads strings unquoted and other values as compact JSON."""
    return build_schema(**dict.fromkeys(field_names, StringType()))


def quote_numbers(text: Column) -> Column:
    """Wrap decimal numbers in JSON text in tagged strings; ``unquote_numbers`` reverses this.

    When reading an unquoted decimal as a string, Spark converts it through a double, which can
    change its precision, notation or even its JSON type.
    """
    quoted = F.regexp_replace(
        text, _UP_TO_LOSSY_NUMBER, f'$1"{SENTINEL_TOKEN}<$2>{SENTINEL_TOKEN}"'
    )
    return F.when(text.rlike(_LOSSY_NUMBER_SUFFIX), quoted).otherwise(text)


def unquote_numbers(value: Column) -> Column:
    """Restore the original number literals in a value read as a string after ``quote_numbers``."""
    unquoted = F.regexp_replace(value, f'"?{SENTINEL_TOKEN}<|>{SENTINEL_TOKEN}"?', "")
    return F.when(value.contains(SENTINEL_TOKEN), unquoted).otherwise(value)


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, ignoring an optional time part; return null for anything else."""
    return F.when(text.rlike(_DATE), text.substr(1, 10).try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC, assuming UTC if it has no offset."""
    sign = text.substr(-6, 1)
    hours = text.substr(-5, 2).try_cast("int")
    minutes = text.substr(-2, 2).try_cast("int")
    offset = F.make_dt_interval(F.lit(0), hours, minutes)
    local = text.try_cast("timestamp_ntz")
    utc = (
        F.when(sign == "+", local - offset)
        .when(sign == "-", local + offset)
        .otherwise(local)
    )
    return F.when(text.rlike(_TIMESTAMP), utc)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp; return null outside years 1 to 9999."""
    seconds = text.try_cast("long")
    return from_epoch_micros(
        F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds) * micros(SECOND)
    )


def mark_strings(text: Column) -> Column:
    """Insert a space after every quote, so that ``7`` and ``"7"`` differ when read as strings.

    After a closing quote the space is harmless. After an opening quote it becomes the first
    character of the key or string, and no other JSON type begins with a space. Variants would
    also preserve the types, but they reject duplicate keys and are much slower to cast.
    """
    return F.replace(text, F.lit('"'), F.lit('"' + _MARKER))


def spell_out_quotes(text: Column) -> Column:
    """Rewrite Unicode-escaped quotes as backslash-escaped ones, so ``mark_strings`` marks them."""
    normalized = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+\\)u0022", '$1"')
    return F.when(text.contains("u0022"), normalized).otherwise(text)


def unmark_json(marked: Column) -> Column:
    """Convert a value read as a string from marked JSON back to compact JSON.

    The source JSON must have been passed through ``spell_out_quotes`` before marking.
    """
    quoted = F.btrim(F.to_json(F.array(marked)), F.lit("[]"))
    serialized = F.when(is_string(marked), quoted).otherwise(
        F.coalesce(marked, F.lit("null"))
    )
    return F.replace(serialized, F.lit('"' + _MARKER), F.lit('"'))


def marked_schema(field_names: Iterable[str]) -> StructType:
    """Build a ``text_schema`` for marked JSON."""
    return text_schema(_MARKER + name for name in field_names)


def marked_field(fields: Column, name: str) -> Column:
    """Return the named field of a struct parsed with ``marked_schema``."""
    return fields[_MARKER + name]


def is_string(marked: Column) -> Column:
    """Check whether a value read from marked JSON was originally a JSON string."""
    return marked.startswith(_MARKER)


def kind_of(marked: Column) -> Column:
    """Return the JSON type of a value read as a string from marked JSON."""
    first_char = marked.substr(1, 1)
    return (
        F.when(is_string(marked), "string")
        .when(marked.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def cast_marked_value(marked: Column, data_type: DataType) -> Column:
    """Cast a value read as a string from marked JSON to ``data_type``; null on a type mismatch."""
    if isinstance(data_type, NumericType):
        # Restoring the quote makes strings fail the cast. A type check would parse ``marked`` twice.
        return F.replace(marked, F.lit(_MARKER), F.lit('"')).try_cast(data_type)
    if isinstance(data_type, TimestampNTZType):
        iso_timestamp = parse_timestamp(F.substr(marked, F.lit(2)))
        return F.when(is_string(marked), iso_timestamp).otherwise(
            parse_epoch_seconds(marked)
        )
    if isinstance(data_type, ArrayType):
        items = F.from_json(
            F.when(marked.startswith("["), marked), "array<string>", STRICT_JSON_OPTIONS
        )
        return F.transform(
            items, lambda item: cast_marked_value(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        text = F.when(marked.startswith("{"), marked)
        return cast_marked_struct(
            F.from_json(text, marked_schema(data_type.names), STRICT_JSON_OPTIONS),
            data_type,
        )
    raise TypeError(f"cannot read JSON values as {data_type.simpleString()}")


def cast_marked_struct(fields: Column, schema: StructType) -> Column:
    """Cast a struct parsed with ``marked_schema`` to the types declared in ``schema``."""
    values = {
        f.name: cast_marked_value(marked_field(fields, f.name), f.dataType)
        for f in schema
    }
    return F.struct(*(value.alias(name) for name, value in values.items()))
