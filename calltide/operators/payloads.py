"""Encoding and parsing of call message payloads, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from calltide.functions.json_text import kind_of, mark_strings
from calltide.functions.text import decode_utf8
from calltide.operators.json_values import (
    BAD_VALUE,
    BROKEN,
    OK,
    parse_records,
    with_columns_evaluated_once,
    with_json_value,
)
from calltide.schemas import (
    CALL_SCHEMA,
    CALL_FIELDS,
    CALL_TIME,
    CRIME_TYPE,
    MESSAGE_ID,
    select_fields,
)

ACCEPTED = "accepted"
REQUIRED_FIELDS = ("crime_id", CRIME_TYPE, CALL_TIME)

# By default, to_json drops null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def payload_text() -> Column:
    """Decode the message payload as UTF-8 text."""
    return decode_utf8(F.col("msg_value"))


def to_keyless_messages(df: DataFrame, text: Column) -> DataFrame:
    """Convert each row to a message with a null key and UTF-8 encoded ``text`` as its value."""
    return df.select(
        F.lit(None).cast("binary").alias("msg_key"),
        text.cast("binary").alias("msg_value"),
    )


def encode_rows(df: DataFrame) -> DataFrame:
    """Encode each row as a keyless JSON message, preserving nulls and microsecond precision."""
    return to_keyless_messages(df, F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS))


def _parser_input() -> Column:
    """Return the payload as a string for the JSON parser.

    The parser replaces invalid bytes faster than ``payload_text``, but emits one U+FFFD instead of
    three for an encoded surrogate. Those start with 0xED, so such payloads use ``payload_text``.
    """
    needs_repair = F.contains("msg_value", F.lit(b"\xed"))
    return F.when(needs_repair, payload_text()).otherwise(
        F.col("msg_value").cast("string")
    )


def parse_payloads(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each message's payload with ``schema``. See ``parse_records`` for details."""
    return parse_records(messages, _parser_input(), schema, keep)


def parse_calls(
    messages: DataFrame, fields: Sequence[str] = CALL_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse messages with the call schema, returning the ``keep`` columns and the call fields.

    Catalyst cannot prune fields from the JSON parse, so jobs list the ones they need in ``fields``.
    Unparseable values become null.
    """
    return parse_calls_with_state(messages, fields, keep).drop("payload_state")


def parse_calls_with_state(
    messages: DataFrame, fields: Sequence[str] = CALL_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse calls like ``parse_calls``, keeping the ``payload_state`` from ``parse_records``."""
    return parse_payloads(messages, select_fields(CALL_SCHEMA, *fields), keep)


def lacks_required_field() -> Column:
    """Return whether a call is missing its ID, crime type or timestamp."""
    return F.greatest(*map(F.isnull, REQUIRED_FIELDS))


def validation_status() -> Column:
    """Return ``payload_state`` if it is not ``ok``, otherwise ``missing_field`` or ``accepted``."""
    state = F.col("payload_state")
    rejection_reason = F.when(state != OK, state).when(
        lacks_required_field(), "missing_field"
    )
    return rejection_reason.otherwise(ACCEPTED)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return each message's raw key and value as text, with a status of empty, error or ok."""
    decoded = messages.select(
        *MESSAGE_ID,
        decode_utf8(F.col("msg_key")).alias("key_text"),
        payload_text().alias("value_text"),
    )
    non_string_schema = StructType(
        [field for field in CALL_SCHEMA if field.dataType != StringType()]
    )
    state = F.col("payload_state")
    status = F.when(state.isin(BROKEN, BAD_VALUE), "error").otherwise(state)
    parsed_df = parse_records(
        decoded, F.col("value_text"), non_string_schema, keep=decoded.columns
    )
    return parsed_df.select(*decoded.columns, status.alias("payload_status"))


def field_count() -> Column:
    """Count a payload's distinct top-level keys; the result is null unless it is a JSON object."""
    return F.array_size(F.array_distinct(F.json_object_keys(_parser_input())))


def extract_payload_shapes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the top-level keys (``names``) and value types (``kinds``) of JSON object payloads.

    No schema is applied. Both arrays preserve payload order and include duplicate keys.
    """
    text = _parser_input()
    parsed_df = with_json_value(
        messages, mark_strings(text), MapType(StringType(), StringType())
    )
    shape_cols = {
        "names": F.json_object_keys(text),
        "kinds": F.transform(F.map_values("parsed"), kind_of),
    }
    return (
        with_columns_evaluated_once(parsed_df, shape_cols)
        .filter(F.col("kinds").isNotNull())
        .select(*keep, *shape_cols)
    )
