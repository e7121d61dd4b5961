"""Strict parsing of text as exactly one JSON value, for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from calltide.functions import json_text
from calltide.schemas import build_schema

EMPTY = "empty"
BROKEN = "broken"
BAD_VALUE = "bad_value"
OK = "ok"

_WRAPPER_KEY = f"_{json_text.SENTINEL_TOKEN}"


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, ensuring they are evaluated only once per row.

    Catalyst inlines a projected expression into every filter it pushes down, which would re-parse
    a payload for each predicate. Wrapping the columns in a generator blocks that pushdown.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def with_json_value(df: DataFrame, text: Column, data_type: DataType) -> DataFrame:
    """Add ``parsed`` and ``is_whole``, true if ``text`` is one ``data_type`` value or ``null``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    as the first of two entries in an object and is valid only if the sentinel entry immediately
    follows. The sentinel key is secret, so the input cannot spoof it.
    """
    prefix = f'{{"{_WRAPPER_KEY}":{{"value":'
    suffix = f',"{_WRAPPER_KEY}":null}}}}'
    wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
    schema = build_schema(
        **{_WRAPPER_KEY: MapType(StringType(), data_type)}, damage=StringType()
    )
    options = {**json_text.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    entries = F.col("_json")[_WRAPPER_KEY]
    has_expected_keys = F.map_keys(entries).eqNullSafe(F.lit(["value", _WRAPPER_KEY]))
    is_valid = has_expected_keys & F.col("_json.damage").isNull()
    return (
        df.withColumn("_json", F.from_json(wrapped, schema, options))
        .withColumns(
            {"is_whole": is_valid, "parsed": F.when(is_valid, entries["value"])}
        )
        .drop("_json")
    )


def parse_records(
    df: DataFrame, text: Column, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``text``, returning the ``keep`` columns, the ``schema`` fields and ``payload_state``.

    Malformed input never fails the job or drops a row. The state is ``empty`` for null or
    whitespace, ``broken`` for anything other than a single JSON object, ``bad_value`` if a field
    cannot be cast to its type, and ``ok`` otherwise. Invalid fields become null and the rest are
    kept. The literal ``null`` is treated as an empty object, and duplicate keys take the last
    value. A number in a string field keeps its exact original text.
    """
    raw, record = F.col("parsed"), F.col("_record")
    typed_cols = [
        _cast_field(raw[field.name], field, text).alias(field.name) for field in schema
    ]
    parsed_df = with_columns_evaluated_once(
        with_json_value(
            df, json_text.quote_numbers(text), json_text.text_schema(schema.names)
        ),
        {"_record": F.when(F.col("is_whole"), F.struct(*typed_cols))},
    )
    cast_failures = [
        raw[field.name].isNotNull() & record[field.name].isNull()
        for field in schema
        if field.dataType != StringType()
    ]
    state = (
        F.when(
            record.isNull(), F.when(json_text.is_blank(text), EMPTY).otherwise(BROKEN)
        )
        .when(reduce(or_, cast_failures, F.lit(False)), BAD_VALUE)
        .otherwise(OK)
    )
    return parsed_df.select(*keep, "_record.*", state.alias("payload_state"))


def _cast_field(value: Column, field: StructField, text: Column) -> Column:
    """Cast ``value``, a field of the JSON object ``text`` read as a string, to its schema type."""
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return json_text.unquote_numbers(value)
    if isinstance(data_type, (NumericType, BooleanType)):
        return json_text.unquote_numbers(value).try_cast(data_type)
    if isinstance(data_type, DateType):
        return json_text.parse_date(value)
    if isinstance(data_type, TimestampNTZType):
        # Only unquoted numbers are epoch seconds, and checking for quotes requires a second parse.
        from_seconds = json_text.parse_epoch_seconds(value)
        marked_text = json_text.mark_strings(F.when(from_seconds.isNotNull(), text))
        reparsed = F.from_json(
            marked_text,
            json_text.marked_schema([field.name]),
            json_text.STRICT_JSON_OPTIONS,
        )
        is_number = ~json_text.is_string(json_text.marked_field(reparsed, field.name))
        return F.coalesce(
            json_text.parse_timestamp(value), F.when(is_number, from_seconds)
        )
    raise TypeError(f"cannot read {field.name} as {data_type.simpleString()}")
