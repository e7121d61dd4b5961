"""Parse files that each contain one JSON array, usually pretty-printed over multiple lines.

The input is a DataFrame of ``file_name`` and ``file_text``, read from either a folder or an archive
table. A file is readable if its entire content is a single JSON array. Any other file yields no
records, not even the complete elements of a truncated array, and is reported by name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from calltide.functions import json_text
from calltide.operators.json_values import (
    parse_records,
    with_columns_evaluated_once,
    with_json_value,
)
from calltide.sources.reports import log_sample
from calltide.sources.scratch import save

_JSON_ARRAY_TYPE = ArrayType(StringType())


def explode_json_files(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per array element, with ``position`` and JSON ``element``.

    A file with no elements yields one row in which both are null. ``readable`` is a per-file flag.
    Each file is parsed once, and numeric literals are preserved exactly.
    """
    passthrough_columns = [name for name in files_df.columns if name != "file_text"]
    # The parser strips the quotes from string elements, so mark strings to identify them later.
    for preprocess in (
        json_text.spell_out_quotes,
        json_text.quote_numbers,
        json_text.mark_strings,
    ):
        files_df = files_df.withColumn("file_text", preprocess(F.col("file_text")))
    parsed_df = with_json_value(files_df, F.col("file_text"), _JSON_ARRAY_TYPE)
    items = F.col("parsed")
    arrays_df = with_columns_evaluated_once(
        parsed_df, {"readable": items.isNotNull(), "items": items}
    )
    exploded_items = F.posexplode_outer("items").alias("position", "element")
    element = F.when(
        F.col("position").isNotNull(), json_text.unmark_json(F.col("element"))
    )
    return (
        arrays_df.select(*passthrough_columns, "readable", exploded_items)
        .withColumn("element", element)
        .withColumn("element", json_text.unquote_numbers(F.col("element")))
    )


def unreadable_files(exploded_df: DataFrame) -> DataFrame:
    """Return the names of the exploded files that are not a single valid JSON array."""
    return exploded_df.filter(~F.col("readable")).select("file_name")


def get_file_elements(exploded_df: DataFrame) -> DataFrame:
    """Return all elements of the exploded files, regardless of JSON type."""
    return exploded_df.filter(F.col("position").isNotNull()).drop("readable")


def parse_file_records(exploded_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object elements into typed columns, using the same rules as for payloads."""
    return _parse_elements(get_file_elements(exploded_df).filter(_is_object()), schema)


def load_records(files_df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Write the typed records and one row per unreadable file in one pass, and return the records.

    The new table at ``path`` is partitioned into ``output=records`` and ``output=unreadable``.
    """
    output = (
        F.when(F.col("readable"), "records").otherwise("unreadable").alias("output")
    )
    filtered_df = explode_json_files(files_df).filter(_is_object() | ~F.col("readable"))
    saved_df = save(
        _parse_elements(filtered_df.select(output, "file_name", "element"), schema),
        path,
        by=["output"],
    )
    log_sample(
        saved_df.filter("output = 'unreadable'").select("file_name"),
        f"{path}/output=unreadable",
    )
    return saved_df.filter("output = 'records'").drop("output")


def _is_object() -> Column:
    return F.col("element").startswith("{")


def _parse_elements(elements_df: DataFrame, schema: StructType) -> DataFrame:
    passthrough_columns = [name for name in elements_df.columns if name != "element"]
    return parse_records(
        elements_df, F.col("element"), schema, passthrough_columns
    ).drop("payload_state")
