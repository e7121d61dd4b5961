"""Load and validate the code list that maps disposition codes to descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calltide.functions.json_text import text_schema
from calltide.operators.joins import Lookup
from calltide.schemas import CODE_SCHEMA
from calltide.sources.folders import FileFolder
from calltide.sources.json_files import (
    get_file_elements,
    parse_file_records,
    explode_json_files,
    unreadable_files,
)
from calltide.sources.scratch import cached, materialize


def rename_code_column(codes: DataFrame) -> DataFrame:
    """Rename ``disposition_code`` to ``disposition`` to match the call schema; raise if missing."""
    if "disposition_code" not in codes.columns:
        raise ValueError(
            f"the code list has no disposition_code column, only {codes.columns}"
        )
    return codes.withColumnRenamed("disposition_code", "disposition")


def _infer_schema(exploded_df: DataFrame) -> StructType:
    """Return the code schema, omitting ``disposition_code`` if entries exist but none has that key.

    Codes must stay strings even if they look numeric, which Spark's schema inference can't ensure.
    """
    has_code_key = F.array_contains(F.json_object_keys("element"), "disposition_code")
    any_has_code = (
        get_file_elements(exploded_df).agg(F.bool_or(has_code_key)).first()[0]
    )
    return text_schema(["description"]) if any_has_code is False else CODE_SCHEMA


def parse_code_entries(
    exploded_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Parse all entries of exploded code files without merging. Infer ``schema`` if omitted."""
    return rename_code_column(
        parse_file_records(exploded_df, schema or _infer_schema(exploded_df))
    )


def build_code_lookup(codes: DataFrame) -> Lookup:
    """Build a lookup table keyed on ``disposition``. Duplicate codes raise an error."""
    entries = rename_code_column(codes).select("disposition", "description")
    return Lookup(entries.filter(F.col("disposition").isNotNull()), ["disposition"])


def load_code_list(folder: FileFolder) -> Lookup:
    """Load and validate the code list from a JSON array file or a folder of such files.

    The lookup is a snapshot, so editing the files doesn't affect a running stream.
    """
    with cached(explode_json_files(folder.read().coalesce(1))) as exploded_df:
        unreadable = unreadable_files(exploded_df).first()
        if unreadable:
            raise ValueError(
                f"the code list file {unreadable.file_name} is not one JSON array"
            )
        return build_code_lookup(
            materialize(
                parse_file_records(exploded_df, CODE_SCHEMA).select(*CODE_SCHEMA.names)
            )
        )
