"""Print DataFrames to the console without truncation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _format_cell(value: Column, dtype: str) -> Column:
    text = (
        F.hex(value) if dtype == "binary" else F.make_valid_utf8(value.cast("string"))
    )
    escaped = F.replace(
        F.replace(text, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )
    return F.coalesce(escaped, F.lit("NULL"))


def print_rows(df: DataFrame) -> None:
    """Print every row in full, pipe-delimited. Only one partition is held in memory at a time."""
    lines_df = df.select(
        F.concat_ws("|", *(_format_cell(df[name], dtype) for name, dtype in df.dtypes))
    )
    print(f"|{'|'.join(df.columns)}|")
    for (line,) in lines_df.toLocalIterator():
        print(f"|{line}|")
    print(flush=True)
