"""Parquet write options and helpers shared by the jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def get_write_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet write options, defaulting to Zstandard unless the session sets a codec.

    Zstandard halves the size of these tables. Payloads rarely repeat, so they skip dictionary encoding.
    """
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd"),
        "parquet.enable.dictionary#msg_value": "false",
    }


def write_parquet(
    rows: DataFrame, path: str, by: Sequence[str] = (), **options: int
) -> None:
    """Write ``rows`` to a new folder, partitioned by the columns in ``by``."""
    writer = rows.write.options(**get_write_options(rows.sparkSession), **options)
    writer.partitionBy(*by).parquet(path)
