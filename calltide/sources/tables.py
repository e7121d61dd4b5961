"""Read the input tables, each a Parquet file or folder ``NAME.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from calltide import schemas
from calltide.session import get_batch_bytes
from calltide.sources.paths import SharedPath

TABLE_SCHEMAS = {
    "service_calls": schemas.CALL_SCHEMA,
    "call_messages": schemas.ENVELOPE_SCHEMA,
    "call_files": schemas.CALL_FILE_SCHEMA,
    "radio_codes": schemas.CODE_SCHEMA,
    "code_files": schemas.CODE_FILE_SCHEMA,
    "stream_runs": schemas.STREAM_RUN_SCHEMA,
    "progress_logs": schemas.LOG_LINE_SCHEMA,
}

# Spark assigns at least 4 MB of Parquet per scan task, but JSON processing warrants far smaller tasks.
_SCAN_BYTES_PER_TASK = 4 * 2**20
_JSON_BYTES_PER_TASK = 200 * 2**10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call history table."""
    return read_table(spark, data_dir, "service_calls")


def get_table_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return SharedPath(spark, f"{data_dir}/{table_name}.parquet").total_bytes()


def read_for_json(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for JSON parsing or encoding, repartitioning if needed to avoid idle cores."""
    return _repartition_if_small(
        read_table(spark, data_dir, table_name),
        get_table_bytes(spark, data_dir, table_name),
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table in place, without copying it. Row order is not guaranteed."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{table_name}.parquet}}"
    stream_df = reader.option("maxBytesPerTrigger", get_batch_bytes(spark)).parquet(
        path_glob
    )
    return _repartition_if_small(
        stream_df, get_table_bytes(spark, data_dir, table_name)
    )


def _repartition_if_small(df: DataFrame, size: int) -> DataFrame:
    """Repartition a table only if it is so small that its scan would leave most cores idle."""
    target_tasks = min(
        size // _JSON_BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    scan_tasks = size // _SCAN_BYTES_PER_TASK + 1
    return df.repartition(target_tasks) if target_tasks > 2 * scan_tasks else df
