"""Spark session setup and settings. Jobs run on any session and leave its config unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.calltide.batchBytes"
BATCH_ROWS_CONF = "spark.calltide.batchRows"
HOT_KEY_ROWS_CONF = "spark.calltide.busyKeyRows"
TABLE_BUCKETS_CONF = "spark.calltide.tableBuckets"
TASK_BYTES_CONF = "spark.calltide.taskBytes"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_FILE_OPEN_COST = 64 * 2**10

_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)

# Rows are larger in a shuffle than in Parquet. AQE coalesces any partitions that end up small.
_SHUFFLE_EXPANSION_FACTOR = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("calltide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in small_file_settings(spark).items():
        spark.conf.set(key, value)
    return spark


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading many small files, excluding any the session already sets.

    By default, Spark launches one listing task per file in a batch and one read task per 32 files.
    In every batch, a file stream reads these settings from the session that defined it.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.openCostInBytes": str(_FILE_OPEN_COST),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return get_unset_defaults(spark, defaults)


def small_task_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that cap scan and shuffle partition sizes, so task count scales with input.

    Existing session values are kept if they already produce smaller partitions.
    """
    max_bytes = _parse_byte_size(spark.conf.get(TASK_BYTES_CONF, "16m"))
    size_settings = {
        key: str(min(_parse_byte_size(spark.conf.get(key)), max_bytes))
        for key in _TASK_SIZE_CONFS
    }
    min_partitions = _SHUFFLE_EXPANSION_FACTOR * input_bytes // max_bytes
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    return {**size_settings, "spark.sql.shuffle.partitions": str(partitions)}


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``4096``, ``16m`` or ``64MB``, to bytes."""
    text = size.strip().lower().removesuffix("b")
    return int(text.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(text[-1]) + 1)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input file bytes per micro-batch. The default allows a few tasks per core."""
    default = 512 * 2**20 * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_CONF, str(default)))


def get_batch_rows(spark: SparkSession) -> int:
    """Return the number of rows per micro-batch when replaying a table in time order."""
    return int(
        spark.conf.get(
            BATCH_ROWS_CONF, str(4_000_000 * spark.sparkContext.defaultParallelism)
        )
    )


def get_table_buckets(spark: SparkSession) -> int:
    """Return the bucket count for tables that streams use for key lookups."""
    return int(spark.conf.get(TABLE_BUCKETS_CONF, "16"))


def state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: shuffle partitions if set, otherwise the core count."""
    cores = spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(cores)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block. A stream started there keeps them for its lifetime."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
