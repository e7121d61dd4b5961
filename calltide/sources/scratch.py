"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calltide.session import small_task_settings, temporary_settings, get_unset_defaults
from calltide.sources.parquet import write_parquet
from calltide.sources.paths import SharedPath

# Without this, a cached plan keeps every shuffle partition, so a small batch writes one file for each.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Without this, a saved table's shuffle files stay on the executors until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="calltide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    folder = SharedPath(
        spark, f"{_get_scratch_root(spark)}/calltide-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_at_exit()
    return str(folder)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder that is deleted when the block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        SharedPath(spark, folder).remove()


def save(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    with temporary_settings(
        spark, get_unset_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)
    ):
        write_parquet(rows, path, by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to scratch storage.

    Unlike a cache, the result survives executor loss, and Spark knows its size when planning joins.
    """
    return save(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def materialize_in_small_tasks(rows: DataFrame, input_bytes: int) -> DataFrame:
    """Materialize a high-cardinality aggregation over ``input_bytes`` of Parquet using small tasks.

    Each task holds all its keys in memory, where they take many times their size on disk.
    """
    spark = rows.sparkSession
    with temporary_settings(spark, small_task_settings(spark, input_bytes)):
        return materialize(rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    table_ids = count()
    with temporary_folder(spark) as folder:
        yield lambda rows: save(rows, f"{folder}/{next(table_ids)}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed."""
    spark = rows.sparkSession
    with temporary_settings(spark, get_unset_defaults(spark, _ADAPTIVE_CACHE_SETTINGS)):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
