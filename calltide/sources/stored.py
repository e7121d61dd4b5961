"""Parquet tables that support streaming append, overwrite and upsert, with one commit per batch."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from calltide.schemas import build_schema
from calltide.session import get_table_buckets, temporary_settings, get_unset_defaults
from calltide.sources.commits import MicroBatch, Commit, CommitLog
from calltide.sources.parquet import write_parquet
from calltide.sources.paths import SharedPath
from calltide.sources.scratch import cached, empty_dataframe

# For an Observation on the rows being written, its metrics are stored as the commit metadata.
CommitMetadata = Mapping[str, Any] | Observation | None

# Superseded data is retained for this many commits so that active readers can finish.
_RETAINED_COMMITS = 10

_SMALL_PART_BYTES = 2**30

# Below this many output partitions, a task writes to them concurrently without sorting its rows.
_MAX_OPEN_FILES = 64
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)
}

# Each write task adds a file to every bucket, which is not worthwhile for fewer rows than this.
_ROWS_PER_WRITER = 250_000


class PartitionSpec(NamedTuple):
    """A table's partition column: its name and its value expression, which must not be null."""

    name: str
    value: Column


def by_day(time: Column) -> PartitionSpec:
    return PartitionSpec("day", time.cast("date").cast("string"))


def hash_partition_spec(spark: SparkSession, key: Column) -> PartitionSpec:
    num_buckets = get_table_buckets(spark)
    return PartitionSpec(
        f"bucket_of_{num_buckets}",
        F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string"),
    )


class _BaseTable:
    """A table whose latest commit records its schema and ``parts`` (data folders and their sizes)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        division: PartitionSpec | None,
    ):
        self._spark = spark
        self._commits = CommitLog(spark, path)
        self._schema = schema
        self._division = division
        self._by = [division.name] if division else []
        self._own_commits: dict[str, int] = {}
        if division and self.notes.get("by", self._by) != self._by:
            raise ValueError(
                f"{path} is divided by {self.notes['by']}, not by {self._by}"
            )

    def exists(self) -> bool:
        return self._commits.latest().number >= 0

    @property
    def notes(self) -> dict[str, Any]:
        """The JSON metadata that writers have stored with their commits."""
        return self._commits.latest().notes

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether ``batch`` has already been committed to the table."""
        return self._commits.holds(batch)

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._read(self._parts())

    def touched_by(self, df: DataFrame) -> DataFrame:
        """Read the partitions (days or buckets) that the rows of ``df`` map to, pruning the rest."""
        partition_values = (
            df.agg(F.collect_set(self._division.value)).first()[0]
            if self._parts()
            else []
        )
        return self._read(
            self._parts_with(partition_values),
            F.col(self._division.name).isin(partition_values),
        )

    def replaced_folders(self) -> list[str]:
        """Return the commit folders that are no longer referenced, including those of earlier runs."""
        latest_commit = self._commits.latest()
        active_folders = {
            part.partition("/")[0] for part in latest_commit.notes.get("parts", {})
        }
        stale_folders = (
            name
            for name in self._commits.folders_before(latest_commit)
            if name not in active_folders
        )
        return [str(self._commits.root / name) for name in stale_folders]

    def _parts_with(self, partition_values: list[str]) -> Iterable[str]:
        return self._parts()

    def _parts(self) -> dict[str, int]:
        return self.notes.get("parts", {})

    def _read(
        self, parts: Iterable[str], predicate: Column | str = "true"
    ) -> DataFrame:
        root = self._commits.root
        if self._schema is None:
            if not self.exists():
                raise FileNotFoundError(f"there is no table at {root}")
            self._schema = StructType.fromJson(self.notes["schema"])
        paths = [str(root / part) for part in parts]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        schema = build_schema(*self._schema, **dict.fromkeys(self._by, StringType()))
        reader = self._spark.read.schema(schema).option("basePath", str(root))
        return reader.parquet(*paths).filter(predicate).select(*self._schema.names)

    @contextmanager
    def _writing(
        self, df: DataFrame, batch: MicroBatch | None, notes: CommitMetadata
    ) -> Iterator[tuple[Commit, SharedPath]]:
        """Stage ``df``, yield so that the caller can update the table's parts, then commit."""
        table_metadata = {"schema": df.schema.jsonValue(), "by": self._by}
        with self._commits.adding(batch) as (commit, staging_path):
            self._write(df, str(staging_path))
            commit.notes.update(
                notes.get if isinstance(notes, Observation) else notes or {}
            )
            commit.notes.update(table_metadata)
            yield commit, staging_path
        self._free_own_commits(commit)

    def _write(self, df: DataFrame, folder: str) -> None:
        if self._division:
            df = df.withColumn(*self._division).hint("rebalance", *self._by)
        write_parquet(df, folder, self._by)

    def _free_own_commits(self, latest_commit: Commit) -> None:
        """Delete this instance's superseded commits once past retention. Other runs' files are kept."""
        active_folders = {
            part.partition("/")[0] for part in latest_commit.notes["parts"]
        }
        for folder in (
            latest_commit.folder,
            *active_folders.intersection(self._own_commits),
        ):
            self._own_commits[folder] = latest_commit.number
        for folder, last_used in list(self._own_commits.items()):
            if latest_commit.number - last_used > _RETAINED_COMMITS:
                (self._commits.root / folder).remove()
                del self._own_commits[folder]


class StoredTable(_BaseTable):
    """A table that supports appends and full overwrites.

    Passing ``schema`` allows reads before the first commit. Once ``max_small_parts`` small parts
    accumulate, the smaller ones are compacted into one, merging their rows with ``reduce`` if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        division: PartitionSpec | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        max_small_parts: int = 32,
    ):
        super().__init__(spark, path, schema, division)
        self._reduce = reduce
        self._max_small_parts = max_small_parts

    def replace(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        if not self.holds(batch):
            self._add_part(df, list(self._parts()), batch, notes)

    def append(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        if not self.holds(batch):
            self._add_part(df, [], batch, notes)
            self._compact()

    def _compact(self) -> None:
        sizes = self._parts()
        small_parts = sorted(
            (part for part in sizes if sizes[part] < _SMALL_PART_BYTES), key=sizes.get
        )
        if len(small_parts) >= self._max_small_parts:
            parts_to_compact = small_parts[: len(small_parts) // 2 + 1]
            df = self._read(parts_to_compact)
            self._add_part(self._reduce(df) if self._reduce else df, parts_to_compact)

    def _add_part(
        self,
        df: DataFrame,
        replaced_parts: list[str],
        batch: MicroBatch | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        with self._writing(df, batch, notes) as (commit, staging_path):
            parts = commit.notes.setdefault("parts", {})
            for part in replaced_parts:
                del parts[part]
            parts[commit.folder] = staging_path.total_bytes()


class PartitionedTable(_BaseTable):
    """A table whose updates overwrite only the affected partitions (days or buckets)."""

    def create(
        self,
        df: DataFrame,
        notes: CommitMetadata = None,
        batch: MicroBatch | None = None,
    ) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.exists():
            self._replace_parts(df, batch, notes)

    def rewrite(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing rows, changes_df)``."""
        if not self.holds(batch):
            with cached(changes_df):
                self._replace_parts(
                    merge_fn(self.touched_by(changes_df), changes_df), batch
                )

    def _parts_with(self, partition_values: list[str]) -> Iterable[str]:
        return [
            part
            for part in self._parts()
            if part.rpartition("=")[2] in partition_values
        ]

    def _replace_parts(
        self, df: DataFrame, batch: MicroBatch | None, notes: CommitMetadata = None
    ) -> None:
        with self._writing(df.select(*self._schema.names), batch, notes) as (
            commit,
            staging_path,
        ):
            written_sizes = {
                name: (staging_path / name).total_bytes()
                for name in staging_path.names()
            }
            parts = commit.notes.get("parts", {})
            commit.notes["parts"] = {
                **{
                    part: parts[part]
                    for part in parts
                    if part.partition("/")[2] not in written_sizes
                },
                **{
                    f"{commit.folder}/{name}": size
                    for name, size in written_sizes.items()
                },
            }


class BucketedTable(PartitionedTable):
    """A table of wide rows, hash-partitioned into buckets by ``key``.

    With few buckets, each task writes one file per bucket, which avoids a shuffle. With many
    buckets that would produce too many small files, so rows are shuffled by bucket first.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Column):
        super().__init__(spark, path, schema, hash_partition_spec(spark, key))
        self._has_few_buckets = get_table_buckets(spark) < _MAX_OPEN_FILES

    def create(
        self,
        df: DataFrame,
        notes: CommitMetadata = None,
        batch: MicroBatch | None = None,
    ) -> None:
        if not self.exists():
            super().create(
                df.coalesce(df.count() // _ROWS_PER_WRITER + 1), notes, batch
            )

    def _write(self, df: DataFrame, folder: str) -> None:
        if self._has_few_buckets:
            spark = df.sparkSession
            with temporary_settings(
                spark, get_unset_defaults(spark, _CONCURRENT_WRITER_SETTINGS)
            ):
                write_parquet(df.withColumn(*self._division), folder, self._by)
        else:
            super()._write(df, folder)


class DailyTable(PartitionedTable):
    """A keyed table partitioned by day.

    ``combine`` maps each value column to the aggregate function that merges existing and new values.
    All other columns form the key. ``time`` names the non-null key column whose date determines the
    row's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        combine: Mapping[str, Callable[[str], Column]],
    ):
        super().__init__(spark, path, schema, by_day(F.col(time)))
        self._keys = [name for name in schema.names if name not in combine]
        self._values = [agg_fn(name).alias(name) for name, agg_fn in combine.items()]

    def merge(self, changes_df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert ``changes_df``, combining values for existing keys. Its keys must be unique."""
        if self.exists():
            self.rewrite(changes_df, self._combined, batch)
        else:
            self.create(changes_df, batch=batch)

    def _combined(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(changes_df).groupBy(*self._keys).agg(*self._values)
        )
