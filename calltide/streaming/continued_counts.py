"""Window counts backfilled from the call history and updated incrementally from a topic or files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType

from calltide.analytics.counts import COUNT_COLUMNS, crime_type_counts
from calltide.functions.times import day_of
from calltide.operators.joins import broadcast_if_small
from calltide.operators.json_values import parse_records
from calltide.operators.payloads import parse_calls
from calltide.operators.windows import Windows
from calltide.schemas import (
    CALL_SCHEMA,
    CALL_TIME,
    TYPE_WINDOW_SCHEMA,
    select_fields,
    build_schema,
)
from calltide.sources.commits import MicroBatch
from calltide.sources.json_files import explode_json_files
from calltide.sources.scratch import cached
from calltide.sources.stored import DailyTable, StoredTable, hash_partition_spec
from calltide.streaming.runner import StreamSettings, for_each_batch

_SOURCE_COUNT_COLUMNS = ("history_count", "live_count")
_COUNT_SCHEMA = build_schema(
    *TYPE_WINDOW_SCHEMA, **dict.fromkeys(_SOURCE_COUNT_COLUMNS, LongType())
)
_LEDGER_SCHEMA = build_schema(
    delivery=LongType(),
    digest=BinaryType(),
    file_name=StringType(),
    file_count=LongType(),
    outcome=StringType(),
)


def _open_count_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(
        spark,
        path,
        _COUNT_SCHEMA,
        "window_start",
        dict.fromkeys(_SOURCE_COUNT_COLUMNS, F.sum),
    )


def _count_for_source(
    count_column: str, calls: DataFrame, windows: Windows
) -> DataFrame:
    """Return window counts in ``history_count`` or ``live_count``, with the other set to 0."""
    count_exprs = dict.fromkeys(_SOURCE_COUNT_COLUMNS, F.lit(0).cast("long")) | {
        count_column: F.col("call_count")
    }
    return crime_type_counts(calls, windows).withColumns(count_exprs).drop("call_count")


class BackfilledCounts:
    """Backfills counts from the history and updates them from the topic without double counting.

    The two sources overlap and the history's last day may be incomplete, so the cutover is the
    start of that day: earlier calls come from the history and the rest from the topic. The
    backfill runs on first use only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        windows: Windows = Windows(),
    ):
        self._table = _open_count_table(spark, path)
        self._history = history
        self._windows = windows

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        if not self._table.exists():
            self._count_history()
        cutover = F.lit(self._table.notes["cutover"]).cast("timestamp_ntz")
        calls = parse_calls(messages, COUNT_COLUMNS).filter(F.col(CALL_TIME) >= cutover)
        return for_each_batch(calls, "backfilled_counts", self._add, settings)

    def _count_history(self) -> None:
        cutover = str(
            self._history.agg(day_of(F.max(CALL_TIME))).first()[0] or date.min
        )
        backfill_calls = self._history.filter(
            F.col(CALL_TIME) < F.lit(cutover).cast("timestamp_ntz")
        )
        self._table.create(
            _count_for_source("history_count", backfill_calls, self._windows),
            {"cutover": cutover},
        )

    def _add(self, calls: DataFrame, batch: MicroBatch) -> None:
        self._table.merge(_count_for_source("live_count", calls, self._windows), batch)

    def read(self) -> DataFrame:
        total = F.col("history_count") + F.col("live_count")
        return self._table.read().withColumn("call_count", total)


class FileFedCounts:
    """Backfills counts from the history and updates them from batches of record files.

    Files are deduplicated by content, regardless of name. ``ledger`` has one row per batch and
    distinct content: its SHA-256 digest, first file name in sort order, file count, and an outcome
    of ``counted`` or ``copy``. Each ``unreadable`` file gets its own row. A batch reads only the
    ledger buckets for its own digests.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        windows: Windows = Windows(),
    ):
        self._table = _open_count_table(spark, f"{path}/counts")
        partition_spec = hash_partition_spec(spark, F.col("digest"))
        self.ledger = StoredTable(
            spark, f"{path}/files", _LEDGER_SCHEMA, partition_spec
        )
        self._history = history
        self._windows = windows

    def start(self, files: DataFrame, settings: StreamSettings) -> StreamingQuery:
        self._table.create(
            _count_for_source("history_count", self._history, self._windows)
        )
        digest = F.unhex(F.sha2("file_text", 256)).alias("digest")
        records = parse_records(
            explode_json_files(files.select("file_name", "file_text", digest)),
            F.col("element"),
            select_fields(CALL_SCHEMA, *COUNT_COLUMNS),
            keep=["file_name", "digest", "readable", "position"],
        )
        return for_each_batch(
            records.drop("payload_state"), "file_fed_counts", self._add, settings
        )

    def _add(self, records: DataFrame, batch: MicroBatch) -> None:
        """Merge counts from new files. The ledger is written last, so replays are deterministic."""
        with cached(records), cached(self._ledger_entries(records, batch)) as entries:
            new_files = entries.filter(F.col("outcome") == "counted")
            calls = records.join(new_files, ["digest", "file_name"], "semi")
            self._table.merge(
                _count_for_source("live_count", calls, self._windows), batch
            )
            self.ledger.append(entries, batch)

    def _ledger_entries(self, records: DataFrame, batch: MicroBatch) -> DataFrame:
        files = records.filter(F.coalesce("position", F.lit(0)) == 0)
        unreadable_name = F.when(~F.col("readable"), F.col("file_name"))
        incoming_files = files.select(
            "digest", "file_name", unreadable_name.alias("unreadable")
        )
        digests = broadcast_if_small(files.select("digest"))
        seen_digests = (
            self.ledger.touched_by(files)
            .select("digest")
            .join(digests, "digest", "semi")
        )
        outcome = (
            F.when(F.col("unreadable").isNotNull(), "unreadable")
            .when(F.bool_or("known"), "copy")
            .otherwise("counted")
        )
        return (
            incoming_files.unionByName(
                seen_digests.withColumn("known", F.lit(True)), allowMissingColumns=True
            )
            .groupBy("digest", "unreadable")
            .agg(
                F.min("file_name").alias("file_name"),
                F.count("file_name").alias("file_count"),
                outcome.alias("outcome"),
            )
            .withColumn("delivery", F.lit(batch.number).cast("long"))
            .select(*_LEDGER_SCHEMA.names)
        )

    def unreadable_files(self) -> DataFrame:
        return (
            self.ledger.read()
            .filter(F.col("outcome") == "unreadable")
            .select("file_name")
        )

    def changed_windows(self) -> DataFrame:
        return self.read().filter(F.col("count_after") > F.col("count_before"))

    def read(self) -> DataFrame:
        """Return each window's count before any files were ingested and its current count."""
        return self._table.read().select(
            *TYPE_WINDOW_SCHEMA.names,
            F.col("history_count").alias("count_before"),
            (F.col("history_count") + F.col("live_count")).alias("count_after"),
        )
