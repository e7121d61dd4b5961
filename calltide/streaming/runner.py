"""Streaming query lifecycle helpers, plus the Parquet, console and foreachBatch sinks."""

import json
import threading
import time
import zlib
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from calltide.functions.times import interval_text
from calltide.session import state_partitions, temporary_settings, get_unset_defaults
from calltide.sources.commits import MicroBatch
from calltide.sources.console import print_rows
from calltide.sources.parquet import get_write_options
from calltide.sources.paths import SharedPath
from calltide.sources.replay import Replay
from calltide.sources.scratch import empty_dataframe

TRIGGER_INTERVAL = timedelta(seconds=20)

_POLL_SECONDS = 0.02

# A query copies the session config on startup, so only one may start at a time.
_START_LOCK = threading.Lock()
_PRINT_LOCK = threading.Lock()

# RocksDB spills large state to disk, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Hadoop's local file system already writes checksums, and the default checkpoint manager spawns
# several processes for each rename on it.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for streaming queries.

    Each query checkpoints to its own directory under ``checkpoints``. It triggers a micro-batch
    every ``trigger_interval`` until stopped; with None it processes the available data and exits.
    ``state_partitions`` is fixed when a query first starts. It defaults to the session's shuffle
    partitions if those are set, and otherwise to the number of cores. ``idle_batches`` enables
    no-data micro-batches, which finalize windows behind the watermark without waiting for input.
    """

    checkpoints: str
    trigger_interval: timedelta | None = TRIGGER_INTERVAL
    state_partitions: int | None = None
    idle_batches: bool = True

    def checkpoint_of(self, job: str) -> str:
        return f"{self.checkpoints}/{job}"

    def query_name(self, job: str) -> str:
        """Return a query name that is stable across restarts and differs between deployments."""
        return f"{job}_{zlib.crc32(self.checkpoints.encode()):08x}"

    def job_of(self, query_name: str | None) -> str | None:
        """Return a query's job name, or None if it was not started with these settings."""
        job = (query_name or "").rpartition("_")[0]
        return job if query_name == self.query_name(job) else None


class StreamJob(Protocol):
    """A streaming job that persists its output."""

    def start(self, stream: DataFrame, settings: StreamSettings, /) -> StreamingQuery:
        """Start a query that consumes ``stream``."""

    def read(self) -> DataFrame:
        """Return the output written so far."""


def _build_sql_settings(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, str]:
    is_local = SharedPath(spark, settings.checkpoints).is_local
    defaults = {
        **_STATE_STORE_SETTINGS,
        **(_LOCAL_CHECKPOINT_SETTINGS if is_local else {}),
    }
    num_partitions = settings.state_partitions or state_partitions(spark)
    return {
        **get_unset_defaults(spark, defaults),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(settings.idle_batches),
    }


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job: str, settings: StreamSettings
) -> StreamingQuery:
    if settings.trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval_text(settings.trigger_interval))
    with _START_LOCK, temporary_settings(spark, _build_sql_settings(spark, settings)):
        return writer.start(
            queryName=settings.query_name(job),
            checkpointLocation=settings.checkpoint_of(job),
        )


def start_parquet_sink(
    stream: DataFrame,
    job: str,
    path: str,
    settings: StreamSettings,
    by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row exactly once to a Parquet directory, partitioned on the ``by`` columns."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").options(
        path=path, **get_write_options(spark)
    )
    return _start_query(spark, writer.partitionBy(*by), job, settings)


def start_console_sink(
    stream: DataFrame, job: str, output_mode: str, settings: StreamSettings
) -> StreamingQuery:
    """Print every row of each micro-batch without truncation, one partition at a time."""

    def print_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with _PRINT_LOCK:
            print(f"{job}, batch {batch.number}")
            print_rows(batch_df)

    return for_each_batch(stream, job, print_batch, settings, output_mode)


def for_each_batch(
    stream: DataFrame,
    job: str,
    handler: Callable[[DataFrame, MicroBatch], None],
    settings: StreamSettings,
    output_mode: str = "append",
    is_committed: Callable[[MicroBatch], bool] | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. The last batch may be reprocessed after a restart.

    Streaming aggregations must pass ``is_committed``. Spark saves state only when the rows are
    computed, so a batch whose output is already committed still has to be executed.
    """
    spark = stream.sparkSession
    query_id: Future[str] = Future()
    empty_df = empty_dataframe(spark, stream.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(query_id.result(), batch_id)
        if is_committed and is_committed(batch):
            batch_df.write.save(format="noop", mode="append")
        else:
            # The union rebinds the batch to the caller's session, where AQE is enabled.
            handler(empty_df.union(batch_df), batch)

    query = _start_query(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        job,
        settings,
    )
    query_id.set_result(query.id)
    return query


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On failure or interrupt, stop them all and re-raise."""
    try:
        while True:
            all_terminated = not any(query.isActive for query in queries)
            for query in queries:
                if error := query.exception():
                    raise error
            if all_terminated:
                return
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()


def run_concurrently(*start_fns: Callable[[], StreamingQuery]) -> None:
    """Start all queries, then await them. If one fails, even during startup, stop the others."""
    with ExitStack() as stack:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn())
            stack.callback(queries[-1].stop)
        await_streams(*queries)


def run_replay(
    replay: Replay,
    settings: StreamSettings,
    *start_fns: Callable[[DataFrame, StreamSettings], StreamingQuery],
) -> list[StreamingQuery]:
    """Run streaming queries over a replay, one batch at a time, then stop them.

    Each batch is released once all queries have started the previous one, so a query that overruns
    its trigger interval picks up the next batch immediately, as with a real backlog. No-data
    micro-batches are disabled because they would finalize windows early. If any query has a
    watermark, one empty batch is released at the end. A failure stops all queries and is re-raised.
    """
    interval = settings.trigger_interval or timedelta(0)
    replay_settings = replace(settings, trigger_interval=interval, idle_batches=False)
    with ExitStack() as stack:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn(replay.stream, replay_settings))
            stack.callback(queries[-1].stop)
        spark, num_released = replay.stream.sparkSession, replay.released_count()
        query_checkpoints = [
            (
                query,
                SharedPath(spark, settings.checkpoint_of(settings.job_of(query.name))),
            )
            for query in queries
        ]
        for batch in replay.waiting_batches():
            while not all(
                [
                    _has_started_batches(*pair, num_released)
                    for pair in query_checkpoints
                ]
            ):
                time.sleep(_POLL_SECONDS)
            replay.release(batch)
            num_released += 1
        _await_batches(queries, num_released)
        if any("watermark" in query.lastProgress.eventTime for query in queries):
            replay.release_empty_batch()
            _await_batches(queries, num_released + 1)
    return queries


def _has_finished_batches(query: StreamingQuery, num_batches: int) -> bool:
    """Check if a file-source query has run and completed ``num_batches`` batches with new files."""
    if not query.isActive:
        raise query.exception() or RuntimeError(f"the stream {query.name} was stopped")
    progress = query.lastProgress
    if progress is None:
        return False
    offset = json.loads(progress.json)["sources"][0]["endOffset"] or {"logOffset": -1}
    return offset["logOffset"] + 1 >= num_batches


def _has_started_batches(
    query: StreamingQuery, checkpoint: SharedPath, num_batches: int
) -> bool:
    """Check if offsets are logged for ``num_batches`` batches, so their input files are final."""
    return (
        _has_finished_batches(query, num_batches)
        or (checkpoint / f"offsets/{num_batches - 1}").exists()
    )


def _await_batches(queries: Sequence[StreamingQuery], num_batches: int) -> None:
    while not all([_has_finished_batches(query, num_batches) for query in queries]):
        time.sleep(_POLL_SECONDS)
