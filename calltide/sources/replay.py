"""Replay a stored table as a stream, with explicit micro-batch boundaries and ordering.

The rows are written once, partitioned by batch. A batch is released by moving its partition into
the stream's source folder, so the cost of a release is independent of its file count. The stream
lists the source folder on every trigger, so finished batches are archived to a sibling folder.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.functions.times import day_of, epoch_micros, floor_div
from calltide.operators.joins import broadcast_if_small
from calltide.operators.ordered import block_id, with_preceding
from calltide.sources.parquet import write_parquet
from calltide.sources.paths import SharedPath
from calltide.sources.scratch import cached, empty_dataframe

# A batch may be a single file. Small row groups still let multiple tasks read it in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**20}

# A batch with a message limit is filled with at least this many contiguous offset ranges.
_OFFSET_RANGES_PER_BATCH = 64

# Boundaries between time-ordered batches are accurate to 1/_BOUNDARY_PRECISION of the batch size.
_BOUNDARY_PRECISION = 100

# A restarted stream may access both its last completed batch and the one that was in progress.
_IN_FLIGHT_BATCHES = 2

_BATCH_PREFIX = "batch="


def _list_batches(folder: SharedPath) -> list[str]:
    names = (name for name in folder.names() if name.startswith(_BATCH_PREFIX))
    return sorted(names, key=lambda name: int(name.removeprefix(_BATCH_PREFIX)))


class Replay:
    """Expose ``df`` as a ``stream`` with one batch per integer ``batch`` value, in ascending order.

    ``streaming.runner.run_replay`` releases the batches. If ``folder`` already contains a replay,
    it resumes from where it stopped.
    """

    def __init__(self, df: DataFrame, batch: Column, folder: str):
        self._spark = df.sparkSession
        self._root = SharedPath(self._spark, folder)
        self._waiting, self._released = self._root / "waiting", self._root / "released"
        self._finished = self._root / "finished"
        if not self._waiting.exists():
            batched_df = df.withColumn("batch", batch).hint("rebalance", "batch")
            self._publish(batched_df, self._waiting, by=["batch"])
        self._released.make_folder()
        self._finished.make_folder()
        reader = self._spark.readStream.schema(df.drop("batch").schema)
        self.stream = reader.option("recursiveFileLookup", True).parquet(
            str(self._released)
        )

    def _publish(self, df: DataFrame, target: SharedPath, by: list[str]) -> None:
        staging_path = self._root / f"staged-{uuid.uuid4().hex}"
        write_parquet(df, str(staging_path), by, **_SMALL_ROW_GROUP_OPTIONS)
        staging_path.move_to(target)

    def waiting_batches(self) -> list[str]:
        return _list_batches(self._waiting)

    def released_count(self) -> int:
        return len(self._released.names()) + len(self._finished.names())

    def release(self, batch: str) -> None:
        for finished_batch in _list_batches(self._released)[:-_IN_FLIGHT_BATCHES]:
            (self._released / finished_batch).move_to(self._finished / finished_batch)
        (self._waiting / batch).move_to(self._released / batch)

    def rewind(self) -> None:
        """Move all batches back to the waiting folder, for streams with new checkpoints."""
        for folder in (self._finished, self._released):
            for name in folder.names():
                (folder / name).move_to(self._waiting / name)

    def release_empty_batch(self) -> None:
        empty_df = empty_dataframe(self._spark, self.stream.schema)
        self._publish(empty_df, self._released / f"empty-{uuid.uuid4().hex}", by=[])


def replay_by_day(df: DataFrame, time_column: str, folder: str) -> Replay:
    """Replay rows with a non-null timestamp, one batch per UTC date, oldest first."""
    timestamped_df = df.filter(F.col(time_column).isNotNull())
    return Replay(timestamped_df, F.unix_date(day_of(time_column)), folder)


def replay_in_time_order(
    df: DataFrame, time_column: str, batch_rows: int, folder: str
) -> Replay:
    """Replay rows with a non-null timestamp, oldest first, in batches of up to about ``batch_rows``.

    Batches are split evenly at timestamp quantiles, so rows with the same timestamp share a batch.
    """
    timestamped_df = df.filter(F.col(time_column).isNotNull())
    time_micros = epoch_micros(time_column)
    num_batches = -(-timestamped_df.count() // batch_rows)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    if not quantiles:
        return Replay(timestamped_df, F.lit(0), folder)
    boundaries = timestamped_df.agg(
        F.percentile_approx(time_micros, quantiles, _BOUNDARY_PRECISION * num_batches)
    ).first()[0]
    return Replay(
        timestamped_df,
        F.size(F.filter(F.lit(boundaries), lambda boundary: boundary < time_micros)),
        folder,
    )


def replay_by_offset(messages_df: DataFrame, max_messages: int, folder: str) -> Replay:
    """Replay from the earliest offsets, with at most ``max_messages`` per batch across partitions.

    Only the counts of short offset ranges within each partition are sorted, not the messages. Each
    range is assigned to the batch in which it starts, and each batch reserves room for the rest of
    its last range.
    """
    range_size = max(max_messages // _OFFSET_RANGES_PER_BATCH, 1)
    range_keys = ["run", "msg_partition"]
    with_range_df = messages_df.withColumn(
        "run", floor_div(F.col("msg_offset"), range_size)
    )
    range_counts_df = with_preceding(
        with_range_df.groupBy(*range_keys).count(),
        [],
        range_keys,
        block_id("run"),
        before=(F.sum, F.col("count")),
    )
    batch = floor_div(F.coalesce("before", F.lit(0)), max_messages - range_size + 1)
    with cached(
        range_counts_df.select(*range_keys, batch.alias("batch"))
    ) as batch_lookup_df:
        batched_df = with_range_df.join(broadcast_if_small(batch_lookup_df), range_keys)
        return Replay(
            batched_df.select(*messages_df.columns, "batch"), F.col("batch"), folder
        )
