"""Working directories and input streams for running a streaming job once over stored tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from calltide.operators.joins import Lookup
from calltide.schemas import MESSAGE_ID
from calltide.session import (
    get_batch_rows,
    small_file_settings,
    state_partitions,
    temporary_settings,
)
from calltide.sources.code_lists import build_code_lookup, load_code_list
from calltide.sources.folders import FileFolder, unpack_files, write_json_arrays
from calltide.sources.replay import (
    Replay,
    replay_by_day,
    replay_by_offset,
    replay_in_time_order,
)
from calltide.sources.scratch import create_scratch_folder, temporary_folder
from calltide.sources.tables import read_table, stream_table, get_table_bytes
from calltide.streaming.runner import (
    StreamJob,
    StreamSettings,
    await_streams,
    run_replay,
)

# Target input size per state partition, since each partition adds overhead to every batch.
_BYTES_PER_PARTITION = 2**20


def radio_codes(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the ``radio_codes`` table as a validated lookup table."""
    return build_code_lookup(read_table(spark, data_dir, "radio_codes"))


@dataclass(frozen=True)
class Workspace:
    """Context for a single run of a job that reads the ``source`` table.

    ``work`` holds temporary replays and checkpoints; ``output`` holds results that outlive the run.
    """

    spark: SparkSession
    data_dir: str
    source: str
    work: str
    output: str

    @property
    def settings(self) -> StreamSettings:
        """Stream settings that stop at end of input and limit state partitions for small inputs."""
        partitions_by_size = max(self._source_bytes() // _BYTES_PER_PARTITION, 2)
        partitions = min(partitions_by_size, state_partitions(self.spark))
        return StreamSettings(f"{self.work}/checkpoints", None, partitions)

    def rows(self) -> DataFrame:
        """Read the source table as a batch DataFrame."""
        return read_table(self.spark, self.data_dir, self.source)

    def files(self) -> FileFolder:
        """Unpack the source, which must be a table of archived files, into a landing folder."""
        return unpack_files(self.rows(), f"{self.work}/files")

    def codes_from_file(self) -> Lookup:
        """Write the code list as a JSON array file and load it the way a deployment would."""
        codes = read_table(self.spark, self.data_dir, "radio_codes")
        return load_code_list(write_json_arrays(codes, f"{self.work}/codes"))

    def stream(self) -> DataFrame:
        """Stream the source table's files in place, in batches sized for the cluster."""
        return stream_table(self.spark, self.data_dir, self.source)

    def by_offset(self, max_messages: int, *columns: str) -> Replay:
        """Replay the given topic columns from the earliest offsets, with a batch size limit."""
        df = self.rows().select(*MESSAGE_ID, *columns)
        return replay_by_offset(df, max_messages, f"{self.work}/replay")

    def by_day(self, time_column: str, *columns: str) -> Replay:
        """Replay the given source columns with one batch per UTC date."""
        df = self.rows().select(time_column, *columns)
        return replay_by_day(df, time_column, f"{self.work}/replay")

    def in_order(self, time_column: str, *columns: str) -> Replay:
        """Replay the given source columns oldest first, in batches sized for the cluster."""
        df = self.rows().select(time_column, *columns)
        batch_size = get_batch_rows(self.spark)
        return replay_in_time_order(df, time_column, batch_size, f"{self.work}/replay")

    def drain(self, job: StreamJob, stream: DataFrame) -> DataFrame:
        """Run ``job`` until ``stream`` is fully consumed and return its result."""
        await_streams(job.start(stream, self.settings))
        return job.read()

    def play(
        self, job: StreamJob, replay: Replay, interval: timedelta | None = None
    ) -> DataFrame:
        """Run ``job`` over a replay, one batch per trigger ``interval``, and return its result."""
        run_replay(replay, replace(self.settings, trigger_interval=interval), job.start)
        return job.read()

    def _source_bytes(self) -> int:
        return get_table_bytes(self.spark, self.data_dir, self.source)


@contextmanager
def workspace(
    spark: SparkSession, data_dir: str, source: str = "call_messages"
) -> Iterator[Workspace]:
    """Create a workspace for a single run and delete its working directory on exit."""
    with temporary_folder(spark) as work_dir, temporary_settings(
        spark, small_file_settings(spark)
    ):
        yield Workspace(spark, data_dir, source, work_dir, create_scratch_folder(spark))
