"""Command handlers. Their arguments are parsed in ``cli``."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.analytics.progress import FIGURES, parse_progress
from calltide.models.disposition import DispositionModel
from calltide.operators.joins import Lookup
from calltide.operators.payloads import parse_calls
from calltide.operators.windows import Windows
from calltide.plans import (
    capacity,
    data_quality,
    history,
    ingest,
    learning,
    live_calls,
    live_counts,
)
from calltide.schemas import CALL_SCHEMA
from calltide.sources.code_lists import load_code_list
from calltide.sources.console import print_rows
from calltide.sources.folders import FileFolder
from calltide.sources.json_files import load_records
from calltide.sources.paths import SharedPath
from calltide.sources.stored import StoredTable
from calltide.sources.topics import BULK_SEGMENT_SIZE, FolderTopic, KafkaTopic, Topic
from calltide.streaming import (
    activity,
    continued_counts,
    counts,
    routing,
    stored_counts,
)
from calltide.streaming.call_table import CurrentCalls
from calltide.streaming.changes import DispositionChanges
from calltide.streaming.end_to_end import count_record_files
from calltide.streaming.predictions import LivePredictions
from calltide.streaming.progress_log import read_log, recording_progress
from calltide.streaming.publishing import FilePublisher, publish_rows
from calltide.streaming.repeat_matches import RepeatMatches
from calltide.streaming.runner import StreamJob, StreamSettings, await_streams

_LOG = logging.getLogger("calltide")


class UsageError(Exception):
    """Raised when a command's arguments are missing or invalid."""


@dataclass(frozen=True)
class Run:
    """Builds the sources, jobs and settings for a command from its parsed arguments."""

    spark: SparkSession
    args: Namespace

    def required(self, name: str) -> str:
        if getattr(self.args, name) is None:
            raise UsageError(f"this job needs --{name}")
        return getattr(self.args, name)

    def topic(self, name: str | None = None) -> Topic:
        args, name = self.args, name or self.args.topic
        if args.kafka:
            sent_log_path = (
                f"{args.checkpoints}/sent/{name}" if "checkpoints" in args else None
            )
            return KafkaTopic(
                self.spark, args.kafka, name, dict(args.kafka_option), sent_log_path
            )
        return FolderTopic(self.spark, name, args.max_messages or BULK_SEGMENT_SIZE)

    def messages(self) -> DataFrame:
        if not (self.args.kafka or SharedPath(self.spark, self.args.topic).exists()):
            raise UsageError(f"there is no topic folder {self.args.topic}")
        topic = self.topic()
        limit = self.args.max_messages
        if isinstance(topic, FolderTopic) and 0 < limit < topic.segment_messages:
            limit = topic.segment_messages
            _LOG.warning(
                "a batch takes one of this topic's files, of up to %d messages", limit
            )
        return topic.read_stream(limit or None)

    def files(self) -> FileFolder:
        return FileFolder(self.spark, self.args.files)

    def codes(self) -> Lookup:
        return load_code_list(FileFolder(self.spark, self.required("codes")))

    def history(self) -> DataFrame:
        return self.spark.read.schema(CALL_SCHEMA).parquet(self.required("history"))

    def model(self) -> DispositionModel:
        return DispositionModel.load(self.spark, self.required("model"))

    def windows(self) -> Windows:
        return Windows(self.args.window, self.args.slide)

    def lateness(self) -> timedelta:
        return self.args.lateness

    def job(self, name: str, path: str) -> StreamJob:
        job_cls, input_names = JOBS[name]
        job_kwargs = {
            input_name: getattr(self, input_name)() for input_name in input_names
        }
        return job_cls(self.spark, path, **job_kwargs)

    @contextmanager
    def streaming(self) -> Iterator[StreamSettings]:
        """Yield the stream settings, logging query progress if ``--progress-log`` is set."""
        args = self.args
        trigger_interval = None if args.drain else args.trigger
        settings = StreamSettings(
            args.checkpoints, trigger_interval, args.state_partitions
        )
        log_dir = args.progress_log
        with (
            recording_progress(self.spark, settings, log_dir)
            if log_dir
            else nullcontext()
        ):
            yield settings

    def deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            print_rows(df)


# Streaming jobs that consume a topic, each with the inputs it needs from Run.
JOBS: dict[str, tuple[Callable[..., StreamJob], list[str]]] = {
    "closed-counts": (counts.ClosedCounts, ["codes", "windows", "lateness"]),
    "hourly-peaks": (counts.HourlyPeaks, ["windows", "lateness"]),
    "upserted-counts": (stored_counts.UpsertedCounts, ["windows"]),
    "distinct-counts": (stored_counts.DistinctCounts, ["windows"]),
    "surge-alerts": (stored_counts.SurgeAlerts, ["history", "windows"]),
    "backfilled-counts": (continued_counts.BackfilledCounts, ["history", "windows"]),
    "archive": (routing.TopicArchive, []),
    "validated-calls": (routing.ValidatedCalls, []),
    "late-messages": (routing.LateMessages, ["windows", "lateness"]),
    "current-calls": (CurrentCalls, ["history"]),
    "repeat-matches": (RepeatMatches, []),
    "disposition-changes": (DispositionChanges, ["codes"]),
    "address-sessions": (activity.AddressSessions, ["lateness"]),
    "agency-silences": (activity.AgencySilences, []),
    "frequent-addresses": (activity.FrequentPlaces, []),
    "predictions": (LivePredictions, ["model"]),
}
_JOBS_ON_TYPED_CALLS = {"hourly-peaks", "address-sessions"}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query_fn
    for module in (
        ingest,
        live_counts,
        live_calls,
        history,
        data_quality,
        capacity,
        learning,
    )
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}


def publish(run: Run) -> None:
    """Publish each element of the JSON array files that arrive in a folder."""
    publisher = FilePublisher(
        run.files(), run.topic(), run.args.output, run.args.max_files
    )
    with run.streaming() as settings:
        await_streams(publisher.start(settings))


def publish_table(run: Run) -> None:
    """Publish each row of a Parquet table."""
    publish_rows(run.spark.read.parquet(run.args.table), run.topic())


def load_files(run: Run) -> None:
    """Load a folder of JSON array files into a typed call table."""
    load_records(run.files().read(), CALL_SCHEMA, run.args.output)


def triage(run: Run) -> None:
    """List each message's key and value, with a status of empty, error or ok."""
    with run.streaming() as settings:
        if run.args.output:
            job = routing.MessageListing(run.spark, run.args.output)
            await_streams(job.start(run.messages(), settings))
        else:
            await_streams(routing.show_messages(run.messages(), settings))


def count(run: Run) -> None:
    """Maintain running call counts by crime type and sliding window."""
    with run.streaming() as settings:
        if run.args.output:
            job = counts.RunningCounts(
                run.spark, run.args.output, windows=run.windows()
            )
            await_streams(job.start(run.messages(), settings))
        else:
            counts.show_counts(run.messages(), settings, windows=run.windows())


def count_and_close(run: Run) -> None:
    """Compute running counts and labelled counts of closed windows concurrently."""
    inputs = run.codes(), run.windows(), run.lateness()
    with run.streaming() as settings:
        if run.args.output:
            application = counts.CountApplication(run.spark, run.args.output, *inputs)
            application.run(run.messages(), settings)
        else:
            counts.show_counts(run.messages(), settings, *inputs)


def count_files(run: Run) -> None:
    """Publish a folder's new files, compute labelled counts from the topic, then exit."""
    with run.streaming() as settings:
        count_record_files(
            run.files(), run.topic(), run.codes(), run.args.output, settings
        )


def merge_files(run: Run) -> None:
    """Backfill window counts from the history, then update them as files arrive in a folder."""
    job = continued_counts.FileFedCounts(
        run.spark, run.args.output, run.history(), run.windows()
    )
    with run.streaming() as settings:
        await_streams(job.start(run.files().read_stream(), settings))


def label(run: Run) -> None:
    """Enrich each call with its disposition description and publish it to a second topic."""
    job = routing.LabelledCalls(run.topic(run.args.target), run.codes())
    with run.streaming() as settings:
        await_streams(job.start(run.messages(), settings))


def follow(run: Run) -> None:
    """Consume the topic with the selected streaming job."""
    job = run.job(run.args.job, run.args.output)
    stream_df = run.messages()
    if run.args.job in _JOBS_ON_TYPED_CALLS:
        stream_df = parse_calls(stream_df)
    with run.streaming() as settings:
        await_streams(job.start(stream_df, settings))


def result(run: Run) -> None:
    """Read the current output of a job started by the follow command, even while it runs."""
    run.deliver(run.job(run.args.job, run.args.folder).read())


def export(run: Run) -> None:
    """Read the current rows of a stored table, such as the output of the count command."""
    run.deliver(StoredTable(run.spark, run.args.folder).read())


def replaced(run: Run) -> None:
    """List the folders of a stored table that hold only superseded versions and can be deleted."""
    for folder in StoredTable(run.spark, run.args.folder).replaced_folders():
        print(folder)


def progress(run: Run) -> None:
    """Tabulate a progress log, latest batch first, and flag batches that overran the trigger."""
    batches_df = parse_progress(read_log(run.spark, run.args.log), *FIGURES)
    exceeds_interval = F.col("duration_ms") > run.args.trigger / timedelta(
        milliseconds=1
    )
    run.deliver(
        batches_df.withColumn("overran", exceeds_interval).orderBy(F.desc("batch_time"))
    )


def query(run: Run) -> None:
    """Run a predefined query over a folder of tables."""
    query_fn = QUERIES[run.args.name]
    cli_options = {
        name: getattr(run.args, name)
        for name in ("keep", "max_messages", "trigger_interval")
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise UsageError(
            f"{run.args.name} does not take --{min(unsupported).replace('_', '-')}"
        )
    run.deliver(query_fn(run.spark, run.args.tables, **options))
