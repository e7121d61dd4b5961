"""Streaming count jobs, each run once over the archived topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.analytics.progress import parse_progress
from calltide.functions.times import SECOND, epoch_micros, floor_div
from calltide.operators.joins import null_safe_join
from calltide.plans.workspace import radio_codes, workspace
from calltide.schemas import (
    CALL_TIME,
    CRIME_TYPE,
    MESSAGE_ID,
    TYPE_WINDOW_SCHEMA,
    WINDOW_COUNT_SCHEMA,
)
from calltide.sources.reports import write_report
from calltide.sources.scratch import materialize, save
from calltide.sources.tables import read_calls, read_for_json, read_table
from calltide.sources.topics import BULK_SEGMENT_SIZE, MAX_MESSAGES, FolderTopic
from calltide.streaming.continued_counts import BackfilledCounts, FileFedCounts
from calltide.streaming.counts import (
    ClosedCounts,
    CountApplication,
    HourlyPeaks,
    RunningCounts,
)
from calltide.streaming.end_to_end import count_record_files
from calltide.streaming.progress_log import read_log, recording_progress
from calltide.streaming.routing import LateMessages
from calltide.streaming.runner import TRIGGER_INTERVAL, run_replay
from calltide.streaming.stored_counts import DistinctCounts, SurgeAlerts, UpsertedCounts
from calltide.streaming.tuning import tune

# Default batch size limits scale with the number of cores, regardless of backlog size.
_MESSAGES_PER_CORE = 2500
_CANDIDATE_MESSAGES_PER_CORE = (400, 800)
_CANDIDATE_INTERVALS_MS = (1000, 500, 2000)

_MESSAGE_COLUMNS = ("msg_timestamp", "msg_value")


def stream_crime_type_counts(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    trigger_interval: timedelta | None = None,
) -> DataFrame:
    """Maintain running counts per crime type and sliding window, and return the final result.

    By default, the backlog is processed as fast as possible. Setting ``max_messages`` or
    ``trigger_interval`` rate-limits the stream like the ``count`` command; whichever is omitted
    defaults to 120 messages or 20 seconds, respectively.
    """
    with workspace(spark, data_dir) as ws:
        job = RunningCounts(spark, ws.output)
        if max_messages is None and trigger_interval is None:
            return ws.drain(job, ws.stream())
        interval = TRIGGER_INTERVAL if trigger_interval is None else trigger_interval
        return ws.play(
            job, ws.by_offset(max_messages or MAX_MESSAGES, "msg_value"), interval
        )


def triggered_counts(
    spark: SparkSession,
    data_dir: str,
    max_messages: int | None = None,
    trigger_interval: timedelta = SECOND,
    keep: str | None = None,
) -> DataFrame:
    """Update running counts on a fixed trigger with a batch size limit, logging every batch."""
    limit = max_messages or _MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
    with workspace(spark, data_dir) as ws:
        job = RunningCounts(spark, ws.output)
        replay = ws.by_offset(limit, "msg_value")
        with recording_progress(spark, ws.settings, f"{keep or ws.work}/log"):
            return ws.play(job, replay, trigger_interval)


def stream_labelled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay in daily batches and emit each window's labelled counts once, when it closes."""
    with workspace(spark, data_dir) as ws:
        job = ClosedCounts(spark, ws.output, ws.codes_from_file())
        return ws.play(job, ws.by_day(*_MESSAGE_COLUMNS))


def correct_closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the closed-window stream against the archive and return undercounted windows."""
    with workspace(spark, data_dir) as ws:
        job = ClosedCounts(spark, ws.output, radio_codes(spark, data_dir))
        ws.play(job, ws.by_day(*_MESSAGE_COLUMNS))
    return job.corrections(read_for_json(spark, data_dir, "call_messages"))


def export_saved_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the closed-window stream to completion and export the unemitted counts in its state."""
    with workspace(spark, data_dir) as ws:
        job = ClosedCounts(spark, f"{ws.output}/closed", radio_codes(spark, data_dir))
        ws.drain(job, ws.stream())
        return save(job.held(ws.settings), f"{ws.output}/held")


def run_both_count_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running and closed-window counts concurrently and compare them per window."""
    with workspace(spark, data_dir) as ws:
        application = CountApplication(spark, ws.output, radio_codes(spark, data_dir))
        start_fns = application.running.start, application.closed.start
        run_replay(ws.by_day(*_MESSAGE_COLUMNS), ws.settings, *start_fns)
    return application.read()


def stream_counts_with_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counts in daily batches and return per-batch metrics from the progress log."""
    with workspace(spark, data_dir) as ws:
        job = RunningCounts(spark, f"{ws.work}/counts")
        with recording_progress(spark, ws.settings, ws.output):
            ws.play(job, ws.by_day(*_MESSAGE_COLUMNS))
    metrics = [
        "batch_id",
        "input_rows",
        "state_rows",
        "duration_ms",
        "processed_rows_per_second",
    ]
    return (
        parse_progress(read_log(spark, ws.output), *metrics)
        .filter(F.col("input_rows") > 0)
        .withColumnsRenamed({"batch_id": "batch_no", "state_rows": "result_rows"})
        .drop("job")
    )


def files_to_labelled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: publish the record files, then consume, count and label them."""
    with workspace(spark, data_dir, "call_files") as ws:
        files, codes = ws.files(), ws.codes_from_file()
        topic = FolderTopic(spark, f"{ws.work}/service_calls", BULK_SEGMENT_SIZE)
        return count_record_files(files, topic, codes, ws.output, ws.settings)


def resume_counts_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first half of the topic's time range, stop, and resume once the rest arrives."""
    with workspace(spark, data_dir) as ws:
        sent_us = epoch_micros("msg_timestamp")
        in_first_half = sent_us <= F.lit(
            ws.rows().agg(floor_div(F.min(sent_us) + F.max(sent_us), 2)).first()[0]
        )
        messages = read_for_json(spark, data_dir, "call_messages")
        topic = FolderTopic(spark, f"{ws.work}/service_calls", BULK_SEGMENT_SIZE)

        def publish_and_count(new_messages: DataFrame) -> DataFrame:
            topic.restore(new_messages)
            job = UpsertedCounts(spark, ws.output)
            stream = topic.read_stream(max_messages=None)
            return ws.drain(job, stream).select(*WINDOW_COUNT_SCHEMA.names)

        counts_at_stop = materialize(publish_and_count(messages.filter(in_first_half)))
        counts_at_stop = counts_at_stop.withColumnRenamed("call_count", "count_at_stop")
        final_counts = publish_and_count(messages.filter(~in_first_half))
    return (
        null_safe_join(final_counts, counts_at_stop, TYPE_WINDOW_SCHEMA.names, "left")
        .fillna({"count_at_stop": 0})
        .select(*TYPE_WINDOW_SCHEMA.names, "count_at_stop", "call_count")
    )


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay in daily batches and return late messages that miss an already closed window."""
    with workspace(spark, data_dir) as ws:
        replay = ws.by_day(*_MESSAGE_COLUMNS, *MESSAGE_ID)
        return ws.play(LateMessages(spark, ws.output), replay).drop("msg_value")


def backfill_then_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill counts from historical calls, then continue from the topic without overlap."""
    with workspace(spark, data_dir) as ws:
        job = BackfilledCounts(spark, ws.output, read_calls(spark, data_dir))
        return ws.drain(job, ws.stream())


def merge_new_files_into_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's record files into the historical counts and return the changed windows."""
    with workspace(spark, data_dir, "call_files") as ws:
        job = FileFedCounts(spark, ws.output, read_calls(spark, data_dir))
        ws.play(job, ws.by_day("modified_at", "file_name", "file_text"))
        write_report(job.unreadable_files(), f"{ws.output}/unreadable")
    return job.changed_windows()


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain window counts, deduplicating resent calls."""
    with workspace(spark, data_dir) as ws:
        return ws.drain(DistinctCounts(spark, ws.output), ws.stream())


def stream_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of window counts, upserting only the rows each daily batch changes."""
    with workspace(spark, data_dir) as ws:
        return ws.play(UpsertedCounts(spark, ws.output), ws.by_day(*_MESSAGE_COLUMNS))


def stream_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay history in time order and emit the peak window per crime type and closed hour."""
    with workspace(spark, data_dir, "service_calls") as ws:
        return ws.play(
            HourlyPeaks(spark, ws.output), ws.in_order(CALL_TIME, CRIME_TYPE)
        )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on windows whose count far exceeds the historical baseline for that hour of day."""
    with workspace(spark, data_dir) as ws:
        job = SurgeAlerts(spark, ws.output, read_calls(spark, data_dir))
        return ws.drain(job, ws.stream())


def tune_live_stream_settings(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int] = (),
    intervals_ms: Sequence[int] = _CANDIDATE_INTERVALS_MS,
    partitions: Sequence[int] = (),
) -> DataFrame:
    """Recommend a batch limit, trigger interval and partition count from full-topic benchmarks."""
    cores = spark.sparkContext.defaultParallelism
    return tune(
        read_table(spark, data_dir, "call_messages"),
        partitions or [max(cores // 4, 1), max(cores, 2)],
        intervals_ms,
        limits
        or [per_core_limit * cores for per_core_limit in _CANDIDATE_MESSAGES_PER_CORE],
    )
