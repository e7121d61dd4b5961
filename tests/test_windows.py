"""Tests for window boundaries and late data handling in each count aggregation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from calltide.functions.times import HOUR, MINUTE
from calltide.operators.windows import Windows, assign_windows
from calltide.plans import live_counts
from calltide.sources.replay import Replay
from calltide.sources.topics import FolderTopic
from calltide.streaming.routing import LateMessages
from calltide.streaming.runner import await_streams, run_replay
from tests import awkward_tables
from tests.support import (
    assert_rows,
    at,
    make_call,
    calls_table,
    uncommit_last_batch,
    make_message,
    rows,
    table,
)

# (batch ID, crime type, event time) for each call. The last two arrive late: the first misses
# both of its windows and the second misses one.
INPUT_EVENTS = [
    (0, "a", at("10:00")),
    (0, "a", at("10:04:59.999999")),
    (0, "b", at("10:05")),
    (0, "a", None),
    (1, "a", at("10:30")),
    (2, "b", at("10:31")),
    (3, "a", at("10:01")),
    (3, "a", at("10:22")),
]


@pytest.fixture
def archive(spark):
    messages = [
        make_message(
            offset,
            make_call(crime_type, event_time, disposition="OK"),
            partition=batch_id,
        )
        for offset, (batch_id, crime_type, event_time) in enumerate(INPUT_EVENTS)
    ]
    return table(spark, "call_messages", messages)


@pytest.fixture
def feed(archive, tmp_path):
    return Replay(archive, F.col("msg_partition"), str(tmp_path / "replay"))


@pytest.fixture
def interrupted(spark, archive, settings, tmp_path):
    """Return a job runner that simulates a crash after each batch write, forcing reprocessing."""

    def run_with_restarts(job_factory):
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        for batch_id in range(4):
            topic.restore(archive.filter(F.col("msg_partition") == batch_id))
            job = job_factory(str(tmp_path / "output"))
            await_streams(job.start(topic.read_stream(max_messages=None), settings))
            uncommit_last_batch(settings)
        return job.read()

    return run_with_restarts


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize(
    "time, windows, starts",
    [
        (at("10:05"), Windows(), [at("10:00"), at("10:05")]),
        (at("10:04:59.999999"), Windows(), [at("09:55"), at("10:00")]),
        (at("00:01"), Windows(), [at("23:55", days=-1), at("00:00")]),
        (at("02:30"), Windows(HOUR, HOUR), [at("02:00")]),
        (
            at("02:30"),
            Windows(HOUR, 20 * MINUTE),
            [at("01:40"), at("02:00"), at("02:20")],
        ),
        (
            datetime(1969, 12, 31, 23, 59),
            Windows(HOUR, HOUR),
            [datetime(1969, 12, 31, 23)],
        ),
        (None, Windows(), []),
    ],
)
def test_assigns_call_to_every_window_containing_its_event_time(
    spark, time, windows, starts
):
    windowed_df = assign_windows(calls_table(spark, [make_call(time=time)]), windows)
    assert_rows(
        windowed_df.select("window_start", "window_end"),
        [(start, start + windows.length) for start in starts],
    )


@pytest.mark.parametrize("slide", [0 * MINUTE, 11 * MINUTE])
def test_sliding_windows_reject_invalid_slide_duration(slide):
    with pytest.raises(ValueError):
        Windows(10 * MINUTE, slide)


@pytest.mark.parametrize(
    "minutes, missed", [(5, [(6, 2), (7, 1)]), (25, [(6, 1)]), (26, [])]
)
def test_late_message_detection_respects_allowed_lateness(
    spark, feed, settings, tmp_path, minutes, missed
):
    job = LateMessages(spark, str(tmp_path / "late"), lateness=minutes * MINUTE)
    run_replay(feed, settings, job.start)
    assert rows(job.read(), "msg_offset", "windows_missed") == missed


def test_late_message_watermark_persists_across_restarts(spark, interrupted):
    late_df = interrupted(lambda path: LateMessages(spark, path))
    assert rows(late_df, "msg_offset", "closed_through") == [
        (6, at("10:25")),
        (7, at("10:25")),
    ]


def test_pre_epoch_calls_are_counted_when_windows_close(spark, tmp_path):
    event_times = [datetime(1, 1, 1, 10, 1), datetime(1969, 12, 31, 10, 1), at("10:01")]
    calls = [make_call(time=time, disposition="OK") for time in event_times]
    messages = [make_message(offset, call) for offset, call in enumerate(calls)]
    messages += [
        make_message(3, calls[2], at("00:00", days=1)),
        make_message(4, calls[1], at("00:00", days=2)),
    ]
    tables = {
        "service_calls": calls,
        "call_messages": messages,
        "radio_codes": awkward_tables.CODES,
    }
    data_dir = awkward_tables.write(tmp_path, tables)
    window_starts = [
        time - minutes * MINUTE for time in event_times[:2] for minutes in (6, 1)
    ]

    closed_counts_df = live_counts.stream_labelled_counts(spark, data_dir)
    assert_rows(
        closed_counts_df.select("window_start", "call_count"),
        [(start, 1) for start in window_starts],
    )
    combined_counts_df = live_counts.run_both_count_streams(spark, data_dir).filter(
        "closed_count = 1"
    )
    assert_rows(
        combined_counts_df.select("window_start", "running_count"),
        zip(window_starts, [1, 1, 2, 2]),
    )
    late_df = live_counts.watermark_losses(spark, data_dir)
    assert rows(late_df, "msg_offset", "windows_missed") == [(4, 2)]
    peaks_df = live_counts.stream_hourly_peaks(spark, data_dir)
    assert_rows(peaks_df, [("Theft", time - MINUTE, 1, 2) for time in event_times[:2]])
