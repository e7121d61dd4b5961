"""Test the output, state and lifecycle of running streaming queries."""

from datetime import timedelta
from itertools import count
from time import monotonic, sleep

import pytest
from pyspark.sql import functions as F
from calltide.functions.times import SECOND
from calltide.operators.payloads import parse_calls
from calltide.plans import live_counts
from calltide.plans.live_counts_sql import BATCH_SIZES, RUNNING_COUNTS
from calltide.sources.replay import Replay
from calltide.sources.topics import FolderTopic
from calltide.streaming.activity import AddressSessions, AgencySilences
from calltide.streaming.runner import StreamSettings, for_each_batch, run_replay
from calltide.streaming.stored_counts import SurgeAlerts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_call,
    calls_table,
    make_message,
    collect_records,
    rows,
    read_stored_rows,
    table,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def live(spark, tmp_path):
    """Yield settings for long-running streams and stop all active queries on teardown."""
    yield StreamSettings(str(tmp_path / "checkpoints"), timedelta(milliseconds=100), 2)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def send(spark, topic):
    """Return a function that publishes calls and waits for all active streams to process them.

    Each time of day produces one call and sets both its event time and its message timestamp.
    """
    offsets = count()

    def send_calls(*call_times: str, **fields) -> None:
        messages = [
            make_message(next(offsets), make_call(time=at(t), **fields), sent=at(t))
            for t in call_times
        ]
        topic.restore(table(spark, "call_messages", messages).coalesce(1))
        for query in spark.streams.active:
            query.processAllAvailable()

    return send_calls


def test_surge_alert_fires_on_call_that_crosses_threshold(
    spark, topic, live, send, tmp_path
):
    history = calls_table(spark, [make_call(time=at("10:30", days=-1))] * 4)
    alerts = SurgeAlerts(spark, str(tmp_path / "alerts"), history)
    alerts.start(topic.read_stream(), live)
    send("10:06", "10:06", "10:07")
    assert rows(alerts.read()) == []
    for total in (4, 5):
        send("10:08")
        assert_rows(
            alerts.read().select("call_count", "expected_count"), [(total, 4 / 6)] * 2
        )


def test_inactivity_gap_is_reported_before_agency_resumes(
    spark, topic, live, send, tmp_path
):
    gaps = AgencySilences(spark, str(tmp_path / "silences"))
    gaps.start(topic.read_stream(), live)
    send("10:00", agency_id="1")
    send("10:30", agency_id="2")
    assert rows(gaps.read()) == []
    send("10:31")
    assert rows(gaps.read()) == [("1", at("10:00"), None, 1860)]
    send("10:40", agency_id="1")
    assert rows(gaps.read()) == [("1", at("10:00"), at("10:40"), 2400)]


def test_closed_session_is_evicted_from_state(spark, topic, live, send, tmp_path):
    sessions = AddressSessions(spark, str(tmp_path / "sessions"))
    sessions.start(parse_calls(topic.read_stream()), live)
    send("10:00", "10:15", address="1 Oak St")
    send("10:34:59.999999", address="2 Elm St")
    assert rows(sessions.read()) == []
    send("10:35", address="2 Elm St")
    assert rows(sessions.read()) == [(None, "1 Oak St", at("10:00"), at("10:15"), 2, 1)]
    assert rows(sessions.state.read(), "address") == [("2 Elm St",)]


def test_progress_log_records_every_batch(spark, data_dir):
    batches = live_counts.stream_counts_with_progress(spark, data_dir)
    assert_matches_sql(batches, BATCH_SIZES, data_dir, extra_columns=True)
    for metrics in rows(batches, "duration_ms", "processed_rows_per_second"):
        assert min(metrics) > 0


def test_next_batch_is_released_before_slow_batch_finishes(spark, live, tmp_path):
    replay = Replay(spark.range(3), F.col("id"), str(tmp_path / "replay"))
    observed = []

    def process_slowly(batch_df, batch):
        deadline = monotonic() + 10
        while (
            f"batch={batch.number + 1}" in replay.waiting_batches()
            and monotonic() < deadline
        ):
            sleep(0.05)
        sleep(2 * live.trigger_interval.total_seconds())
        observed.append((rows(batch_df), replay.waiting_batches()))

    run_replay(
        replay,
        live,
        lambda stream, settings: for_each_batch(
            stream, "slow", process_slowly, settings
        ),
    )
    assert observed == [([(0,)], ["batch=2"]), ([(1,)], []), ([(2,)], [])]


def test_crime_type_counts_accept_rate_limit_and_trigger_interval(spark, sample_dir):
    counts = live_counts.stream_crime_type_counts(spark, sample_dir, 500, SECOND / 10)
    assert_matches_sql(counts, RUNNING_COUNTS, sample_dir)


def test_tuning_processes_all_messages_for_each_setting(spark, sample_dir):
    param_grid = {
        "max_offsets_per_trigger": [450, 600],
        "trigger_interval_ms": [1500, 1],
        "shuffle_partitions": [1, 3],
    }
    trials = collect_records(
        live_counts.tune_live_stream_settings(spark, sample_dir, *param_grid.values())
    )
    for setting, values in param_grid.items():
        assert {trial[setting] for trial in trials} == set(values)
    message_count = len(read_stored_rows(sample_dir, "call_messages"))
    assert {trial["input_rows"] for trial in trials} == {message_count}
    assert not any(
        trial["recommended"] for trial in trials if trial["trigger_interval_ms"] == 1
    )


def test_tuning_without_messages_recommends_nothing(spark, empty_dir):
    assert rows(live_counts.tune_live_stream_settings(spark, empty_dir)) == []
