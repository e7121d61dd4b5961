"""Test replay file layout, batch boundaries and failure recovery."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from calltide.functions.times import SECOND
from calltide.schemas import CALL_TIME
from calltide.sources.replay import Replay, replay_in_time_order
from calltide.streaming.runner import for_each_batch, run_replay
from tests.support import MIDNIGHT, make_call, calls_table, rows


def make_recording_sink(recorded_batches: list, failing_at: int | None = None):
    def record_batch(batch_df, batch):
        if batch.number == failing_at:
            raise OSError("a failure made up for the test")
        recorded_batches.append(sorted(value for (value,) in rows(batch_df)))

    return lambda stream, settings: for_each_batch(
        stream, "recorder", record_batch, settings
    )


@pytest.mark.parametrize("tasks", [4, 64])
def test_file_count_depends_on_batch_count_not_task_count(spark, tmp_path, tasks):
    Replay(spark.range(0, 7000, 1, tasks), F.col("id") % 7, str(tmp_path))
    assert len(list(tmp_path.rglob("part-*"))) == 7


def test_time_ordered_batches_stay_balanced_with_timestamp_outlier(
    spark, settings, tmp_path
):
    times = [datetime(1970, 1, 1), *(MIDNIGHT + n * SECOND for n in range(399))]
    calls = calls_table(spark, [make_call(time=time) for time in reversed(times)])
    recorded_batches = []
    replay = replay_in_time_order(
        calls.select(CALL_TIME), CALL_TIME, 100, str(tmp_path / "replay")
    )
    run_replay(replay, settings, make_recording_sink(recorded_batches))
    assert list(map(len, recorded_batches)) == pytest.approx([100] * 4, abs=2)
    assert [time for batch in recorded_batches for time in batch] == times


def test_replay_resumes_from_failed_batch(spark, settings, tmp_path):
    def make_replay():
        return Replay(
            spark.range(-2, 4), F.floor(F.col("id") / 2) * 10, str(tmp_path / "replay")
        )

    recorded_batches = []
    with pytest.raises(StreamingQueryException, match="made up"):
        run_replay(
            make_replay(), settings, make_recording_sink(recorded_batches, failing_at=1)
        )
    assert not spark.streams.active
    for _ in range(2):
        run_replay(make_replay(), settings, make_recording_sink(recorded_batches))
        assert recorded_batches == [[-2, -1], [0, 1], [2, 3]]


def test_file_listing_per_trigger_stays_bounded(spark, settings, tmp_path):
    replay = Replay(spark.range(7), F.col("id"), str(tmp_path / "replay"))
    recorded_batches = []
    with pytest.raises(StreamingQueryException, match="made up"):
        run_replay(
            replay, settings, make_recording_sink(recorded_batches, failing_at=4)
        )
    run_replay(replay, settings, make_recording_sink(recorded_batches))
    assert recorded_batches == [[number] for number in range(7)]
    assert len(list((tmp_path / "replay" / "released").iterdir())) == 3
