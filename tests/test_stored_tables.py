"""Tests for atomic, idempotent table writes and scratch storage in the shared directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from calltide.plans.live_counts import stream_crime_type_counts
from calltide.schemas import build_schema
from calltide.session import TABLE_BUCKETS_CONF, temporary_settings
from calltide.sources import stored
from calltide.sources.commits import MicroBatch, CommitLog
from calltide.sources.scratch import cached, materialize, create_scratch_folder
from calltide.sources.stored import DailyTable, StoredTable, hash_partition_spec
from calltide.sources.topics import FolderTopic
from calltide.streaming.call_table import CurrentCalls
from calltide.streaming.runner import await_streams
from tests.support import (
    assert_rows,
    make_call,
    calls_table,
    messages_table,
    plan_of,
    rows,
)

DAILY_CALLS_SCHEMA = build_schema(on=DateType(), calls=LongType())
MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)


def single_partition_range(spark, *bounds):
    return spark.range(*bounds, numPartitions=1)


def test_append_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in (0, 1, 1):
        StoredTable(spark, str(tmp_path)).append(
            single_partition_range(spark, 2), MicroBatch("stream", batch_id)
        )
    assert rows(StoredTable(spark, str(tmp_path)).read()) == [(0,), (0,), (1,), (1,)]


def test_append_rejects_stream_with_different_checkpoint(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(single_partition_range(spark, 1), MicroBatch("first", 0))
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(single_partition_range(spark, 1), MicroBatch("second", 0))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(single_partition_range(spark, 1))
    with pytest.raises(Exception, match="is not true"):
        table.replace(spark.range(99).filter(F.assert_true(F.col("id") < 98).isNull()))
    assert rows(StoredTable(spark, str(tmp_path)).read()) == [(0,)]


def test_first_commit_wins_for_concurrent_writers(spark, tmp_path):
    with pytest.raises(FileExistsError), CommitLog(spark, str(tmp_path)).adding(None):
        StoredTable(spark, str(tmp_path)).append(single_partition_range(spark, 1))
    assert rows(StoredTable(spark, str(tmp_path)).read()) == [(0,)]


def test_small_appends_are_compacted_without_data_loss(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_small_parts=4)
    for batch_id in range(9):
        table.append(
            single_partition_range(spark, batch_id, batch_id + 1),
            MicroBatch("stream", batch_id),
        )
    assert rows(table.read()) == [(batch_id,) for batch_id in range(9)]
    assert len(table.notes["parts"]) < 4


def test_cleanup_deletes_old_versions_from_current_run_only(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(single_partition_range(spark, 1))
    table = StoredTable(spark, str(tmp_path))
    for _ in range(13):
        table.replace(single_partition_range(spark, 1))
    retained_versions = {
        int(folder.name.removeprefix("commit=")) for folder in tmp_path.iterdir()
    }
    assert retained_versions == {0, *range(3, 14)}
    replaced_versions = [
        int(folder.rpartition("=")[2]) for folder in table.replaced_folders()
    ]
    assert replaced_versions == [0, *range(3, 13)]


def test_merge_rewrites_only_affected_date_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), DAILY_CALLS_SCHEMA, "on", {"calls": F.sum})
    table.create(spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], DAILY_CALLS_SCHEMA))
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(
            spark.createDataFrame([(TUESDAY, 5)], DAILY_CALLS_SCHEMA),
            MicroBatch("stream", 0),
        )
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 7)])
    retained_files = files_before.intersection(table.read().inputFiles())
    assert retained_files == {file for file in files_before if f"day={MONDAY}" in file}


def test_single_message_upsert_rewrites_one_bucket(spark, settings, tmp_path):
    history_df = calls_table(
        spark, [make_call(crime_id=str(i * 5000)) for i in range(100)]
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    calls = CurrentCalls(spark, str(tmp_path / "calls"), history_df)
    await_streams(calls.start(topic.read_stream(), settings))
    files_before = set(calls.read().inputFiles())
    topic.restore(messages_table(spark, [make_call("Fraud", crime_id="25000")]))
    await_streams(calls.start(topic.read_stream(), settings))
    assert rows(calls.read().groupBy("origin").count()) == [
        ("history", 99),
        ("updated", 1),
    ]
    assert (
        len(files_before) > 10
        and len(files_before.difference(calls.read().inputFiles())) == 1
    )


@pytest.mark.parametrize("buckets, gathered", [(16, False), (64, True)])
def test_writes_rebalance_only_for_high_bucket_counts(
    spark, settings, tmp_path, monkeypatch, buckets, gathered
):
    original_write, plans = stored.write_parquet, []

    def capture_plan_and_write(df, *args):
        plans.append(plan_of(df))
        original_write(df, *args)

    history_df = calls_table(
        spark, [make_call(crime_id=crime_id) for crime_id in ("1", "1", "2", "2", None)]
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.restore(
        messages_table(
            spark, [make_call(crime_id="1"), make_call(crime_id="70000")]
        ).coalesce(1)
    )
    monkeypatch.setattr(stored, "write_parquet", capture_plan_and_write)
    with temporary_settings(spark, {TABLE_BUCKETS_CONF: str(buckets)}):
        calls = CurrentCalls(spark, str(tmp_path / "calls"), history_df)
    await_streams(calls.start(topic.read_stream(), settings))
    assert ["REBALANCE" in plan for plan in plans] == [gathered] * 2
    unchanged_rows = [(crime_id, "history") for crime_id in ("2", "2", None)]
    upserted_rows = [("1", "updated"), ("70000", "inserted")]
    assert_rows(
        calls.read().select("crime_id", "origin"), unchanged_rows + upserted_rows
    )


def test_key_lookup_prunes_buckets(spark, tmp_path):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), division=hash_partition_spec(spark, F.col("id"))
        )

    open_table().append(single_partition_range(spark, 160))
    scanned_rows = rows(
        open_table().touched_by(single_partition_range(spark, 1)),
        "id",
        F.input_file_name(),
    )
    assert 0 in dict(scanned_rows) and len({file for _, file in scanned_rows}) == 1
    with temporary_settings(spark, {TABLE_BUCKETS_CONF: "7"}):
        with pytest.raises(ValueError, match="divided"):
            open_table()


def test_scratch_data_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    with temporary_settings(session, {"spark.checkpoint.dir": str(tmp_path)}):
        (file,) = materialize(single_partition_range(session, 3)).inputFiles()
    assert file.startswith(tmp_path.as_uri())


def test_small_cached_result_is_written_as_one_file(spark):
    with cached(
        spark.range(100).groupBy((F.col("id") % 50).alias("key")).count()
    ) as counts_df:
        assert len(materialize(counts_df).inputFiles()) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_query_restores_session_config_and_stops_streams(spark, sample_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    assert stream_crime_type_counts(session, sample_dir).count() > 0
    assert session.conf.getAll == conf_before
    assert not session.streams.active
