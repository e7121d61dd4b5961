"""Publishing and reading topics. The damaged files here are made up for the tests."""

import json
import math
import os
from collections import Counter
from datetime import UTC
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from calltide.operators.payloads import parse_calls, payload_text
from calltide.plans import ingest
from calltide.schemas import CALL_FIELDS, CALL_TIME, ENVELOPE_SCHEMA, MESSAGE_ID
from calltide.sources.commits import MicroBatch
from calltide.sources.folders import FileFolder
from calltide.sources.json_files import explode_json_files
from calltide.sources.replay import Replay, replay_by_offset
from calltide.sources.topics import FolderTopic, KafkaTopic, kafka_to_envelopes
from calltide.streaming.publishing import FilePublisher, publish_rows
from calltide.streaming.routing import TopicArchive
from calltide.streaming.runner import await_streams, run_replay
from tests import awkward_tables
from tests.support import (
    assert_rows,
    at,
    make_call,
    calls_table,
    make_message,
    plan_of,
    collect_records,
    rows,
    read_stored_rows,
    table,
)


def parse_json_array(text: str) -> list:
    try:
        parsed = json.loads(text)
    except ValueError:
        return []
    return parsed if isinstance(parsed, list) else []


def to_raw_text(value) -> str | None:
    is_str_or_none = value is None or isinstance(value, str)
    return value if is_str_or_none else json.dumps(value, separators=(",", ":"))


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True)


def assert_within_limit(archive: list[dict], limit: int) -> None:
    """Assert that archived batches respect the size limit and per-partition offset order.

    Batch numbers must be contiguous from zero, with at most twice the minimum number of batches.
    """
    batch_sizes = Counter(row["batch_no"] for row in archive)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values(), default=0) <= limit
    assert len(batch_sizes) <= 2 * math.ceil(len(archive) / limit)
    sorted_rows = sorted(archive, key=itemgetter(*MESSAGE_ID))
    partition_batches = [(row["msg_partition"], row["batch_no"]) for row in sorted_rows]
    assert partition_batches == sorted(partition_batches)


def test_publishes_one_message_per_json_array_element(spark, data_dir):
    files = read_stored_rows(data_dir, "call_files")
    messages = collect_records(ingest.publish_call_files(spark, data_dir))
    assert Counter(
        to_canonical_json(json.loads(row["payload"])) for row in messages
    ) == Counter(
        to_canonical_json(element)
        for file in files
        for element in parse_json_array(file["file_text"])
    )
    for row in messages:
        element = json.loads(row.pop("payload"))
        fields = element if isinstance(element, dict) else {}
        assert row == {
            "key_text": None,
            "crime_id": to_raw_text(fields.get("crime_id")),
            "event_time_text": to_raw_text(fields.get(CALL_TIME)),
            "field_count": len(fields) if fields is element else None,
        }


def test_publish_and_load_preserve_numeric_literals(spark, tmp_path):
    numbers = ["123456789012345678.25", "1e400", "12345678.5", "1.10", "-0", "7"]
    escaped_quote = "\\" + "u0022"
    non_objects = [
        *numbers,
        '"1.10"',
        f'"a{escaped_quote} b\\{escaped_quote} c\\" 2.50]"',
        '[[0.10], " "]',
    ]
    text = (
        "["
        + ",\n ".join(
            [*(f'{{"crime_id": {number}}}' for number in numbers), *non_objects]
        )
        + "]"
    )
    file = {"file_name": "numbers.json", "modified_at": at("10:00"), "file_text": text}
    data_dir = awkward_tables.write(tmp_path, {"call_files": [file]})

    def parse_with_decimals(text: str):
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)

    messages = rows(ingest.publish_call_files(spark, data_dir), "payload", "crime_id")
    assert sorted(
        repr(parse_with_decimals(payload)) for payload, _ in messages
    ) == sorted(map(repr, parse_with_decimals(text)))
    assert {crime_id for _, crime_id in messages} == {*numbers, None}
    assert_rows(
        ingest.load_call_files(spark, data_dir).select("crime_id"), zip(numbers)
    )


def test_json_file_is_parsed_once(spark, sample_dir):
    files_df = spark.read.parquet(f"{sample_dir}/call_files.parquet")
    assert (
        plan_of(explode_json_files(files_df).filter("readable")).count("from_json") == 1
    )


def test_empty_files_are_discovered_recursively(spark, settings, tmp_path):
    landing_dir = tmp_path / "in box"
    empty_files = ["a+b %41 é.json", "deep.json"]
    for name in (
        empty_files[0],
        f"day/hour/{empty_files[1]}",
        "_hidden/one.json",
        "day/.two.json",
    ):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).touch()
    (landing_dir / "day" / "full +%41.json").write_text("[1]")
    source = FileFolder(spark, str(landing_dir))
    assert_rows(
        source.read().filter("file_text = ''").select("file_name"), zip(empty_files)
    )
    publisher = FilePublisher(
        source, FolderTopic(spark, f"{tmp_path}/topic"), f"{tmp_path}/report"
    )
    await_streams(publisher.start(settings))
    assert_rows(publisher.unreadable.read(), zip(empty_files))


def test_unreadable_files_are_reported_once_across_batches(spark, settings, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(11):
        (tmp_path / "inbox" / f"{i}.json").touch()
    source = FileFolder(spark, f"{tmp_path}/inbox")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publisher = FilePublisher(source, topic, f"{tmp_path}/report", max_files=1)
    await_streams(publisher.start(settings))
    assert_rows(publisher.unreadable.read(), [(f"{i}.json",) for i in range(11)])


def test_empty_files_discovered_before_crash_are_reported_after_restart(
    spark, settings, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def publish(run_name: str) -> FilePublisher:
        (landing_dir / f"{run_name}-empty").touch()
        (landing_dir / f"{run_name}-full").write_text("[1]")
        topic = FolderTopic(spark, f"{tmp_path}/{run_name}/topic")
        publisher = FilePublisher(
            FileFolder(spark, str(landing_dir)), topic, f"{tmp_path}/{run_name}/report"
        )
        await_streams(publisher.start(settings))
        return publisher

    publish("first")
    # Clear the checkpoint logs to simulate a crash after file discovery but before a batch starts.
    for log_dir in ("commits", "offsets"):
        for file in Path(settings.checkpoint_of(FilePublisher.job), log_dir).iterdir():
            file.unlink()
    assert rows(publish("second").unreadable.read()) == [
        ("first-empty",),
        ("second-empty",),
    ]


def test_call_table_round_trips_through_topic(spark, data_dir):
    round_trip_df = ingest.publish_call_table(spark, data_dir)
    history = read_stored_rows(data_dir, "service_calls")
    assert_rows(
        round_trip_df.select(*CALL_FIELDS),
        [map(row.get, CALL_FIELDS) for row in history],
    )
    for payload, field_count in rows(round_trip_df, "payload", "field_count"):
        assert (tuple(json.loads(payload)), field_count) == (CALL_FIELDS, 14)


def test_backlog_is_fully_archived_in_rate_limited_batches(spark, data_dir):
    messages = read_stored_rows(data_dir, "call_messages")
    archive_df = ingest.rate_limited_topic_archive(spark, data_dir)
    passthrough_cols = [*MESSAGE_ID, "topic", "msg_timestamp", "timestamp_type"]

    def get_byte_sizes(row):
        return [
            None if row[name] is None else len(row[name])
            for name in ("msg_key", "msg_value")
        ]

    assert_rows(
        archive_df.drop("batch_no"),
        [[*map(row.get, passthrough_cols), *get_byte_sizes(row)] for row in messages],
    )
    assert_within_limit(
        collect_records(archive_df), max(120, math.ceil(len(messages) / 8))
    )


def test_large_rate_limit_is_enforced_for_skewed_partitions(spark, settings, tmp_path):
    dense_messages = [make_message(offset, b"") for offset in range(3000)]
    sparse_messages = [
        make_message(offset * 70_001, b"", partition=1) for offset in range(500)
    ]
    messages_df = table(spark, "call_messages", dense_messages + sparse_messages)
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    run_replay(
        replay_by_offset(messages_df, 1000, str(tmp_path / "replay")),
        settings,
        archive.start,
    )
    archived_rows = collect_records(archive.read())
    assert len(archived_rows) == 3500
    assert_within_limit(archived_rows, 1000)


def test_folder_topic_reads_120_messages_per_batch(spark, settings, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish_rows(spark.range(300, numPartitions=1), topic)
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    await_streams(archive.start(topic.read_stream(), settings))
    assert rows(archive.read().groupBy("batch_no").count()) == [
        (0, 120),
        (1, 120),
        (2, 60),
    ]
    with pytest.raises(ValueError, match="below 120"):
        topic.read_stream(119)


def test_publish_rows_supports_streaming_input(spark, settings, tmp_path):
    calls_df = calls_table(
        spark, [make_call(time=at("02:30:00.000001"), agency_id=n) for n in "112"]
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    replay = Replay(calls_df, F.col("agency_id").cast("int"), str(tmp_path / "replay"))
    run_replay(
        replay, settings, lambda stream, settings: publish_rows(stream, topic, settings)
    )
    assert rows(parse_calls(topic.read())) == rows(calls_df)
    assert len(set(rows(topic.read(), *MESSAGE_ID))) == 3


def test_restart_publishes_and_reports_only_new_files(
    spark, settings, tmp_path, caplog
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for new_files in (
        {"a": "[1,\n 2]", "cut": "[3,", "nothing": ""},
        {},
        {"b": "[2]", "c": "{}"},
    ):
        for name, text in new_files.items():
            (landing_dir / name).write_text(text)
        publisher = FilePublisher(
            FileFolder(spark, str(landing_dir)), topic, str(tmp_path / "report")
        )
        await_streams(publisher.start(settings))
    assert rows(topic.read(), payload_text()) == [("1",), ("2",), ("2",)]
    assert rows(publisher.unreadable.read()) == [("c",), ("cut",), ("nothing",)]
    assert caplog.text.count("'cut'") == caplog.text.count("'nothing'") == 1


def test_single_file_batches_preserve_arrival_order(spark, settings, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for mtime, (name, text) in enumerate(
        {"b": "[1, 2]", "a": "[3, 4, 5]", "c": "[6]"}.items()
    ):
        (landing_dir / name).write_text(text)
        os.utime(landing_dir / name, (mtime, mtime))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    source = FileFolder(spark, str(landing_dir))
    report_path = str(tmp_path / "report")
    await_streams(
        FilePublisher(source, topic, report_path, max_files=1).start(settings)
    )
    messages = sorted(rows(topic.read(), *MESSAGE_ID, payload_text()))
    assert [payload for *_, payload in messages] == list("123456")


def test_kafka_options_use_earliest_offsets_and_rate_limit(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "calls", {"minPartitions": "64"})
    assert topic.source_options(120) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "calls",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "120",
        "minPartitions": "64",
    }
    assert "maxOffsetsPerTrigger" not in topic.source_options(None)
    assert topic.sink_options()["topic"] == "calls"


def test_kafka_publish_skips_already_sent_batches(spark, tmp_path, monkeypatch):
    sent_counts = []
    monkeypatch.setattr(
        KafkaTopic,
        "_send",
        lambda _, messages_df: sent_counts.append(messages_df.count()),
    )
    for batch_id in (0, 1, 1, 2):
        topic = KafkaTopic(
            spark, "broker.example:9092", "calls", sent_log=str(tmp_path / "sent")
        )
        topic.publish(spark.range(batch_id), MicroBatch("stream", batch_id))
    assert sent_counts == [0, 1, 2]


def test_kafka_records_convert_to_envelopes_in_utc(spark):
    record = (None, b"{}", "calls", 1, 7, at("02:30").replace(tzinfo=UTC), 0)
    schema = (
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int"
    )
    envelopes_df = kafka_to_envelopes(spark.createDataFrame([record], schema))
    assert envelopes_df.schema == ENVELOPE_SCHEMA
    assert rows(envelopes_df) == [(7, 1, "calls", None, b"{}", at("02:30"), 0)]
