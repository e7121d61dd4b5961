"""Call ingestion and export: loading record and code files, publishing, parsing and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.analytics.outcomes import amend_codes, incomplete_amendments
from calltide.analytics.recovery import recovered_calls, repair_messages
from calltide.functions.json_text import text_schema
from calltide.functions.text import decode_utf8
from calltide.operators.payloads import (
    field_count,
    parse_calls,
    parse_payloads,
    payload_text,
)
from calltide.plans.workspace import radio_codes, workspace
from calltide.schemas import (
    CALL_SCHEMA,
    CALL_FIELDS,
    CALL_TIME,
    CODE_SCHEMA,
    CRIME_TYPE,
    MESSAGE_ID,
)
from calltide.sources.code_lists import parse_code_entries
from calltide.sources.json_files import (
    load_records,
    explode_json_files,
    unreadable_files,
)
from calltide.sources.reports import write_report
from calltide.sources.scratch import cached, save, create_scratch_folder
from calltide.sources.tables import read_for_json, read_table
from calltide.sources.topics import BULK_SEGMENT_SIZE, MAX_MESSAGES, FolderTopic
from calltide.streaming.publishing import FilePublisher, publish_rows
from calltide.streaming.routing import (
    LabelledCalls,
    MessageListing,
    TopicArchive,
    ValidatedCalls,
)
from calltide.streaming.runner import await_streams


def publish_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each element of the record files as a message, and return the topic's contents."""
    with workspace(spark, data_dir, "call_files") as run:
        topic = FolderTopic(spark, f"{run.output}/service_calls", BULK_SEGMENT_SIZE)
        publisher = FilePublisher(run.files(), topic, f"{run.output}/unreadable")
        await_streams(publisher.start(run.settings))
    string_schema = text_schema(["crime_id", CALL_TIME])
    return parse_payloads(
        topic.read(), string_schema, keep=["msg_key", "msg_value"]
    ).select(
        decode_utf8(F.col("msg_key")).alias("key_text"),
        payload_text().alias("payload"),
        "crime_id",
        F.col(CALL_TIME).alias("event_time_text"),
        field_count().alias("field_count"),
    )


def publish_call_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each call history row as a JSON message, and parse the topic back into calls."""
    topic = FolderTopic(
        spark, f"{create_scratch_folder(spark)}/service_calls", BULK_SEGMENT_SIZE
    )
    publish_rows(read_for_json(spark, data_dir, "service_calls"), topic)
    return parse_calls(topic.read(), keep=["msg_value"]).select(
        F.col("msg_value").cast("string").alias("payload"),
        field_count().alias("field_count"),
        *CALL_FIELDS,
    )


def load_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the record files into a typed call table, and report unreadable files."""
    with workspace(spark, data_dir, "call_files") as run:
        return load_records(run.files().read(), CALL_SCHEMA, f"{run.output}/calls")


def load_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all code file entries, naming the code column ``disposition`` as in the call table."""
    with workspace(spark, data_dir, "code_files") as run:
        with cached(explode_json_files(run.files().read())) as exploded_files:
            write_report(unreadable_files(exploded_files), f"{run.output}/unreadable")
            entries = parse_code_entries(exploded_files).select(
                "file_name", "disposition", "description"
            )
            return save(entries, f"{run.output}/codes")


def merge_code_amendments(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write the codes with amendments upserted; report unreadable files and incomplete entries."""
    codes = read_table(spark, data_dir, "radio_codes")
    output_dir = keep or create_scratch_folder(spark)
    with cached(
        explode_json_files(read_table(spark, data_dir, "code_files"))
    ) as exploded_files:
        entries = parse_code_entries(exploded_files, CODE_SCHEMA)
        write_report(unreadable_files(exploded_files), f"{output_dir}/unreadable")
        write_report(incomplete_amendments(entries), f"{output_dir}/incomplete_entries")
        return save(amend_codes(codes, entries), f"{output_dir}/codes")


def parse_call_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archived message into the 14 typed call columns."""
    return parse_calls(read_for_json(spark, data_dir, "call_messages"), keep=MESSAGE_ID)


def rate_limited_topic_archive(
    spark: SparkSession, data_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Archive the topic in rate-limited batches, and list each message with its batch number.

    The default limit is an eighth of the topic or ``MAX_MESSAGES``, whichever is larger.
    """
    with workspace(spark, data_dir) as run:
        batch_limit = max_messages or max(MAX_MESSAGES, -(-run.rows().count() // 8))
        messages = run.by_offset(batch_limit, *run.rows().drop(*MESSAGE_ID).columns)
        archive = run.play(TopicArchive(spark, run.output), messages)
    return archive.select(
        *MESSAGE_ID,
        "topic",
        "msg_timestamp",
        "timestamp_type",
        F.octet_length("msg_key").alias("key_bytes"),
        F.octet_length("msg_value").alias("value_bytes"),
        "batch_no",
    )


def stream_message_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every message's key and value as text, with a status of empty, error or ok."""
    with workspace(spark, data_dir) as run:
        return run.drain(MessageListing(spark, run.output), run.stream())


def stream_labelled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich calls with disposition descriptions, publish to a second topic, and read it back."""
    with workspace(spark, data_dir) as run:
        topic = FolderTopic(spark, f"{run.output}/labelled_calls", BULK_SEGMENT_SIZE)
        enrichment_job = LabelledCalls(topic, radio_codes(spark, data_dir))
        await_streams(enrichment_job.start(run.stream(), run.settings))
    return enrichment_job.read(
        *MESSAGE_ID, "crime_id", CRIME_TYPE, CALL_TIME, "disposition", "description"
    )


def stream_validated_call_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to a day-partitioned call table or quarantine; return validation results."""
    with workspace(spark, data_dir) as run:
        return run.drain(ValidatedCalls(spark, run.output), run.stream())


def recover_quarantined_calls(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Repair quarantined messages where possible, and publish recovered calls to a retry topic."""
    output_dir = keep or create_scratch_folder(spark)
    with workspace(spark, data_dir) as run:
        validation_job = ValidatedCalls(spark, f"{run.work}/validated")
        await_streams(validation_job.start(run.stream(), run.settings))
        repaired = save(
            repair_messages(validation_job.quarantine()), f"{output_dir}/repaired"
        )
    publish_rows(
        recovered_calls(repaired),
        FolderTopic(spark, f"{output_dir}/retry", BULK_SEGMENT_SIZE),
    )
    return repaired
