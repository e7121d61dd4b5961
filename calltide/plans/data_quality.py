"""Data quality checks and repairs for the call history and the archived topic."""

from pyspark.sql import DataFrame, SparkSession

from calltide.analytics import (
    clock_skew,
    consolidation,
    quality,
    spellings,
    topic_health,
)
from calltide.analytics.outcomes import code_coverage
from calltide.operators.payloads import parse_calls
from calltide.plans.workspace import radio_codes
from calltide.schemas import CALL_SCHEMA
from calltide.sources.json_files import (
    parse_file_records,
    explode_json_files,
    unreadable_files,
)
from calltide.sources.reports import write_report
from calltide.sources.scratch import (
    materialize_in_small_tasks,
    save,
    create_scratch_folder,
    temporary_tables,
)
from calltide.sources.tables import (
    read_calls,
    read_for_json,
    read_table,
    get_table_bytes,
)


def latest_call_versions(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write the latest record for each call ID, saving rows without an ID separately."""
    calls = read_calls(spark, data_dir)
    output_dir = keep or create_scratch_folder(spark)
    save(quality.unnumbered_calls(calls), f"{output_dir}/unnumbered")
    return save(quality.get_latest_versions(calls), f"{output_dir}/current")


def consolidate_call_sources(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Union the history, files and topic, deduplicate by call ID, and write daily statistics."""
    codes = radio_codes(spark, data_dir)
    output_dir = keep or create_scratch_folder(spark)
    topic_calls = parse_calls(
        read_for_json(spark, data_dir, "call_messages"), keep=["msg_timestamp"]
    )
    with temporary_tables(spark) as materialize:
        exploded_files = materialize(
            explode_json_files(read_for_json(spark, data_dir, "call_files"))
        )
        write_report(unreadable_files(exploded_files), f"{output_dir}/unreadable")
        sources = (
            read_calls(spark, data_dir),
            materialize(parse_file_records(exploded_files, CALL_SCHEMA)),
            materialize(topic_calls),
        )
        records = consolidation.union_sources(*sources)
        save(records.filter("reason IS NOT NULL"), f"{output_dir}/set_aside")
        deduplicated = consolidation.deduplicate_by_source_priority(
            records.filter("reason IS NULL")
        )
        calls = save(deduplicated, f"{output_dir}/calls")
    return save(consolidation.daily_statistics(calls, codes), f"{output_dir}/daily")


def repair_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing event times from the call date and time of day, so the calls can be counted."""
    return quality.repaired_times(read_calls(spark, data_dir))


def call_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the call history for nulls, blanks and cardinality."""
    profile = quality.field_profile(read_calls(spark, data_dir))
    return materialize_in_small_tasks(
        profile, get_table_bytes(spark, data_dir, "service_calls")
    )


def call_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls with inconsistent date and time fields per agency."""
    return quality.consistency_by_agency(read_calls(spark, data_dir))


def disposition_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dispositions with no match in the code lookup table, and codes that are never used."""
    return code_coverage(
        read_calls(spark, data_dir), read_table(spark, data_dir, "radio_codes")
    )


def crime_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map crime types differing only in case, spacing or Unicode form to a canonical spelling."""
    return spellings.preferred_spellings(read_calls(spark, data_dir))


def group_misspelled_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crime types linked by chains of single edits under their most frequent spelling."""
    return spellings.misspelling_groups(read_calls(spark, data_dir))


def reconcile_history_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per day that match, differ, or appear only in the history or only on the topic."""
    messages = read_for_json(spark, data_dir, "call_messages")
    reconciliation = topic_health.reconcile(read_calls(spark, data_dir), messages)
    input_bytes = sum(
        get_table_bytes(spark, data_dir, table)
        for table in ("service_calls", "call_messages")
    )
    return materialize_in_small_tasks(reconciliation, input_bytes)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON value types observed in each day's payloads."""
    return topic_health.schema_drift(read_for_json(spark, data_dir, "call_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition, as evidence of data loss."""
    return topic_health.offset_gaps(read_table(spark, data_dir, "call_messages"))


def resent_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payloads that were sent more than once, and so inflate the counts."""
    return topic_health.resent_payloads(read_for_json(spark, data_dir, "call_messages"))


def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count future-dated calls per agency and hour, and the other calls they made late."""
    return clock_skew.clock_skew_by_agency(
        read_for_json(spark, data_dir, "call_messages")
    )
