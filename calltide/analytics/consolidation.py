"""Consolidate the call history, record files and topic into one row per call."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltide.analytics.quality import resolve_call_time
from calltide.functions.text import has_call_number, normalize_text
from calltide.functions.times import day_of
from calltide.operators.joins import Lookup
from calltide.schemas import CALL_FIELDS, CALL_TIME, CRIME_TYPE

# Record timestamp column for each source, ordered from lowest to highest source priority.
_RECORD_TIME_COLUMNS = {
    "history": "report_date",
    "files": "modified_at",
    "topic": "msg_timestamp",
}


def union_sources(history: DataFrame, files: DataFrame, topic: DataFrame) -> DataFrame:
    """Union the parsed calls from all sources, reconstructing missing call times where possible.

    Each row gets its ``source``, its ``recorded_at`` time, and a rejection ``reason`` if invalid.
    """
    tagged = (
        calls.select(
            *CALL_FIELDS,
            F.lit(source).alias("source"),
            F.col(time_col).cast("timestamp_ntz").alias("recorded_at"),
        )
        for calls, (source, time_col) in zip(
            (history, files, topic), _RECORD_TIME_COLUMNS.items()
        )
    )
    reason = F.when(~has_call_number(), "no_call_number").when(
        F.isnull(CALL_TIME), "no_time"
    )
    combined = reduce(DataFrame.union, tagged).withColumn(
        CALL_TIME, resolve_call_time()
    )
    return combined.withColumn("reason", reason)


def deduplicate_by_source_priority(valid_records: DataFrame) -> DataFrame:
    """Return each call's latest record from its highest-priority source, with its ``record_count``."""
    source_priority = F.array_position(
        F.lit(list(_RECORD_TIME_COLUMNS)), F.col("source")
    ).alias("trust")
    order_cols = dict.fromkeys(
        ["recorded_at", CALL_TIME, CRIME_TYPE, "disposition", *CALL_FIELDS]
    )
    top_record = F.max(F.struct(source_priority, *order_cols, "source")).alias("winner")
    calls = valid_records.groupBy("crime_id").agg(
        top_record, F.count("*").alias("record_count")
    )
    return calls.select("winner.*", "record_count").select(
        *CALL_FIELDS, "source", "record_count"
    )


def daily_statistics(calls: DataFrame, codes: Lookup) -> DataFrame:
    """Count calls and source records by day, normalized crime type and disposition description."""
    raw_counts = calls.groupBy(
        day_of(CALL_TIME).alias("call_day"), CRIME_TYPE, "disposition"
    ).agg(F.count("*").alias("call_count"), F.sum("record_count").alias("record_count"))
    return (
        codes.label(raw_counts)
        .groupBy(
            "call_day",
            normalize_text(F.col(CRIME_TYPE)).alias("crime_type"),
            "description",
        )
        .agg(*(F.sum(name).alias(name) for name in ("call_count", "record_count")))
    )
