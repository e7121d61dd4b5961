"""Streaming jobs keyed by call, location or agency, each run once over stored tables."""

from pyspark.sql import DataFrame, SparkSession

from calltide.plans.workspace import radio_codes, workspace
from calltide.schemas import CALL_TIME, CRIME_TYPE, MESSAGE_ID, LOCATION_KEY
from calltide.sources.tables import read_calls
from calltide.streaming.activity import AddressSessions, AgencySilences, FrequentPlaces
from calltide.streaming.call_table import CurrentCalls
from calltide.streaming.changes import DispositionChanges
from calltide.streaming.repeat_matches import RepeatMatches


def upsert_calls_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with historical calls, upsert the topic's calls into it, and return it."""
    with workspace(spark, data_dir) as ws:
        job = CurrentCalls(spark, ws.output, read_calls(spark, data_dir))
        return ws.drain(job, ws.stream())


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical calls in time order and emit each location's sessions as they close."""
    with workspace(spark, data_dir, "service_calls") as ws:
        replay = ws.in_order(CALL_TIME, *LOCATION_KEY, CRIME_TYPE)
        return ws.play(AddressSessions(spark, ws.output), replay)


def stream_repeat_call_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages that likely report the same incident as a call made minutes earlier."""
    with workspace(spark, data_dir) as ws:
        return ws.drain(RepeatMatches(spark, ws.output), ws.stream())


def stream_disposition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a message changes the disposition of a previously seen call."""
    with workspace(spark, data_dir) as ws:
        job = DispositionChanges(spark, ws.output, radio_codes(spark, data_dir))
        replay = ws.in_order("msg_timestamp", *MESSAGE_ID, "msg_value")
        return ws.play(job, replay)


def stream_agency_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of over 30 minutes with no message from an agency, including ongoing gaps."""
    with workspace(spark, data_dir) as ws:
        replay = ws.in_order("msg_timestamp", "msg_value")
        return ws.play(AgencySilences(spark, ws.output), replay)


def stream_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with at least 0.1% of the topic's calls, using fixed-size state."""
    with workspace(spark, data_dir) as ws:
        return ws.drain(FrequentPlaces(spark, ws.output), ws.stream())
