"""Streaming jobs that route messages to sinks without aggregating."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from calltide.functions.times import (
    MIN_TIME_SENTINEL,
    day_of,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    micros,
)
from calltide.operators.joins import Lookup
from calltide.operators.json_values import BROKEN, EMPTY
from calltide.operators.payloads import (
    ACCEPTED,
    parse_calls_with_state,
    parse_calls,
    parse_payloads,
    classify_messages,
    validation_status,
)
from calltide.operators.windows import ALLOWED_LATENESS, Windows
from calltide.schemas import (
    CALL_SCHEMA,
    CALL_TIME,
    ENVELOPE_SCHEMA,
    MESSAGE_ID,
    select_fields,
    build_schema,
)
from calltide.sources.commits import MicroBatch
from calltide.sources.stored import StoredTable
from calltide.sources.topics import Topic
from calltide.streaming.publishing import publish_rows
from calltide.streaming.runner import (
    StreamSettings,
    for_each_batch,
    start_console_sink,
    start_parquet_sink,
)

_MESSAGE_ID_SCHEMA = select_fields(ENVELOPE_SCHEMA, *MESSAGE_ID)
_LISTING_SCHEMA = build_schema(
    *_MESSAGE_ID_SCHEMA,
    key_text=StringType(),
    value_text=StringType(),
    payload_status=StringType(),
)
_ARCHIVE_SCHEMA = build_schema(*ENVELOPE_SCHEMA, batch_no=LongType())
_LABELLED_CALL_SCHEMA = build_schema(
    *_MESSAGE_ID_SCHEMA, *CALL_SCHEMA, description=StringType()
)
_VALIDATED_SCHEMA = build_schema(
    *ENVELOPE_SCHEMA,
    *CALL_SCHEMA,
    verdict=StringType(),
    output=StringType(),
    call_day=DateType(),
)
_LATE_MESSAGE_SCHEMA = build_schema(
    *_MESSAGE_ID_SCHEMA,
    *select_fields(CALL_SCHEMA, "crime_id", CALL_TIME),
    closed_through=TimestampNTZType(),
    windows_missed=IntegerType(),
    msg_value=ENVELOPE_SCHEMA["msg_value"].dataType,
)


@dataclass(frozen=True)
class MessageListing:
    """Stores each message's key and value as text, partitioned by payload status."""

    spark: SparkSession
    path: str

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return start_parquet_sink(
            classify_messages(messages),
            "triage",
            self.path,
            settings,
            by=["payload_status"],
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_LISTING_SCHEMA).parquet(self.path)


def show_messages(messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Print the message listing to the console. Intended for small feeds."""
    return start_console_sink(
        classify_messages(messages), "triage_shown", "append", settings
    )


class TopicArchive:
    """Archives a topic's envelopes unchanged, each tagged with its micro-batch number."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _ARCHIVE_SCHEMA)

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return for_each_batch(messages, "archive", self._add, settings)

    def _add(self, messages: DataFrame, batch: MicroBatch) -> None:
        self._table.append(
            messages.withColumn("batch_no", F.lit(batch.number).cast("long")), batch
        )

    def read(self) -> DataFrame:
        return self._table.read()


@dataclass(frozen=True)
class LabelledCalls:
    """Publishes each call to ``topic`` with its source offset and disposition description."""

    topic: Topic
    codes: Lookup

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        parsed = parse_calls_with_state(messages, keep=MESSAGE_ID)
        calls = self.codes.label(
            parsed.filter(~F.col("payload_state").isin(EMPTY, BROKEN))
        )
        return publish_rows(
            calls.select(*_LABELLED_CALL_SCHEMA.names),
            self.topic,
            settings,
            "label_calls",
        )

    def read(self, *fields: str) -> DataFrame:
        """Return the given fields of the published calls, or all fields by default."""
        schema = (
            select_fields(_LABELLED_CALL_SCHEMA, *fields)
            if fields
            else _LABELLED_CALL_SCHEMA
        )
        return parse_payloads(self.topic.read(), schema).drop("payload_state")


@dataclass(frozen=True)
class ValidatedCalls:
    """Writes valid calls to a typed table partitioned by day and quarantines invalid messages.

    ``verdict`` is the first matching status of ``empty``, ``broken``, ``bad_value``,
    ``missing_field`` and ``accepted``. The two outputs are the ``output=calls`` and
    ``output=quarantine`` partitions of one sink, so each batch commits to both atomically.
    """

    spark: SparkSession
    path: str

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        is_accepted = F.col("verdict") == ACCEPTED
        routing_columns = {
            "output": F.when(is_accepted, "calls").otherwise("quarantine"),
            "call_day": F.when(is_accepted, day_of(CALL_TIME)),
            "msg_value": F.when(~is_accepted, F.col("msg_value")),
        }
        validated = (
            parse_calls_with_state(messages, keep=ENVELOPE_SCHEMA.names)
            .withColumn("verdict", validation_status())
            .withColumns(routing_columns)
            .select(*_VALIDATED_SCHEMA.names)
        )
        return start_parquet_sink(
            validated, "validate_calls", self.path, settings, by=["output", "call_day"]
        )

    def _output(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(_VALIDATED_SCHEMA)
            .parquet(self.path)
            .filter(F.col("output") == name)
        )

    def calls(self) -> DataFrame:
        """Return the accepted calls. Filter on ``call_day`` to prune partitions."""
        return self._output("calls").select(
            *MESSAGE_ID, "verdict", *CALL_SCHEMA.names, "call_day"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their full envelopes, so they can be republished."""
        return self._output("quarantine").select(
            *ENVELOPE_SCHEMA.names, "verdict", "crime_id"
        )

    def read(self) -> DataFrame:
        """Return the validation status of every message in both outputs."""
        all_messages = self.calls().unionByName(
            self.quarantine(), allowMissingColumns=True
        )
        return all_messages.select(*MESSAGE_ID, "verdict", "crime_id", "call_day")


class LateMessages:
    """Writes a side output of the late messages dropped from the closed-window counts.

    Spark drops late rows silently, so this job reproduces its rule. A batch's watermark is the
    maximum event time of earlier batches minus ``lateness``, and windows ending at or before it
    are closed from the next batch on. The two streams agree as long as they see the same batches;
    ``ClosedCounts.corrections`` measures the undercount regardless of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness: timedelta = ALLOWED_LATENESS,
        windows: Windows = Windows(),
    ):
        self._table = StoredTable(spark, path, _LATE_MESSAGE_SCHEMA)
        self._lateness = micros(lateness)
        self._length = micros(windows.length)
        self._slide = micros(windows.slide)

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        calls = parse_calls(
            messages, ["crime_id", CALL_TIME], keep=[*MESSAGE_ID, "msg_value"]
        )
        timed_calls = calls.withColumn("at", epoch_micros(CALL_TIME))
        # A window's index is its start time divided by the slide interval.
        window_range = {
            "first_window": floor_div(F.col("at") - self._length, self._slide) + 1,
            "last_window": floor_div(F.col("at"), self._slide),
        }
        return for_each_batch(
            timed_calls.withColumns(window_range), "late_messages", self._add, settings
        )

    def _add(self, calls: DataFrame, batch: MicroBatch) -> None:
        metadata = self._table.notes
        max_event_time = metadata.get("latest_call", MIN_TIME_SENTINEL)
        previous_watermark = metadata.get("closed_through", MIN_TIME_SENTINEL)
        last_closed_window = (previous_watermark - self._length) // self._slide
        windows_missed = (
            F.least("last_window", F.lit(last_closed_window))
            - F.col("first_window")
            + 1
        )
        observation = Observation()
        late_calls = (
            calls.observe(
                observation,
                F.greatest(F.max("at"), F.lit(max_event_time)).alias("latest_call"),
                F.lit(max_event_time - self._lateness).alias("closed_through"),
            )
            .filter(F.col("first_window") <= last_closed_window)
            .withColumn("closed_through", from_epoch_micros(F.lit(previous_watermark)))
            .withColumn("windows_missed", windows_missed.cast("int"))
        )
        self._table.append(
            late_calls.select(*_LATE_MESSAGE_SCHEMA.names), batch, notes=observation
        )

    def read(self) -> DataFrame:
        return self._table.read()
