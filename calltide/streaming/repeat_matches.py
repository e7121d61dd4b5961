"""Streaming detection of calls that report the same event as an earlier call."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from calltide.analytics.repeat_reports import (
    EVENT_KEYS,
    MATCH_HORIZON,
    comparable_calls,
    repeat_matches,
)
from calltide.functions.times import slot_number, slot_start
from calltide.operators.joins import broadcast_if_small
from calltide.operators.neighbours import filter_rows_with_neighbours
from calltide.operators.payloads import parse_calls
from calltide.schemas import (
    CALL_SCHEMA,
    CALL_TIME,
    ENVELOPE_SCHEMA,
    MESSAGE_ID,
    select_fields,
    build_schema,
)
from calltide.sources.commits import MicroBatch
from calltide.sources.scratch import cached
from calltide.sources.stored import StoredTable, by_day
from calltide.streaming.runner import StreamSettings, for_each_batch

_MESSAGE_SCHEMA = build_schema(
    *select_fields(ENVELOPE_SCHEMA, *MESSAGE_ID),
    *select_fields(CALL_SCHEMA, "crime_id", CALL_TIME),
)
_SEEN_CALL_SCHEMA = build_schema(
    *_MESSAGE_SCHEMA, *select_fields(CALL_SCHEMA, *EVENT_KEYS), slot=LongType()
)
_FLAG_SCHEMA = build_schema(
    *_MESSAGE_SCHEMA,
    match_count=LongType(),
    first_match=build_schema(at=LongType(), crime_id=StringType()),
)


def _get_latest_flags(flags: DataFrame) -> DataFrame:
    """Return the latest flag for each message.

    New calls can only increase a message's match count or move its first match earlier.
    """
    return flags.groupBy(*_MESSAGE_SCHEMA.names).agg(
        F.max("match_count").alias("match_count"),
        F.min("first_match").alias("first_match"),
    )


def _find_match_candidates(new_calls: DataFrame, stored_calls: DataFrame) -> DataFrame:
    """Return new calls that have neighbours in time with the same event keys, plus those neighbours."""
    calls = new_calls.withColumn("is_new", F.lit(True)).unionByName(
        stored_calls, allowMissingColumns=True
    )
    return filter_rows_with_neighbours(calls, EVENT_KEYS, F.col("is_new")).select(
        *_MESSAGE_SCHEMA.names, *EVENT_KEYS
    )


class RepeatMatches:
    """Matches each message with earlier calls, regardless of arrival order or lateness.

    A stream-stream join would pair all calls at a high-volume address and could never evict its
    state. Instead, calls are stored in daily partitions and each batch recomputes only the affected
    time slots. Its results are appended and supersede those of earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon: timedelta = MATCH_HORIZON
    ):
        self._seen = StoredTable(
            spark,
            f"{path}/seen",
            _SEEN_CALL_SCHEMA,
            by_day(slot_start("slot", horizon)),
        )
        self._flags = StoredTable(
            spark, f"{path}/flags", _FLAG_SCHEMA, reduce=_get_latest_flags
        )
        self._horizon = horizon

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        parsed = parse_calls(messages, ["crime_id", CALL_TIME, *EVENT_KEYS], MESSAGE_ID)
        calls = comparable_calls(parsed).withColumn(
            "slot", slot_number(CALL_TIME, self._horizon)
        )
        return for_each_batch(calls, "repeat_matches", self._add, settings)

    def _add(self, calls: DataFrame, batch: MicroBatch) -> None:
        """Append match flags. Calls are stored last, so a replayed batch does not match itself."""
        with cached(calls), cached(
            _find_match_candidates(calls, self._stored_near(calls))
        ) as candidates:
            self._flags.append(
                repeat_matches(candidates, self._horizon).select(*_FLAG_SCHEMA.names),
                batch,
            )
            self._seen.append(calls, batch)

    def _stored_near(self, calls: DataFrame) -> DataFrame:
        """Return stored calls in or adjacent to the slots of ``calls``, pruning other daily partitions."""
        nearby_slot = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
        affected_slots = (
            calls.select("slot").distinct().select(nearby_slot.alias("slot"))
        )
        return self._seen.touched_by(affected_slots).join(
            broadcast_if_small(affected_slots), "slot", "semi"
        )

    def read(self) -> DataFrame:
        flags = _get_latest_flags(self._flags.read())
        return flags.withColumn("first_crime_id", F.col("first_match.crime_id")).drop(
            "first_match"
        )
