"""Streaming jobs for call sessions by address, agency inactivity gaps and frequent locations.

Spark's arbitrary stateful processing sends all rows for a key to one task, and the keys are skewed:
one address or agency may account for a third of the feed. These jobs instead aggregate each batch
and maintain a small state table. Output is committed before state, so a batch replayed after a
restart begins from the same state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from calltide.analytics.places import filter_located_calls
from calltide.functions.text import is_filled
from calltide.functions.times import SECOND, from_epoch_micros, micros
from calltide.operators.joins import null_safe_join
from calltide.operators.payloads import parse_calls
from calltide.operators.sessions import (
    merge_spans,
    previous_span_end,
    aggregate_session_parts,
    event_span,
    with_time_slot,
)
from calltide.operators.windows import ALLOWED_LATENESS
from calltide.schemas import (
    CALL_SCHEMA,
    CALL_TIME,
    CRIME_TYPE,
    LOCATION_KEY,
    select_fields,
    build_schema,
)
from calltide.sources.commits import MicroBatch
from calltide.sources.scratch import cached
from calltide.sources.stored import StoredTable
from calltide.streaming.runner import StreamSettings, for_each_batch

_SESSION_KEY = [*LOCATION_KEY, "session"]
_LOCATION_SCHEMA = select_fields(CALL_SCHEMA, *LOCATION_KEY)
_OPEN_SESSION_PART_SCHEMA = build_schema(
    *_LOCATION_SCHEMA,
    CALL_SCHEMA[CRIME_TYPE],
    first=LongType(),
    last=LongType(),
    calls=LongType(),
)
_SESSION_SCHEMA = build_schema(
    *_LOCATION_SCHEMA,
    first_call=TimestampNTZType(),
    last_call=TimestampNTZType(),
    call_count=LongType(),
    type_count=LongType(),
)
_LAST_SEEN_SCHEMA = build_schema(CALL_SCHEMA["agency_id"], last=LongType())
_GAP_SCHEMA = build_schema(CALL_SCHEMA["agency_id"], since=LongType(), until=LongType())
_COUNTER_SCHEMA = build_schema(
    *_LOCATION_SCHEMA, call_estimate=LongType(), total_calls=LongType()
)


class AddressSessions:
    """Sessionizes calls by location and appends each session once, when it closes.

    A call extends a session if it occurs at most ``gap`` after the previous call. The session
    closes when the stream's maximum event time is ``gap`` plus ``lateness`` past its last call. A
    call that arrives after that starts a new session. The state holds one row per open session
    and crime type.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = timedelta(minutes=15),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self._ended = StoredTable(spark, f"{path}/ended", _SESSION_SCHEMA)
        self.state = StoredTable(spark, f"{path}/open", _OPEN_SESSION_PART_SCHEMA)
        self._gap, self._lateness = gap, lateness

    def start(self, calls: DataFrame, settings: StreamSettings) -> StreamingQuery:
        spans = filter_located_calls(calls).select(
            *LOCATION_KEY, CRIME_TYPE, *event_span(CALL_TIME), F.lit(1).alias("calls")
        )
        return for_each_batch(spans, "address_sessions", self._add, settings)

    def _add(self, spans: DataFrame, batch: MicroBatch) -> None:
        with cached(spans), cached(self._parts(spans)) as parts:
            max_event_time = parts.agg(F.max("last")).first()[0]
            recent_parts = parts.filter(
                F.col("last") + micros(self._gap + self._lateness)
                > F.lit(max_event_time)
            )
            open_session_keys = recent_parts.select(*_SESSION_KEY).distinct()
            closed_sessions = (
                null_safe_join(parts, open_session_keys, _SESSION_KEY, "anti")
                .groupBy(*_SESSION_KEY)
                .agg(
                    from_epoch_micros("session").alias("first_call"),
                    from_epoch_micros(F.max("last")).alias("last_call"),
                    F.sum("calls").alias("call_count"),
                    F.count(CRIME_TYPE).alias("type_count"),
                )
            )
            self._ended.append(closed_sessions.drop("session"), batch)
            open_parts = null_safe_join(parts, open_session_keys, _SESSION_KEY, "semi")
            self.state.replace(
                open_parts.select(*_OPEN_SESSION_PART_SCHEMA.names), batch
            )

    def _parts(self, spans: DataFrame) -> DataFrame:
        """Merge new and open spans into one span per session and crime type."""
        all_spans = spans.unionByName(self.state.read())
        return aggregate_session_parts(
            all_spans,
            LOCATION_KEY,
            self._gap,
            CRIME_TYPE,
            F.sum("calls").alias("calls"),
        )

    def read(self) -> DataFrame:
        return self._ended.read()


class AgencySilences:
    """Detects periods longer than ``threshold`` in which an agency sent no messages.

    Messages must arrive in timestamp order. The state holds each agency's last-seen time, so a gap
    is reported as soon as other feeds advance the maximum event time past the threshold. Messages
    without an agency are tracked as a separate feed, since they also advance event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: timedelta = timedelta(minutes=30),
    ):
        self._ended = StoredTable(spark, f"{path}/ended", _GAP_SCHEMA)
        self.state = StoredTable(spark, f"{path}/feeds", _LAST_SEEN_SCHEMA)
        self._limit = threshold

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        parsed = parse_calls(messages, ["agency_id"], keep=["msg_timestamp"])
        spans = parsed.select("agency_id", *event_span("msg_timestamp"))
        return for_each_batch(spans, "agency_silences", self._add, settings)

    def _add(self, spans: DataFrame, batch: MicroBatch) -> None:
        last_seen = self.state.read().withColumn("first", F.col("last"))
        slotted = with_time_slot(spans.unionByName(last_seen), self._limit)
        with cached(merge_spans(slotted, ["agency_id", "slot"])) as slot_spans:
            gaps = slot_spans.select(
                "agency_id", previous_span_end(["agency_id"]), "first"
            ).toDF(*_GAP_SCHEMA.names)
            self._ended.append(gaps.filter(self._is_silence()), batch)
            self.state.replace(
                slot_spans.groupBy("agency_id").agg(F.max("last").alias("last")), batch
            )

    def _is_silence(self) -> Column:
        exceeds_threshold = F.col("until") - F.col("since") > micros(self._limit)
        return F.col("agency_id").isNotNull() & exceeds_threshold

    def read(self) -> DataFrame:
        """Return all inactivity gaps so far; ongoing gaps have a null ``resumed_at``."""
        last_seen = self.state.read()
        max_event_time = last_seen.agg(F.max("last")).scalar()
        open_gaps = last_seen.select("agency_id", "last", max_event_time).toDF(
            *_GAP_SCHEMA.names
        )
        closed_gaps = self._ended.read().withColumn("resumed", F.col("until"))
        # Between a batch's output and state commits, a newly closed gap appears in both tables.
        return (
            closed_gaps.unionByName(
                open_gaps.filter(self._is_silence()), allowMissingColumns=True
            )
            .groupBy("agency_id", from_epoch_micros("since").alias("silent_from"))
            .agg(
                from_epoch_micros(F.max("resumed")).alias("resumed_at"),
                (F.max(F.col("until") - F.col("since")) / micros(SECOND)).alias(
                    "silent_seconds"
                ),
            )
        )


class FrequentPlaces:
    """Tracks locations with at least 1 / ``one_in`` of all calls, using a fixed number of counters.

    The state is a Misra-Gries summary, merged with each batch as in Agarwal et al., "Mergeable
    summaries" (PODS 2012). Counts are never overestimated, and after N calls are underestimated by
    less than N / ``counters``, regardless of arrival order or batching.
    """

    def __init__(
        self, spark: SparkSession, path: str, one_in: int = 1000, counters: int = 4000
    ):
        if counters < one_in:
            raise ValueError(
                "there must be at least as many counters as places that can qualify"
            )
        self.state = StoredTable(spark, path, _COUNTER_SCHEMA)
        self._one_in, self._counters = one_in, counters

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        locations = parse_calls(messages, LOCATION_KEY).filter(is_filled("address"))
        return for_each_batch(locations, "frequent_places", self._add, settings)

    def _add(self, locations: DataFrame, batch: MicroBatch) -> None:
        increments = locations.withColumns({"calls": F.lit(1), "new_calls": F.lit(1)})
        stored_counts = self.state.read().select(
            *LOCATION_KEY, F.col("call_estimate").alias("calls")
        )
        counts = (
            increments.unionByName(stored_counts, allowMissingColumns=True)
            .groupBy(*LOCATION_KEY)
            .agg(F.sum("calls").alias("calls"), F.sum("new_calls").alias("new_calls"))
        )
        with cached(counts):
            new_call_count = counts.agg(F.sum("new_calls")).first()[0] or 0
            total = self.state.notes.get("total_calls", 0) + new_call_count
            ranked = counts.select("calls").orderBy(F.desc("calls"))
            largest_evicted = ranked.offset(self._counters).first()
            estimate = F.col("calls") - (
                largest_evicted.calls if largest_evicted else 0
            )
            summary = counts.filter(estimate > 0).select(
                *LOCATION_KEY, estimate, F.lit(total).cast("long")
            )
            self.state.replace(
                summary.toDF(*_COUNTER_SCHEMA.names), batch, {"total_calls": total}
            )

    def read(self) -> DataFrame:
        is_frequent = F.col("call_estimate") * self._one_in >= F.col("total_calls")
        return self.state.read().filter(is_frequent)
