"""Change events for call dispositions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from calltide.functions.text import call_number_prefix, has_call_number
from calltide.functions.times import MIN_TIME_SENTINEL, MINUTE, slot_number
from calltide.operators.joins import Lookup, broadcast_if_small
from calltide.operators.ordered import with_preceding
from calltide.operators.payloads import parse_calls
from calltide.operators.skew import is_hot_key
from calltide.schemas import MESSAGE_ID, build_schema
from calltide.sources.commits import MicroBatch
from calltide.sources.scratch import cached
from calltide.sources.stored import StoredTable, hash_partition_spec
from calltide.streaming.runner import StreamSettings, for_each_batch

_ARRIVAL_ORDER = ["msg_timestamp", *MESSAGE_ID]
_STATE_SCHEMA = build_schema(
    crime_id=StringType(), change_no=LongType(), disposition=StringType()
)
_CHANGE_SCHEMA = build_schema(
    crime_id=StringType(),
    change_no=LongType(),
    changed_at=TimestampNTZType(),
    old_disposition=StringType(),
    new_disposition=StringType(),
    new_description=StringType(),
)


def _get_latest_states(steps: DataFrame) -> DataFrame:
    latest_state = F.max(F.struct("change_no", "disposition")).alias("last")
    return steps.groupBy("crime_id").agg(latest_state).select("crime_id", "last.*")


def _detect_changes(calls: DataFrame, prior_states: DataFrame) -> DataFrame:
    """Return disposition changes per call number, continuing ``change_no`` from ``prior_states``.

    A call number's first message is change 0. Prior states have no timestamp, so they sort first.
    """
    minute = F.coalesce(slot_number("msg_timestamp", MINUTE), F.lit(MIN_TIME_SENTINEL))
    block = F.when(is_hot_key(calls, ["crime_id"]), minute)
    timeline = with_preceding(
        calls.unionByName(prior_states, allowMissingColumns=True),
        ["crime_id"],
        _ARRIVAL_ORDER,
        block,
        previous=(F.max, F.struct(*_ARRIVAL_ORDER, "disposition")),
    )
    is_first = F.col("previous").isNull()
    has_changed = ~F.col("disposition").eqNullSafe(F.col("previous.disposition"))
    increment = F.coalesce("change_no", F.when(is_first, 0).otherwise(1))
    running_counts = with_preceding(
        timeline.filter(is_first | has_changed),
        ["crime_id"],
        _ARRIVAL_ORDER,
        block,
        earlier=(F.sum, increment),
    )
    return running_counts.filter(F.col("msg_timestamp").isNotNull()).select(
        "crime_id",
        (F.coalesce("earlier", F.lit(0)) + increment).alias("change_no"),
        "msg_timestamp",
        F.col("previous.disposition").alias("old_disposition"),
        "disposition",
    )


class DispositionChanges:
    """Tracks disposition changes per call number in a stream ordered by message timestamp.

    State never expires and is stored in a narrow Parquet table; each batch reads only the buckets
    for its own call numbers. Spark's arbitrary stateful processing would make a single task sort
    all messages that share a placeholder call number.
    """

    def __init__(self, spark: SparkSession, path: str, codes: Lookup):
        self._changes = StoredTable(spark, f"{path}/changes", _CHANGE_SCHEMA)
        partition_spec = hash_partition_spec(spark, call_number_prefix())
        self._known = StoredTable(
            spark,
            f"{path}/known",
            _STATE_SCHEMA,
            partition_spec,
            reduce=_get_latest_states,
        )
        self._codes = codes

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        parsed = parse_calls(messages, ["crime_id", "disposition"], keep=_ARRIVAL_ORDER)
        calls = parsed.filter(has_call_number())
        return for_each_batch(calls, "disposition_changes", self._add, settings)

    def _add(self, calls: DataFrame, batch: MicroBatch) -> None:
        """Append the batch's changes. State is written last, so a replay sees the prior state."""
        with cached(calls), cached(
            _detect_changes(calls, self._known_about(calls))
        ) as state_updates:
            changes = self._codes.label(state_updates.filter(F.col("change_no") > 0))
            self._changes.append(changes.toDF(*_CHANGE_SCHEMA.names), batch)
            self._known.append(state_updates.select(*_STATE_SCHEMA.names), batch)

    def _known_about(self, calls: DataFrame) -> DataFrame:
        call_numbers = broadcast_if_small(calls.select("crime_id").distinct())
        return _get_latest_states(
            self._known.touched_by(calls).join(call_numbers, "crime_id", "semi")
        )

    def read(self) -> DataFrame:
        return self._changes.read()
