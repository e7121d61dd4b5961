"""A call table kept up to date by upserts from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from calltide.functions.text import call_number_prefix, has_call_number
from calltide.operators.joins import broadcast_if_small, null_safe_join
from calltide.operators.payloads import parse_calls
from calltide.schemas import (
    CALL_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_ID,
    select_fields,
    build_schema,
)
from calltide.sources.commits import MicroBatch
from calltide.sources.stored import BucketedTable
from calltide.streaming.runner import StreamSettings, for_each_batch

_VERSION_SCHEMA = select_fields(ENVELOPE_SCHEMA, "msg_timestamp", *MESSAGE_ID)
_ROW_SCHEMA = build_schema(*CALL_SCHEMA, *_VERSION_SCHEMA, origin=StringType())


def _upsert_calls(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Upsert ``sent`` into ``stored``, keeping only the latest row for each incoming call number."""
    incoming_keys = broadcast_if_small(sent.select("crime_id").distinct())
    versions = sent.union(null_safe_join(stored, incoming_keys, ["crime_id"], "semi"))
    origin = F.when(F.bool_or(F.col("origin") != "inserted"), "updated").otherwise(
        "inserted"
    )
    latest_versions = versions.groupBy("crime_id").agg(
        F.max(F.struct(*_VERSION_SCHEMA.names, *CALL_SCHEMA.names)).alias("latest"),
        origin.alias("origin"),
    )
    unchanged_rows = null_safe_join(stored, incoming_keys, ["crime_id"], "anti")
    return unchanged_rows.unionByName(latest_versions.select("latest.*", "origin"))


class CurrentCalls:
    """Upserts the latest message for each call number into a table seeded from the history.

    The table is bucketed by call number prefix, and a batch rewrites only the affected buckets.
    Rows are versioned by message timestamp and offset, so upserts are idempotent and independent
    of batch order.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        self._table = BucketedTable(spark, path, _ROW_SCHEMA, call_number_prefix())
        self._history = history

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        self._table.create(
            self._history.withColumn("origin", F.lit("history")).to(_ROW_SCHEMA)
        )
        calls = parse_calls(messages, keep=_VERSION_SCHEMA.names).filter(
            has_call_number()
        )
        updates = calls.withColumn("origin", F.lit("inserted")).select(
            *_ROW_SCHEMA.names
        )
        return for_each_batch(updates, "current_calls", self._add, settings)

    def _add(self, updates: DataFrame, batch: MicroBatch) -> None:
        self._table.rewrite(updates, _upsert_calls, batch)

    def read(self) -> DataFrame:
        """Return all calls, with an ``origin`` of ``history``, ``updated`` or ``inserted``."""
        return self._table.read().drop(*_VERSION_SCHEMA.names)
