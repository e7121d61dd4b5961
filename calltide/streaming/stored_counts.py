"""Windowed counts persisted to tables. Each micro-batch rewrites only the affected days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from calltide.analytics.counts import (
    COUNT_COLUMNS,
    OUTCOME_KEYS,
    crime_type_counts,
    filter_timed_calls,
)
from calltide.functions.text import has_call_number
from calltide.functions.times import HOUR, day_of
from calltide.operators.joins import Lookup
from calltide.operators.payloads import parse_calls
from calltide.operators.windows import Windows, count_by_window
from calltide.schemas import (
    CALL_TIME,
    CRIME_TYPE,
    MESSAGE_ID,
    WINDOW_COUNT_SCHEMA,
    build_schema,
)
from calltide.sources.commits import MicroBatch
from calltide.sources.scratch import materialize
from calltide.sources.stored import DailyTable
from calltide.streaming.runner import StreamSettings, for_each_batch

_UPSERTED_COUNT_SCHEMA = build_schema(
    *WINDOW_COUNT_SCHEMA, write_count=LongType(), last_batch_day=DateType()
)
_LABELLED_COUNT_SCHEMA = build_schema(
    *_UPSERTED_COUNT_SCHEMA, disposition=StringType(), description=StringType()
)
_ALERT_SCHEMA = build_schema(*WINDOW_COUNT_SCHEMA, expected_count=DoubleType())


def _latest_value(name: str) -> Column:
    return F.max_by(name, "call_count")


class UpsertedCounts:
    """Running counts where each micro-batch emits and upserts only the totals that changed.

    Each row also records how many batches updated it and the arrival date of its latest message.
    If ``codes`` is given, counts are also grouped by disposition and joined to its description.
    """

    job = "upserted_counts"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: Windows = Windows(),
        codes: Lookup | None = None,
    ):
        # Totals increase monotonically, so the maximum is the latest value.
        merge_aggs = {
            "call_count": F.max,
            "write_count": F.sum,
            "last_batch_day": F.max,
        }
        schema, label_aggs = (
            (_LABELLED_COUNT_SCHEMA, {"description": _latest_value})
            if codes
            else (_UPSERTED_COUNT_SCHEMA, {})
        )
        self._table = DailyTable(
            spark, path, schema, "window_start", merge_aggs | label_aggs
        )
        self._windows, self._codes = windows, codes

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        group_keys = OUTCOME_KEYS if self._codes else [CRIME_TYPE]
        calls = parse_calls(messages, [*group_keys, CALL_TIME], keep=["msg_timestamp"])
        last_batch_day = day_of(F.max("msg_timestamp")).alias("last_batch_day")
        totals = count_by_window(calls, group_keys, self._windows, last_batch_day)
        if self._codes:
            totals = self._codes.label(totals)
        updates = totals.withColumn("write_count", F.lit(1).cast("long"))
        table = self._table
        return for_each_batch(
            updates, self.job, table.merge, settings, "update", table.holds
        )

    def read(self) -> DataFrame:
        return self._table.read()


class DistinctCounts:
    """Running counts of deduplicated calls, no matter how late a duplicate arrives.

    The deduplication key is call number, crime type and time; a message without a call number
    counts as a distinct call. The state store holds one row for each call ever seen.
    """

    job = "distinct_counts"

    def __init__(self, spark: SparkSession, path: str, windows: Windows = Windows()):
        self._table = DailyTable(
            spark, path, WINDOW_COUNT_SCHEMA, "window_start", {"call_count": F.sum}
        )
        self._windows = windows

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        fallback_keys = [
            F.when(~has_call_number(), F.col(name)).alias(name) for name in MESSAGE_ID
        ]
        # dropDuplicates would shuffle every duplicate of a call to one task, whereas an aggregation
        # combines them map-side. A call is new if its earliest and latest batch times are equal.
        new_calls = (
            parse_calls(messages, ["crime_id", *COUNT_COLUMNS], keep=MESSAGE_ID)
            .filter(F.col(CALL_TIME).isNotNull())
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("crime_id", *COUNT_COLUMNS, *fallback_keys)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .select(*COUNT_COLUMNS)
        )
        return for_each_batch(
            new_calls, self.job, self._add, settings, "update", self._table.holds
        )

    def _add(self, calls: DataFrame, batch: MicroBatch) -> None:
        self._table.merge(crime_type_counts(calls, self._windows), batch)

    def read(self) -> DataFrame:
        return self._table.read()


class SurgeAlerts:
    """Maintains one alert per crime type and window whose call volume is far above the baseline.

    The baseline is the mean calls per window in ``history``, by crime type and hour of day. An alert
    fires in the batch where the count reaches both ``min_calls`` and ``factor`` times the baseline.
    """

    job = "surge_alerts"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        min_calls: int = 3,
        factor: int = 5,
        windows: Windows = Windows(),
    ):
        merge_aggs = {"call_count": F.max, "expected_count": F.max}
        self._table = DailyTable(spark, path, _ALERT_SCHEMA, "window_start", merge_aggs)
        self._history = filter_timed_calls(history)
        self._min_calls = min_calls
        self._factor = factor
        self._windows = windows

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        join_keys = [CRIME_TYPE, "hour_of_day"]
        historical_counts = self._history.groupBy(*join_keys).agg(
            F.count("*").alias("past_calls")
        )
        baseline_lookup = Lookup(materialize(historical_counts), join_keys)
        past_days = max(self._history.select("call_day").distinct().count(), 1)
        past_windows = past_days * (HOUR / self._windows.length)

        call_count = F.col("call_count")
        past_calls = F.coalesce("past_calls", F.lit(0))
        alerts = (
            crime_type_counts(parse_calls(messages, COUNT_COLUMNS), self._windows)
            .filter(call_count >= self._min_calls)
            .withColumn("hour_of_day", F.hour("window_start"))
            .transform(baseline_lookup.label)
            .filter(call_count * past_windows >= past_calls * self._factor)
            .select(
                *WINDOW_COUNT_SCHEMA.names,
                (past_calls / past_windows).alias("expected_count")
            )
        )
        table = self._table
        return for_each_batch(
            alerts, self.job, table.merge, settings, "update", table.holds
        )

    def read(self) -> DataFrame:
        return self._table.read()
