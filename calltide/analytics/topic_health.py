"""Health metrics for an archived topic: schema drift, offset gaps, duplicates, latency and load."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltide.functions.text import has_call_number
from calltide.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    day_of,
    epoch_micros,
    floor_div,
    micros,
    slot_number,
    slot_start,
)
from calltide.operators.joins import null_safe_join
from calltide.operators.json_values import EMPTY
from calltide.operators.ordered import block_id, with_preceding
from calltide.operators.payloads import (
    parse_calls_with_state,
    parse_calls,
    extract_payload_shapes,
)
from calltide.operators.windows import ALLOWED_LATENESS, Windows
from calltide.schemas import CALL_FIELDS, CALL_TIME, CRIME_TYPE, MESSAGE_ID
from calltide.sources.scratch import materialize
from calltide.streaming.runner import TRIGGER_INTERVAL

# Accuracy for percentile_approx on arrival delays; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by arrival day, top-level field and JSON type, and flag declared fields.

    Most payloads share a few shapes, so shapes are aggregated before their fields are exploded.
    """
    dated_df = messages.withColumn("arrival_day", day_of("msg_timestamp"))
    shapes_df = (
        extract_payload_shapes(dated_df, ["arrival_day"])
        .groupBy("arrival_day", "names", "kinds")
        .count()
    )
    later_names = F.slice("names", F.col("position") + 2, F.size("names"))
    return (
        shapes_df.select("*", F.posexplode("names").alias("position", "field_name"))
        .filter(~F.array_contains(later_names, F.col("field_name")))
        .groupBy(
            "arrival_day", "field_name", F.get("kinds", "position").alias("value_kind")
        )
        .agg(F.sum("count").alias("message_count"))
        .withColumn("is_declared", F.col("field_name").isin(*CALL_FIELDS))
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the message timestamps around each gap."""
    lagged_df = with_preceding(
        messages.select(*MESSAGE_ID, "msg_timestamp"),
        keys=["msg_partition"],
        order=["msg_offset"],
        block=block_id("msg_offset"),
        previous=(F.max, F.struct("msg_offset", "msg_timestamp")),
    )
    missing_count = F.col("msg_offset") - F.col("previous.msg_offset") - 1
    return lagged_df.filter(missing_count > 0).select(
        "msg_partition",
        (F.col("previous.msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        F.col("previous.msg_timestamp").alias("time_before"),
        F.col("msg_timestamp").alias("time_after"),
    )


def resent_payloads(messages: DataFrame) -> DataFrame:
    """The first message of each payload that was sent more than once, byte for byte.

    Payloads are compared by their SHA-256 digest, so only that is shuffled.
    """
    hashed_df = messages.withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
    return (
        parse_calls_with_state(
            hashed_df, ["crime_id"], keep=[*MESSAGE_ID, "msg_timestamp", "digest"]
        )
        .filter(F.col("payload_state") != EMPTY)
        .groupBy("digest", "crime_id")
        .agg(
            F.min(F.struct("msg_timestamp", *MESSAGE_ID)).alias("first"),
            F.count("*").alias("copy_count"),
            F.count_distinct("msg_partition").alias("partition_count"),
            F.max("msg_timestamp").alias("last_sent"),
        )
        .filter(F.col("copy_count") > 1)
        .select(
            "first.msg_partition",
            "first.msg_offset",
            "crime_id",
            "copy_count",
            "partition_count",
            F.col("first.msg_timestamp").alias("first_sent"),
            "last_sent",
        )
    )


def late_messages_by_watermark_delay(
    messages: DataFrame,
    delay_minutes: Sequence[int] = (1, 5, 15, 60, 360, 1440),
    trigger_interval: timedelta = TRIGGER_INTERVAL,
    windows: Windows = Windows(),
) -> DataFrame:
    """For each watermark delay, count late messages and those that would miss all their windows.

    A message's watermark is based on the maximum event time seen in earlier trigger intervals.
    """
    arrivals_df = materialize(
        parse_calls(messages, [CALL_TIME], keep=["msg_timestamp"])
        .filter(F.col(CALL_TIME).isNotNull())
        .select(
            slot_number("msg_timestamp", trigger_interval).alias("slot"),
            epoch_micros(CALL_TIME).alias("at"),
        )
    )
    slot_max_df = arrivals_df.groupBy("slot").agg(F.max("at").alias("latest"))
    running_max_df = with_preceding(
        slot_max_df, [], ["slot"], block_id("slot"), frontier=(F.max, F.col("latest"))
    )
    slide_micros = micros(windows.slide)
    last_window_end = floor_div(F.col("at"), slide_micros) * slide_micros + micros(
        windows.length
    )

    def count_late_messages(minutes: int) -> Column:
        watermark = F.col("frontier") - micros(minutes * MINUTE)
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count("*").alias("message_count"),
            F.count_if(F.col("at") < watermark).alias("late_count"),
            F.count_if(last_window_end <= watermark).alias("lost_count"),
        )

    joined_df = null_safe_join(arrivals_df, running_max_df, ["slot"])
    return joined_df.agg(
        F.array(*map(count_late_messages, delay_minutes)).alias("all")
    ).select(F.inline("all"))


def backlog_by_limit(
    messages: DataFrame,
    limits: Sequence[int] = (2, 20, 120, 200),
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """For each batch limit, compute the backlog after each trigger interval that has arrivals.

    The backlog is the cumulative surplus of arrivals over capacity, minus the minimum surplus so
    far. This replaces a sequential recurrence with a running sum and a running minimum.
    """
    slot_counts_df = messages.groupBy(
        slot_number("msg_timestamp", trigger_interval).alias("slot")
    ).agg(F.count("*").alias("arrival_count"))
    running_sum_df = with_preceding(
        slot_counts_df,
        [],
        ["slot"],
        block_id("slot"),
        earlier=(F.sum, F.col("arrival_count")),
    )
    surplus = F.coalesce("earlier", F.lit(0)) - F.col("batch_limit") * F.col("slot")
    per_limit_df = running_sum_df.withColumn(
        "batch_limit", F.explode(F.lit(list(limits)))
    )
    surplus_df = per_limit_df.withColumn("surplus", surplus)
    running_min_df = with_preceding(
        surplus_df,
        ["batch_limit"],
        ["slot"],
        block_id("slot"),
        lowest=(F.min, F.col("surplus")),
    )
    prior_backlog = F.col("surplus") - F.least("lowest", "surplus")
    backlog = F.greatest(
        prior_backlog + F.col("arrival_count") - F.col("batch_limit"), F.lit(0)
    )
    return running_min_df.select(
        "batch_limit",
        slot_start("slot", trigger_interval).alias("slot_start"),
        "arrival_count",
        backlog.alias("backlog"),
    )


def partition_load(
    messages: DataFrame, trigger_interval: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Compute each partition's hourly message count, bytes, traffic share and peak per trigger.

    Each partition is read by one task, so the busiest is the bottleneck. ``trigger_interval``
    should divide an hour evenly; each interval is assigned to the hour in which it starts.
    """
    slot = slot_number("msg_timestamp", trigger_interval).alias("slot")
    payload_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0))
    hour_start = slot_start(
        slot_number(slot_start("slot", trigger_interval), HOUR), HOUR
    )
    hourly_total = F.sum("message_count").over(Window.partitionBy("hour_start"))
    return (
        messages.groupBy("msg_partition", slot)
        .agg(F.count("*").alias("arrivals"), F.sum(payload_bytes).alias("size"))
        .groupBy("msg_partition", hour_start.alias("hour_start"))
        .agg(
            F.sum("arrivals").alias("message_count"),
            F.sum("size").alias("payload_bytes"),
            F.max("arrivals").alias("peak_per_trigger"),
        )
        .withColumn("hour_share", F.col("message_count") / hourly_total)
    )


def restart_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's offsets for replaying all calls from a given hour onwards.

    Offsets are based on event time, because a broker's lookup by message timestamp skips calls
    that were sent early. If a partition has no row for an hour, use its next available hour.
    """
    hour_start = slot_start(slot_number(CALL_TIME, HOUR), HOUR).alias("hour_start")
    hourly_df = (
        parse_calls(messages, [CALL_TIME], keep=MESSAGE_ID)
        .filter(F.col(CALL_TIME).isNotNull())
        .groupBy("msg_partition", hour_start)
        .agg(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.count("*").alias("calls"),
        )
    )
    replay_window = Window.partitionBy("msg_partition").orderBy(F.desc("hour_start"))
    return hourly_df.select(
        "msg_partition",
        "hour_start",
        F.min("first").over(replay_window).alias("start_offset"),
        F.max("last").over(replay_window).alias("end_offset"),
        F.sum("calls").over(replay_window).alias("call_count"),
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles of call-to-arrival latency in seconds, by agency and day."""
    calls_df = parse_calls(messages, ["agency_id", CALL_TIME], keep=["msg_timestamp"])
    delay_micros = epoch_micros("msg_timestamp") - epoch_micros(CALL_TIME)
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        calls_df.filter(F.col(CALL_TIME).isNotNull())
        .withColumn("delay", delay_micros)
        .groupBy("agency_id", day_of("msg_timestamp").alias("arrival_day"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("delay") > micros(ALLOWED_LATENESS)).alias(
                "over_5_minutes"
            ),
            *(
                (estimates[i] / micros(SECOND)).alias(name)
                for i, name in enumerate(quantiles)
            ),
        )
    )


def reconcile(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Count call numbers by day and by whether their versions match in the history and the topic.

    Uses a union and aggregation instead of a join, so hot keys are partially aggregated per task.
    """
    version_cols = ["crime_id", CRIME_TYPE, "disposition", CALL_TIME]
    count_cols = ["history_rows", "message_count"]
    history_df = history.select(
        *version_cols, F.lit(1).alias(count_cols[0]), F.lit(0).alias(count_cols[1])
    )
    topic_df = parse_calls(messages, version_cols).select(
        *version_cols, F.lit(0), F.lit(1)
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    match_status = (
        F.when(F.col("message_count") == 0, "history_only")
        .when(F.col("history_rows") == 0, "topic_only")
        .when(F.col("all_shared"), "same")
        .otherwise("different")
    )
    return (
        history_df.union(topic_df)
        .filter(has_call_number())
        .groupBy(*version_cols)
        .agg(*sum_exprs)
        .groupBy("crime_id")
        .agg(
            F.bool_and(F.least(*count_cols) > 0).alias("all_shared"),
            day_of(F.min(CALL_TIME)).alias("call_day"),
            *sum_exprs,
        )
        .groupBy("call_day", match_status.alias("match_status"))
        .agg(F.count("*").alias("id_count"), *sum_exprs)
    )
