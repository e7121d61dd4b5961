"""Detect producers with fast clocks, whose calls advance the watermark and make others late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.functions.times import (
    HOUR,
    SECOND,
    epoch_micros,
    micros,
    slot_number,
    slot_start,
)
from calltide.operators.joins import null_safe_join
from calltide.operators.ordered import block_id, with_preceding
from calltide.operators.payloads import parse_calls
from calltide.operators.windows import ALLOWED_LATENESS
from calltide.schemas import CALL_TIME, MESSAGE_ID
from calltide.sources.scratch import materialize
from calltide.streaming.runner import TRIGGER_INTERVAL

_AGENCY_HOUR_KEYS = ["agency_id", "hour"]


def _slots_with_skewed_watermark(arrivals: DataFrame) -> DataFrame:
    """Return slots whose watermark was set by a future-dated call, with the prior unskewed max event time."""
    arrival_tiebreakers = (
        F.bitwise_not(name).alias(name) for name in ("sent", *MESSAGE_ID)
    )
    slots = arrivals.groupBy("slot").agg(
        F.max(F.struct("at", *arrival_tiebreakers, *_AGENCY_HOUR_KEYS)).alias("latest"),
        F.max(F.when(F.col("at") <= F.col("sent"), F.col("at"))).alias("latest_sound"),
    )
    running_aggs = {
        "leader": (F.max, F.col("latest")),
        "sound_at": (F.max, F.col("latest_sound")),
    }
    with_prior_max = with_preceding(
        slots, [], ["slot"], block_id("slot"), **running_aggs
    )
    return with_prior_max.filter(F.col("leader.at") > F.col("leader.sent")).select(
        "slot", *running_aggs
    )


def clock_skew_by_agency(
    messages: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Summarize future-dated calls and the messages they made late, per agency and hour.

    A call is future-dated if its event time is after its send time. A message is late if it is
    more than ``lateness`` behind the latest call from earlier trigger intervals. It is attributed
    to that call if it would have been on time without any future-dated calls.
    """
    parsed = parse_calls(
        messages, ["agency_id", CALL_TIME], keep=[*MESSAGE_ID, "msg_timestamp"]
    )
    arrivals = materialize(
        parsed.filter(F.col(CALL_TIME).isNotNull()).select(
            *MESSAGE_ID,
            "agency_id",
            epoch_micros(CALL_TIME).alias("at"),
            epoch_micros("msg_timestamp").alias("sent"),
            slot_number("msg_timestamp", trigger_interval).alias("slot"),
            slot_number("msg_timestamp", HOUR).alias("hour"),
        )
    )

    def is_late(max_time_col: str) -> Column:
        return (F.col("at") < F.col(max_time_col) - micros(lateness)).eqNullSafe(True)

    in_skewed_slots = null_safe_join(
        arrivals.select("slot", "at"), _slots_with_skewed_watermark(arrivals), ["slot"]
    )
    late_from_skew = in_skewed_slots.filter(
        is_late("leader.at") & ~is_late("sound_at")
    ).select("leader.*")
    skew_micros = (F.col("at") - F.col("sent")).alias("ahead")
    return (
        arrivals.filter(skew_micros > 0)
        .select(*_AGENCY_HOUR_KEYS, skew_micros)
        .unionByName(
            late_from_skew.select(*_AGENCY_HOUR_KEYS), allowMissingColumns=True
        )
        .groupBy("agency_id", slot_start("hour", HOUR).alias("hour_start"))
        .agg(
            F.count("ahead").alias("early_count"),
            (F.max("ahead") / micros(SECOND)).alias("max_ahead_seconds"),
            F.count_if(F.isnull("ahead")).alias("made_late_count"),
        )
    )
