"""Detect calls that likely report the same event as another call made minutes earlier.

A match is an earlier call within the horizon that has the same crime type, city and address but a
different call number. To avoid pairwise comparisons, time is bucketed into slots of one horizon,
and a sweep-line pass over each slot's distinct timestamps computes the matches for all calls.
"""

from datetime import timedelta
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.functions.text import is_filled
from calltide.functions.times import SECOND, epoch_micros, floor_div, micros
from calltide.operators.joins import null_safe_join
from calltide.operators.ordered import top_n_per_group, with_preceding
from calltide.operators.skew import is_hot_key
from calltide.schemas import CALL_TIME, CRIME_TYPE, LOCATION_KEY

MATCH_HORIZON = timedelta(minutes=10)
EVENT_KEYS = [CRIME_TYPE, *LOCATION_KEY]

_EVENT_SLOT_KEYS = [*EVENT_KEYS, "slot"]


def comparable_calls(calls: DataFrame) -> DataFrame:
    """Keep calls that have a call time, call number, crime type, city and address."""
    has_required_fields = reduce(and_, map(is_filled, ["crime_id", *EVENT_KEYS]))
    return calls.filter(has_required_fields & F.col(CALL_TIME).isNotNull())


def _replicate_to_next_slot(calls: DataFrame) -> DataFrame:
    """Emit each call in its own slot and the next, since it can match calls in either."""
    replicated = calls.withColumn("shift", F.explode(F.lit([0, 1])))
    return replicated.withColumn("slot", F.col("slot") + F.col("shift"))


def _presence_intervals(calls: DataFrame, slot_width: int) -> DataFrame:
    """Return when each call number is within the horizon in a slot: up to ``until`` and past ``after``."""
    until = F.max(F.when(F.col("shift") == 1, F.col("at") + slot_width))
    first_call_at = F.min(F.when(F.col("shift") == 0, F.col("at")))
    after = F.when(first_call_at.isNotNull(), F.greatest(first_call_at, until))
    by_call_number = _replicate_to_next_slot(calls).groupBy(
        *_EVENT_SLOT_KEYS, "crime_id"
    )
    return by_call_number.agg(until.alias("until"), after.alias("after"))


def _presence_count_deltas(presence: DataFrame, slot_width: int) -> DataFrame:
    """Return the changes in the count of active call numbers, going backwards from each slot's end."""

    def build_delta(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("step"))

    slot_end = F.when(F.col("after").isNotNull(), (F.col("slot") + 1) * slot_width)
    deltas = F.array(
        build_delta(slot_end, 1),
        build_delta(F.col("after"), -1),
        build_delta(F.col("until"), 1),
    )
    return presence.select(*_EVENT_SLOT_KEYS, F.inline(deltas)).filter(
        F.col("at").isNotNull()
    )


def _match_candidates(calls: DataFrame, slot_width: int) -> DataFrame:
    """Return first-match candidates, each positioned at the last timestamp it can match.

    A call excludes only its own call number, so the two smallest per timestamp are sufficient.
    """
    distinct_calls = calls.select(*_EVENT_SLOT_KEYS, "at", "crime_id").distinct()
    candidates = top_n_per_group(
        distinct_calls, [*_EVENT_SLOT_KEYS, "at"], ["crime_id"], 2, "rank"
    )
    return _replicate_to_next_slot(candidates).select(
        *_EVENT_SLOT_KEYS,
        F.struct("at", "crime_id").alias("candidate"),
        (F.col("at") + slot_width).alias("at"),
        (-F.col("rank")).alias("turn"),
    )


def _sweep(calls: DataFrame, presence: DataFrame, slot_width: int) -> DataFrame:
    """Return the count of active call numbers and the earliest two at each call timestamp.

    The sweep runs backwards in time, so each candidate replaces the previous one as the earliest.
    Slots for hot event keys are split into one-second blocks and processed in parallel.
    """
    query_points = calls.select(*_EVENT_SLOT_KEYS, "at", F.lit(True).alias("asked"))
    timeline = (
        query_points.unionByName(
            _presence_count_deltas(presence, slot_width), allowMissingColumns=True
        )
        .groupBy(*_EVENT_SLOT_KEYS, "at")
        .agg(
            F.max("asked").alias("asked"),
            F.sum("step").alias("step"),
            F.lit(0).alias("turn"),
        )
        .unionByName(_match_candidates(calls, slot_width), allowMissingColumns=True)
        .withColumn("back", -F.col("at"))
    )
    block = F.when(
        is_hot_key(calls, EVENT_KEYS), floor_div(F.col("back"), micros(SECOND))
    )
    sweep = partial(
        with_preceding, keys=_EVENT_SLOT_KEYS, order=["back", "turn"], block=block
    )
    first_pass = sweep(
        timeline, earliest=(F.min, F.col("candidate")), steps=(F.sum, F.col("step"))
    )
    number_differs = F.col("earliest.crime_id") != F.col("candidate.crime_id")
    active_count = F.zeroifnull("steps") + F.zeroifnull("step")
    return (
        sweep(
            first_pass, next_earliest=(F.min, F.when(number_differs, F.col("earliest")))
        )
        .filter(F.col("asked") & (active_count > 0))
        .select(
            *_EVENT_SLOT_KEYS,
            "at",
            active_count.alias("present"),
            "earliest",
            "next_earliest",
        )
    )


def repeat_matches(calls: DataFrame, horizon: timedelta = MATCH_HORIZON) -> DataFrame:
    """Return the comparable ``calls`` that have a match, with ``match_count`` and ``first_match``.

    ``match_count`` counts distinct call numbers. ``first_match`` is a struct of the earliest match's
    time ``at``, in epoch microseconds, and its ``crime_id``. Ties go to the smallest call number.
    """
    slot_width = micros(horizon)
    timed_calls = calls.withColumn("at", epoch_micros(CALL_TIME))
    slotted = timed_calls.withColumn("slot", floor_div(F.col("at"), slot_width))
    presence = _presence_intervals(slotted, slot_width)
    with_candidates = null_safe_join(
        slotted, _sweep(slotted, presence, slot_width), [*_EVENT_SLOT_KEYS, "at"]
    )
    includes_self = (F.col("at") <= F.col("until")) | (F.col("at") > F.col("after"))
    earliest_is_self = F.col("earliest.crime_id") == F.col("crime_id")
    first_match = F.when(earliest_is_self, F.col("next_earliest")).otherwise(
        F.col("earliest")
    )
    return (
        null_safe_join(with_candidates, presence, [*_EVENT_SLOT_KEYS, "crime_id"])
        .select(
            *calls.columns,
            (F.col("present") - F.when(includes_self, 1).otherwise(0)).alias(
                "match_count"
            ),
            first_match.alias("first_match"),
        )
        .filter(F.col("match_count") > 0)
    )
