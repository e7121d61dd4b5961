"""Location analyses: hotspots, repeat calls, follow-up calls and distinct location counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.functions.text import address_key, trim_and_lower, is_filled
from calltide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    day_of,
    epoch_micros,
    floor_div,
    micros,
)
from calltide.operators.joins import null_safe_join
from calltide.operators.neighbours import filter_rows_with_neighbours
from calltide.operators.ordered import (
    most_frequent,
    exact_quantile,
    top_n_per_group,
    with_preceding,
)
from calltide.operators.skew import is_hot_key
from calltide.schemas import CALL_TIME, CRIME_TYPE, LOCATION_KEY
from calltide.session import get_hot_key_threshold, state_partitions
from calltide.sources.scratch import materialize

# 2^14 registers use at most 16 kB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_located_calls(calls: DataFrame) -> DataFrame:
    """Keep calls that have both an address and a call time. The city may be null."""
    return calls.filter(is_filled("address") & F.col(CALL_TIME).isNotNull())


def hotspots(calls: DataFrame, limit: int = 10) -> DataFrame:
    """Return the busiest addresses per city, normalizing case and cross-street notation."""
    keys = ["city_key", "address_key"]
    normalized = calls.filter(is_filled("city") & is_filled("address")).select(
        trim_and_lower(F.col("city")).alias("city_key"),
        address_key(F.col("address")).alias("address_key"),
        day_of(CALL_TIME).alias("call_day"),
        CRIME_TYPE,
    )
    counts = normalized.groupBy(*keys).agg(F.count("*").alias("call_count"))
    order = [F.desc("call_count"), "address_key"]
    top = materialize(
        top_n_per_group(counts, ["city_key"], order, limit, "address_rank")
    )
    ranking_cols = ["city_key", "address_rank", "address_key", "call_count"]
    by_day = [*ranking_cols, "call_day"]
    by_type = [*ranking_cols, CRIME_TYPE]
    details = (
        null_safe_join(normalized, top, keys)
        .groupingSets([by_day, by_type], *by_day, CRIME_TYPE)
        .count()
    )
    # Null crime types get zero weight, so they are selected only if there is no other type.
    type_weight = F.when(F.col(CRIME_TYPE).isNotNull(), F.col("count")).otherwise(0)
    return (
        details.withColumn("typed_calls", type_weight)
        .groupBy(*ranking_cols)
        .agg(
            F.count("call_day").alias("active_days"),
            most_frequent(CRIME_TYPE, "typed_calls").alias("top_crime_type"),
        )
    )


def _count_calls_by_gap(calls: DataFrame) -> DataFrame:
    """Return call counts with their crime type and microseconds since the location's previous call time.

    To limit skew, hot locations are pre-aggregated by timestamp and processed in one-minute blocks.
    """
    events = filter_located_calls(calls).select(
        *LOCATION_KEY, CRIME_TYPE, epoch_micros(CALL_TIME).alias("at")
    )
    is_hot = is_hot_key(events, LOCATION_KEY)
    hot_counts = (
        events.filter(is_hot).groupBy(*events.columns).agg(F.count("*").alias("calls"))
    )
    weighted_events = (
        events.filter(~is_hot).withColumn("calls", F.lit(1)).union(hot_counts)
    )
    block = F.when(is_hot, floor_div(F.col("at"), micros(MINUTE)))
    with_previous = with_preceding(
        weighted_events, LOCATION_KEY, "at", block, previous=(F.max, F.col("at"))
    )
    return with_previous.select(
        CRIME_TYPE, "calls", (F.col("at") - F.col("previous")).alias("gap")
    )


def repeat_rates(calls: DataFrame) -> DataFrame:
    """Summarize the time since the previous call at the same location, per crime type."""
    gaps = materialize(_count_calls_by_gap(calls))

    def count_within(max_gap: timedelta) -> Column:
        return F.sum(
            F.when(F.col("gap") <= micros(max_gap), F.col("calls")).otherwise(0)
        )

    rates = gaps.groupBy(CRIME_TYPE).agg(
        F.sum("calls").alias("call_count"),
        count_within(10 * MINUTE).alias("within_10_minutes"),
        count_within(HOUR).alias("within_1_hour"),
        count_within(DAY).alias("within_1_day"),
    )
    medians = exact_quantile(gaps, [CRIME_TYPE], "gap", "calls", percent=50).select(
        CRIME_TYPE, (F.col("gap") / micros(SECOND)).alias("median_gap_seconds")
    )
    return null_safe_join(rates, medians, [CRIME_TYPE], "left")


def follow_ups(calls: DataFrame, horizon: timedelta = HOUR) -> DataFrame:
    """For each pair of crime types, count calls of one followed by the other at the same location.

    To avoid a self-join on calls, time is bucketed into slots of length ``horizon``. At a given
    location, a type follows every call in a slot except those in one idle interval, which runs from
    its last call in the slot to one horizon before its first call in the next. One summary per type
    and slot is therefore enough to detect when all or none of another type's calls are followed.
    Partial overlaps are resolved with running counts at the two ends of the idle interval.
    """
    slot_width = micros(horizon)
    cell_keys = [*LOCATION_KEY, "slot"]
    calls_with_type = filter_located_calls(calls).filter(F.col(CRIME_TYPE).isNotNull())
    slotted = calls_with_type.select(
        *LOCATION_KEY,
        F.col(CRIME_TYPE).alias("first_type"),
        epoch_micros(CALL_TIME).alias("at")
    ).withColumn("slot", floor_div(F.col("at"), slot_width))
    events = materialize(filter_rows_with_neighbours(slotted, LOCATION_KEY))
    summaries = materialize(
        events.groupBy(*cell_keys, "first_type").agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.count("*").alias("calls"),
        )
    )
    pairs = _pair_within_cells(
        summaries, _idle_intervals(summaries, slot_width), cell_keys
    ).filter(
        (F.col("first") < F.col("lull_from")) | (F.col("last") >= F.col("lull_to"))
    )
    overlaps = F.greatest("first", "lull_from") < F.least(F.col("last") + 1, "lull_to")
    idle_interval = F.when(
        overlaps, F.struct(*cell_keys, "lull_from", "lull_to")
    ).alias("lull")
    type_cols = ["first_type", "next_type"]
    pairs = materialize(
        pairs.groupBy(*type_cols, idle_interval).agg(F.sum("calls").alias("calls"))
    )
    partial_overlaps = pairs.filter(F.col("lull").isNotNull()).select(
        *type_cols, "lull.*"
    )
    idle_counts = _count_calls_in_idle_intervals(
        events, partial_overlaps, [*cell_keys, "first_type"]
    )
    followed = (
        pairs.select(*type_cols, "calls")
        .unionByName(idle_counts.withColumn("calls", -F.col("calls")))
        .groupBy(*type_cols)
        .agg(F.sum("calls").alias("followed_count"))
    )
    totals = slotted.groupBy("first_type").agg(F.count("*").alias("first_type_count"))
    share = F.col("followed_count") / F.col("first_type_count")
    return null_safe_join(followed, totals, ["first_type"]).withColumn(
        "followed_share", share
    )


def _pair_within_cells(
    summaries: DataFrame, idle_intervals: DataFrame, cell: list[str]
) -> DataFrame:
    """Join each crime type's summary to every idle interval in its cell (location and slot).

    The pair count is quadratic in a cell's crime types, so hot cells are salted: their summaries
    are spread across several tasks, and their idle intervals are replicated to each.
    """
    spark = summaries.sparkSession
    type_count = F.count("*")
    num_salts = F.least(
        F.ceil(type_count * type_count / get_hot_key_threshold(spark)), type_count
    ).alias("shares")
    hot_cells = materialize(
        summaries.groupBy(*cell).agg(num_salts).filter(F.col("shares") > 1)
    )
    num_salts = F.coalesce("shares", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = null_safe_join(df, hot_cells, cell, "left").withColumn("share", salt)
        with_join_key = salted.select(
            *df.columns, F.struct(*cell, "share").alias("task")
        )
        return with_join_key.repartition(state_partitions(spark), "task")

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    hash_salt = F.pmod(F.xxhash64("first_type"), num_salts)
    return salt_and_repartition(summaries, hash_salt).join(
        salt_and_repartition(idle_intervals, all_salts).drop(*cell), "task"
    )


def _idle_intervals(summaries: DataFrame, slot_width: int) -> DataFrame:
    """Return the half-open interval in which ``next_type`` follows no call, per location and slot."""
    slot = F.col("slot")

    def build_interval(slot_index: Column, start: Column, end: Column) -> Column:
        return F.struct(
            slot_index.alias("slot"), start.alias("lull_from"), end.alias("lull_to")
        )

    current_interval = build_interval(slot, F.col("last"), (slot + 1) * slot_width)
    previous_interval = build_interval(
        slot - 1, (slot - 1) * slot_width, F.col("first") - slot_width
    )
    return (
        summaries.select(
            *LOCATION_KEY,
            F.col("first_type").alias("next_type"),
            F.inline(F.array(current_interval, previous_interval))
        )
        .groupBy(*LOCATION_KEY, "slot", "next_type")
        .agg(F.max("lull_from").alias("lull_from"), F.min("lull_to").alias("lull_to"))
    )


def _count_calls_in_idle_intervals(
    events: DataFrame, idle_intervals: DataFrame, keys: list[str]
) -> DataFrame:
    """Return signed running counts at each idle interval's endpoints, which sum to its call count."""
    endpoints = F.array(
        F.struct(F.col("lull_from").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.col("lull_to").alias("at"), F.lit(1).alias("sign")),
    )
    query_points = idle_intervals.select(*keys, "next_type", F.inline(endpoints))
    matching_events = null_safe_join(
        events, idle_intervals.select(*keys).distinct(), keys, "semi"
    )
    counts_by_time = matching_events.groupBy(*keys, "at").count()
    block = F.when(is_hot_key(events, keys), floor_div(F.col("at"), micros(SECOND)))
    timeline = counts_by_time.unionByName(query_points, allowMissingColumns=True)
    return (
        with_preceding(timeline, keys, "at", block, before=(F.sum, F.col("count")))
        .select(
            "first_type", "next_type", (F.col("before") * F.col("sign")).alias("calls")
        )
        .filter(F.col("calls").isNotNull())
    )


def daily_place_sketches(calls: DataFrame) -> DataFrame:
    """Return the call count and a HyperLogLog sketch of locations per crime type and day."""
    return (
        filter_located_calls(calls)
        .groupBy(CRIME_TYPE, day_of(CALL_TIME).alias("call_day"))
        .agg(
            F.count("*").alias("call_count"),
            F.hll_sketch_agg(F.xxhash64(*LOCATION_KEY), _HLL_LG_CONFIG_K).alias(
                "places"
            ),
        )
    )


def distinct_place_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per daily sketch, plus a total per crime type with a null day."""
    merged_sketches = sketches.groupBy(CRIME_TYPE).agg(
        F.sum("call_count").alias("call_count"),
        F.hll_union_agg("places").alias("places"),
    )
    estimate = F.least(F.hll_sketch_estimate("places"), "call_count")
    return sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        CRIME_TYPE, "call_day", "call_count", estimate.alias("place_estimate")
    )
