"""Call counts by crime type and time.

Every analysis starts with a map-side partial aggregation. Downstream window functions see one
row per crime type and day, hour or time window, so a hot crime type does not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltide.functions.text import has_call_number
from calltide.functions.times import DAY, HOUR, day_of, epoch_micros, micros, slot_start
from calltide.operators.joins import Lookup, null_safe_join
from calltide.operators.ordered import (
    most_frequent,
    quantile_candidate,
    top_n_per_group,
)
from calltide.operators.windows import (
    WINDOW_COLUMNS,
    Windows,
    assign_windows,
    count_by_window,
)
from calltide.schemas import CALL_TIME, CRIME_TYPE

COUNT_COLUMNS = [CRIME_TYPE, CALL_TIME]
OUTCOME_KEYS = [CRIME_TYPE, "disposition"]


def windowed_calls(calls: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return each call's crime type, disposition and time, once per window that contains it."""
    return assign_windows(calls.select(*OUTCOME_KEYS, CALL_TIME), windows)


def crime_type_counts(calls: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Count calls by crime type and window in a batch or streaming DataFrame."""
    return count_by_window(calls, [CRIME_TYPE], windows)


def labelled_counts(
    calls: DataFrame, codes: Lookup, windows: Windows = Windows()
) -> DataFrame:
    """Count calls by crime type, disposition and window, and add the disposition description."""
    return codes.label(count_by_window(calls, OUTCOME_KEYS, windows))


def top_crime_types(
    calls: DataFrame, limit: int = 3, windows: Windows = Windows()
) -> DataFrame:
    """Return the top crime types per window, with their share of its calls that have a crime type."""
    counts = crime_type_counts(calls.filter(F.col(CRIME_TYPE).isNotNull()), windows)
    totals = counts.groupBy(*WINDOW_COLUMNS).agg(
        F.sum("call_count").alias("window_calls")
    )
    top = top_n_per_group(
        counts, WINDOW_COLUMNS, [F.desc("call_count"), CRIME_TYPE], limit, "type_rank"
    )
    share = F.col("call_count") / F.col("window_calls")
    return null_safe_join(top, totals, WINDOW_COLUMNS).select(
        *WINDOW_COLUMNS,
        "type_rank",
        CRIME_TYPE,
        "call_count",
        share.alias("window_share"),
    )


def daily_peak_windows(calls: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return the busiest window per crime type and window start day. Ties go to the earliest."""
    return (
        crime_type_counts(calls, windows)
        .withColumn("bounds", F.struct(*WINDOW_COLUMNS))
        .groupBy(CRIME_TYPE, day_of("window_start").alias("window_day"))
        .agg(
            most_frequent("bounds", "call_count").alias("peak"),
            F.max("call_count").alias("call_count"),
            F.count("*").alias("active_windows"),
        )
        .select(CRIME_TYPE, "window_day", "peak.*", "call_count", "active_windows")
    )


def subtotals(calls: DataFrame) -> DataFrame:
    """Roll up counts of rows and distinct call numbers by day, city and crime type.

    ``detail_level`` is the number of grouping columns, which distinguishes subtotals from null keys.
    """
    rollup_cols = ["call_day", "city", CRIME_TYPE]
    call_number = F.when(has_call_number(), F.col("crime_id"))
    return (
        calls.withColumn("call_day", day_of(CALL_TIME))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.count("*").alias("call_count"),
            F.count_distinct(call_number).alias("distinct_calls"),
        )
        .select("detail_level", *rollup_cols, "call_count", "distinct_calls")
    )


def filter_timed_calls(calls: DataFrame) -> DataFrame:
    """Keep calls with a non-null call time and add ``call_day`` and ``hour_of_day``."""
    return calls.filter(F.col(CALL_TIME).isNotNull()).withColumns(
        {"call_day": day_of(CALL_TIME), "hour_of_day": F.hour(CALL_TIME)}
    )


def weekly_profile(calls: DataFrame) -> DataFrame:
    """Count calls by crime type, weekday and hour, with the share of the type and the daily mean."""
    timed_calls = filter_timed_calls(calls).withColumn(
        "iso_weekday", F.weekday("call_day") + 1
    )
    keys = [CRIME_TYPE, "iso_weekday", "hour_of_day"]
    counts = timed_calls.groupBy(*keys).agg(F.count("*").alias("call_count"))
    days_per_weekday = timed_calls.groupBy("iso_weekday").agg(
        F.count_distinct("call_day").alias("days")
    )
    type_total = F.sum("call_count").over(Window.partitionBy(CRIME_TYPE))
    return counts.join(F.broadcast(days_per_weekday), "iso_weekday").select(
        *keys,
        "call_count",
        (F.col("call_count") / type_total).alias("type_share"),
        (F.col("call_count") / F.col("days")).alias("calls_per_day"),
    )


def dense_hourly_counts(calls: DataFrame) -> DataFrame:
    """Return 24 zero-filled hourly counts and running totals for each crime type and day with calls."""
    cumulative_counts = [F.count_if(F.col("hour_of_day") <= hour) for hour in range(24)]
    daily = (
        filter_timed_calls(calls)
        .groupBy(CRIME_TYPE, "call_day")
        .agg(F.array(*cumulative_counts).alias("totals"))
    )
    hourly = daily.select(
        "*", F.posexplode("totals").alias("hour", "day_running_count")
    )
    previous_total = F.coalesce(F.get("totals", F.col("hour") - 1), F.lit(0))
    return hourly.select(
        CRIME_TYPE,
        slot_start(F.unix_date("call_day") * 24 + F.col("hour"), HOUR).alias(
            "hour_start"
        ),
        (F.col("day_running_count") - previous_total).alias("call_count"),
        "day_running_count",
    )


def daily_trend(calls: DataFrame) -> DataFrame:
    """Return daily call counts per crime type, with the rolling week-over-week change."""
    daily_counts = (
        filter_timed_calls(calls)
        .groupBy(CRIME_TYPE, "call_day")
        .agg(F.count("*").alias("call_count"))
    )
    by_day = Window.partitionBy(CRIME_TYPE).orderBy(F.unix_date("call_day"))
    last_week = F.sum("call_count").over(by_day.rangeBetween(-6, 0))
    prior_week = F.coalesce(
        F.sum("call_count").over(by_day.rangeBetween(-13, -7)), F.lit(0)
    )
    rolling_counts = daily_counts.withColumns(
        {"last_week_count": last_week, "prior_week_count": prior_week}
    )
    change = F.col("last_week_count") - F.col("prior_week_count")
    return rolling_counts.withColumn(
        "relative_change", F.try_divide(change, F.col("prior_week_count"))
    )


def surge_windows(
    calls: DataFrame, min_calls: int = 5, factor: int = 10, windows: Windows = Windows()
) -> DataFrame:
    """Find windows where a crime type reaches ``min_calls`` and ``factor`` times its prior 24-hour mean.

    Each call falls in the first slide of exactly one window, so first-slide counts can be summed
    over any range without double counting.
    """
    in_first_slide = F.col(CALL_TIME) < F.col("window_start") + F.lit(windows.slide)
    counts = count_by_window(
        calls, [CRIME_TYPE], windows, F.count_if(in_first_slide).alias("fresh")
    )
    by_start = Window.partitionBy(CRIME_TYPE).orderBy("start")
    running_total, running_total_day_ago = (
        F.coalesce(
            F.sum("fresh").over(
                by_start.rangeBetween(Window.unboundedPreceding, -offset - 1)
            ),
            F.lit(0),
        )
        for offset in (0, micros(DAY))
    )
    call_count = F.col("call_count")
    prior_day_count = F.col("prior_day_count")
    meets_threshold = call_count * (DAY / windows.length) >= prior_day_count * factor
    return (
        counts.withColumn("start", epoch_micros("window_start"))
        .withColumn("prior_day_count", running_total - running_total_day_ago)
        .filter((call_count >= min_calls) & meets_threshold)
        .select(CRIME_TYPE, *WINDOW_COLUMNS, "call_count", "prior_day_count")
    )


def reporting_delays(calls: DataFrame) -> DataFrame:
    """Summarize the days from offense to report per crime type, excluding negative delays."""
    delay, weight = F.col("delay"), F.col("count")
    histogram = (
        calls.withColumn("delay", F.datediff("report_date", "offense_date"))
        .filter(delay >= 0)
        .groupBy(CRIME_TYPE, "delay")
        .count()
    )
    same_day_count = F.when(delay == 0, weight).otherwise(0)
    return (
        histogram.withColumn(
            "slow", quantile_candidate([CRIME_TYPE], "delay", "count", 90)
        )
        .groupBy(CRIME_TYPE)
        .agg(
            F.sum(weight).alias("call_count"),
            (F.sum(same_day_count) / F.sum(weight)).alias("same_day_share"),
            (F.sum(delay * weight) / F.sum(weight)).alias("mean_delay_days"),
            F.min("slow").alias("p90_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )
