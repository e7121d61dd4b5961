"""Forecast hourly call counts per agency for the next week.

The latest observed week's volume is distributed using an hourly profile fitted on all past weeks.
Each hour's share starts from a Poisson model with weekday and time-of-day factors, and moves towards
that hour's observed counts as data accumulates. Outlier spikes are capped first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltide.functions.times import HOUR, floor_div, slot_number, slot_start
from calltide.models.holdout import first_test_day
from calltide.schemas import CALL_TIME
from calltide.sources.scratch import materialize

WEEK_HOURS = 168

# Counts are capped at this many Poisson standard deviations above their hour-of-week median.
_BURST_DEVIATIONS = 4

# Prior weight, in calls, of the weekday and time-of-day model relative to an hour's observed counts.
_MODEL_WEIGHT = 200


def _hour_of_week() -> Column:
    return F.pmod("hour", F.lit(WEEK_HOURS)).alias("hour_of_week")


def _weekday(hour_column: str) -> Column:
    return F.pmod(floor_div(F.col(hour_column), 24), F.lit(7))


def hourly_counts(calls: DataFrame, origin_day: int) -> DataFrame:
    """Count calls per agency and ``hour``, where hour 0 is the start of epoch day ``origin_day``."""
    hour = slot_number(CALL_TIME, HOUR) - origin_day * 24
    return calls.groupBy("agency_id", hour.alias("hour")).agg(
        F.count("*").alias("calls")
    )


def _trimmed_weeks(history: DataFrame) -> DataFrame:
    """Aggregate the history into 168 hour-of-week rows per agency, capping outliers.

    Each row has the number of ``weeks`` observed, total ``calls`` and last week's count (``recent``).
    """
    hours = F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))
    hour_grid = (
        history.select("agency_id").distinct().withColumn("hour", F.explode(hours))
    )
    hourly_stats = (
        history.unionByName(hour_grid, allowMissingColumns=True)
        .groupBy("agency_id", _hour_of_week())
        .agg(
            F.sort_array(F.collect_list("calls"), asc=False).alias("one_per_week"),
            F.sum(F.when(F.col("hour") >= -WEEK_HOURS, F.col("calls"))).alias("recent"),
        )
        .withColumn("weekday", _weekday("hour_of_week"))
    )
    # Treat days with no calls for any agency as missing data rather than zero counts.
    weeks_by_weekday = history.groupBy(_weekday("hour").alias("weekday")).agg(
        F.count_distinct(floor_div(F.col("hour"), 24)).alias("weeks")
    )
    median = F.coalesce(
        F.get("one_per_week", floor_div(F.col("weeks"), 2).cast("int")), F.lit(0)
    )
    cap = median + _BURST_DEVIATIONS * F.sqrt(median + 1)
    capped_total = F.aggregate(
        "one_per_week", F.lit(0.0), lambda acc, n: acc + F.least(n, cap)
    )
    return (
        hourly_stats.join(F.broadcast(weeks_by_weekday), "weekday", "left")
        .fillna({"weeks": 0, "recent": 0})
        .select(
            "agency_id",
            "hour_of_week",
            "weekday",
            "weeks",
            capped_total.alias("calls"),
            F.least("recent", cap).alias("recent"),
        )
    )


def forecast_week(history: DataFrame) -> DataFrame:
    """Return ``forecast_count`` per agency for hours 0 to 167, from hourly counts before hour 0."""

    def sum_over(value: Column | str, *keys: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("agency_id", *keys))

    def mean_over(*keys: Column | str) -> Column:
        return F.try_divide(sum_over("calls", *keys), sum_over("weeks", *keys))

    weekday_factor = F.coalesce(mean_over("weekday") / mean_over(), F.lit(1))
    expected = mean_over(F.pmod("hour_of_week", F.lit(24))) * weekday_factor
    estimates = (
        _trimmed_weeks(history)
        .repartition("agency_id")
        .withColumn("expected", expected)
    )
    expected_total = F.col("expected") * F.col("weeks")
    adjustment = (_MODEL_WEIGHT + F.col("calls")) / (_MODEL_WEIGHT + expected_total)
    profile = estimates.withColumn("shape", F.col("expected") * adjustment)
    volume_scale = sum_over("recent") / sum_over(
        F.when(F.col("weeks") > 0, F.col("shape"))
    )
    return profile.select(
        "agency_id",
        F.col("hour_of_week").alias("hour"),
        (F.col("shape") * volume_scale).alias("forecast_count"),
    )


def backtest_latest_week(calls: DataFrame) -> DataFrame:
    """Forecast the latest week from earlier calls and join the actual and previous-week counts."""
    valid_calls = calls.filter(
        F.col(CALL_TIME).isNotNull() & F.col("agency_id").isNotNull()
    )
    origin_day = first_test_day(valid_calls)
    counts = materialize(hourly_counts(valid_calls, origin_day))
    is_past = F.col("hour") < 0
    observed_counts = (
        counts.filter(F.col("hour") >= -WEEK_HOURS)
        .groupBy("agency_id", _hour_of_week().alias("hour"))
        .agg(
            F.sum(F.when(~is_past, F.col("calls"))).alias("actual_count"),
            F.sum(F.when(is_past, F.col("calls"))).alias("week_before_count"),
        )
    )
    return (
        forecast_week(counts.filter(is_past))
        .join(observed_counts, ["agency_id", "hour"], "left")
        .fillna({"actual_count": 0, "week_before_count": 0})
        .select(
            "agency_id",
            slot_start(F.col("hour") + origin_day * 24, HOUR).alias("hour_start"),
            "actual_count",
            "week_before_count",
            "forecast_count",
        )
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and previous-week baseline."""
    actual = F.col("actual_count")
    return backtest.agg(
        F.sum(F.pow(F.col("forecast_count") - actual, 2)).alias("forecast_error"),
        F.sum(F.pow(F.col("week_before_count") - actual, 2)).alias("week_before_error"),
    )
