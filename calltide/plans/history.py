"""Reports on the call history: counts over time, outcomes and locations."""

from pyspark.sql import DataFrame, SparkSession

from calltide.analytics import counts, outcomes, places
from calltide.analytics.incidents import assign_incidents
from calltide.plans.workspace import radio_codes
from calltide.schemas import CODE_SCHEMA
from calltide.sources.code_lists import parse_code_entries
from calltide.sources.json_files import explode_json_files
from calltide.sources.scratch import save, create_scratch_folder
from calltide.sources.tables import read_calls, read_table


def assign_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each call to its two sliding windows, keeping its crime type, disposition and time."""
    return counts.windowed_calls(read_calls(spark, data_dir))


def history_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical calls by crime type and sliding window."""
    return counts.crime_type_counts(read_calls(spark, data_dir))


def history_labelled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical calls by crime type, disposition and window, with code descriptions."""
    return counts.labelled_counts(
        read_calls(spark, data_dir), radio_codes(spark, data_dir)
    )


def top_crime_types_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reported crime types in each sliding window."""
    return counts.top_crime_types(read_calls(spark, data_dir))


def peak_window_per_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the window with the most calls for each crime type and day."""
    return counts.daily_peak_windows(read_calls(spark, data_dir))


def call_count_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up call counts by day, city and crime type, with subtotals and a grand total."""
    return counts.subtotals(read_calls(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crime type's calls by weekday and hour, for shift planning."""
    return counts.weekly_profile(read_calls(spark, data_dir))


def zero_filled_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled hourly counts and daily running totals per crime type, for charts."""
    return counts.dense_hourly_counts(read_calls(spark, data_dir))


def daily_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily call counts per crime type, with the rolling week-over-week change."""
    return counts.daily_trend(read_calls(spark, data_dir))


def call_surge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a crime type's call rate far exceeds that of the previous 24 hours."""
    return counts.surge_windows(read_calls(spark, data_dir))


def outcome_shares_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crime type's outcome distribution with that of all calls."""
    return outcomes.outcome_shares(
        read_calls(spark, data_dir), radio_codes(spark, data_dir)
    )


def outcomes_as_of_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily outcomes using each code's description as of the call time."""
    amendments = parse_code_entries(
        explode_json_files(read_table(spark, data_dir, "code_files")), CODE_SCHEMA
    )
    codes = read_table(spark, data_dir, "radio_codes")
    return outcomes.daily_outcomes_as_described(
        read_calls(spark, data_dir), codes, amendments
    )


def reporting_delay_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in days between an offense and its report, per crime type."""
    return counts.reporting_delays(read_calls(spark, data_dir))


def address_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's top ten addresses by call count, with their most frequent crime type."""
    return places.hotspots(read_calls(spark, data_dir))


def repeat_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon repeat calls occur at the same address, per crime type."""
    return places.repeat_rates(read_calls(spark, data_dir))


def follow_up_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crime type pairs where one follows the other at the same address within an hour."""
    return places.follow_ups(read_calls(spark, data_dir))


def approx_distinct_places(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Estimate each crime type's distinct addresses, by day and overall, from stored sketches."""
    output_dir = keep or create_scratch_folder(spark)
    sketches = places.daily_place_sketches(read_calls(spark, data_dir))
    return places.distinct_place_estimates(save(sketches, f"{output_dir}/sketches"))


def link_calls_into_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group calls into incidents when they are close in time and share an address or landmark."""
    return assign_incidents(read_calls(spark, data_dir))
