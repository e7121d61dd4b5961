"""Queries for tuning stream settings, based on message arrival times and past progress logs."""

from pyspark.sql import DataFrame, SparkSession

from calltide.analytics import progress, topic_health
from calltide.sources.tables import read_for_json, read_table


def _read_logs_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    logs = read_for_json(spark, data_dir, "progress_logs")
    return logs, read_table(spark, data_dir, "stream_runs")


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and rates per logged batch, flagging trigger interval overruns."""
    return progress.batch_report(*_read_logs_and_runs(spark, data_dir))


def compare_tuning_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput and latency across trigger intervals, batch limits and partitions."""
    return progress.settings_comparison(*_read_logs_and_runs(spark, data_dir))


def falling_behind_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's streaks of consecutive batches that exceeded the trigger interval."""
    return progress.overrun_streaks(*_read_logs_and_runs(spark, data_dir))


def state_growth_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose state grows and never shrinks, as happens when no window closes."""
    return progress.state_growth(*_read_logs_and_runs(spark, data_dir))


def fit_batch_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit batch duration as fixed overhead plus a per-row cost, for choosing a batch limit."""
    return progress.batch_cost(*_read_logs_and_runs(spark, data_dir))


def recommend_batch_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the largest batch limit for each trigger interval from the fitted cost model."""
    return progress.fitting_batch_limits(fit_batch_cost(spark, data_dir))


def progress_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's retries, idle triggers, warnings and batches missing from its log."""
    return progress.log_health(*_read_logs_and_runs(spark, data_dir))


def watermark_delay_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would be late or dropped under each candidate watermark delay."""
    return topic_health.late_messages_by_watermark_delay(
        read_for_json(spark, data_dir, "call_messages")
    )


def backlog_under_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate consumer lag under each candidate limit on messages per batch."""
    return topic_health.backlog_by_limit(read_table(spark, data_dir, "call_messages"))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from call time to topic arrival, per agency and day."""
    return topic_health.arrival_delays(read_for_json(spark, data_dir, "call_messages"))


def partition_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly partition skew and each partition's peak message count per trigger."""
    return topic_health.partition_load(read_table(spark, data_dir, "call_messages"))


def restart_offsets_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the starting offsets needed to reprocess the calls from each hour onward."""
    return topic_health.restart_offsets(read_for_json(spark, data_dir, "call_messages"))
