"""Call outcome analyses and maintenance of the disposition code list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltide.analytics.counts import filter_timed_calls
from calltide.functions.text import ascii_upper
from calltide.operators.joins import (
    Lookup,
    broadcast_if_small,
    null_safe_join,
    with_group_aggregates,
)
from calltide.schemas import CALL_TIME, CRIME_TYPE
from calltide.sources.code_lists import rename_code_column

# Amendments are applied in this order. Original entries have nulls here, so they sort first.
_PRECEDENCE = ["issued_at", "file_name", "position"]


def outcome_shares(calls: DataFrame, codes: Lookup) -> DataFrame:
    """Count calls by crime type and outcome, with the share of the type and its lift over all calls."""
    counts_by_code = calls.groupBy(CRIME_TYPE, "disposition").agg(
        F.count("*").alias("call_count")
    )
    counts = (
        codes.label(counts_by_code)
        .groupBy(CRIME_TYPE, "description")
        .agg(F.sum("call_count").alias("call_count"))
    )
    outcome_calls = F.sum("call_count").alias("outcome_calls")
    with_totals = with_group_aggregates(counts, ["description"], outcome_calls)
    # Window partition size is bounded by the number of descriptions in the code list.
    share = F.col("call_count") / F.sum("call_count").over(
        Window.partitionBy(CRIME_TYPE)
    )
    overall_share = F.col("outcome_calls") / calls.agg(F.count("*")).scalar()
    return (
        with_totals.withColumn("type_share", share)
        .withColumn("lift", F.col("type_share") / overall_share)
        .drop("outcome_calls")
    )


def code_coverage(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Reconcile the codes used in calls with the code list, suggesting matches for unknown codes."""
    used_codes = calls.groupBy("disposition").agg(F.count("*").alias("call_count"))
    listed_codes = rename_code_column(codes).withColumn("is_listed", F.lit(True))
    coverage = (
        F.when(F.col("disposition").isNull(), "missing")
        .when(F.col("is_listed").isNull(), "unknown")
        .when(F.col("call_count").isNull(), "unused")
        .otherwise("matched")
    )
    normalized_code = F.when(coverage == "unknown", ascii_upper(F.trim("disposition")))
    suggestions = codes.select(F.col("disposition_code").alias("suggested_code"))
    return (
        null_safe_join(used_codes, listed_codes, ["disposition"], "full")
        .join(suggestions, normalized_code == F.col("suggested_code"), "left")
        .select(
            "disposition",
            "description",
            F.coalesce("call_count", F.lit(0)).alias("call_count"),
            coverage.alias("coverage"),
            "suggested_code",
        )
    )


def _is_complete() -> Column:
    return F.col("disposition").isNotNull() & F.col("description").isNotNull()


def incomplete_amendments(entries: DataFrame) -> DataFrame:
    """Return the amendment entries that are ignored because their code or description is null."""
    return entries.filter(~_is_complete())


def _code_history(codes: DataFrame, entries: DataFrame) -> DataFrame:
    amendments = entries.filter(_is_complete()).select(
        "disposition", "description", *_PRECEDENCE
    )
    return amendments.unionByName(rename_code_column(codes), allowMissingColumns=True)


def amend_codes(codes: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert all amendments into the code list, recording the source file of each description."""
    history = _code_history(codes, entries)
    merged = history.groupBy("disposition").agg(
        F.max(F.struct(*_PRECEDENCE, "description")).alias("last"),
        F.max(F.when(F.col("file_name").isNull(), F.col("description"))).alias(
            "original"
        ),
    )
    change_kind = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("original") != F.col("last.description"), "updated")
        .otherwise("kept")
    )
    return merged.select(
        F.col("disposition").alias("disposition_code"),
        "last.description",
        F.col("last.file_name").alias("source_file"),
        change_kind.alias("change_kind"),
    )


def daily_outcomes_as_described(
    calls: DataFrame, codes: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count calls by day and code, with a point-in-time join to the description valid at call time."""
    valid_until = F.lead("issued_at").over(
        Window.partitionBy("disposition").orderBy(*_PRECEDENCE)
    )
    validity_periods = _code_history(codes, entries).select(
        F.col("disposition").alias("code"),
        "description",
        "issued_at",
        valid_until.alias("until"),
    )
    join_condition = (
        (F.col("disposition") == F.col("code"))
        & (F.col("issued_at").isNull() | (F.col("issued_at") <= F.col(CALL_TIME)))
        & (F.col("until").isNull() | (F.col(CALL_TIME) < F.col("until")))
    )
    return (
        filter_timed_calls(calls)
        .join(broadcast_if_small(validity_periods), join_condition, "left")
        .groupBy("call_day", "disposition", "description")
        .agg(F.count("*").alias("call_count"))
    )
