"""Data quality checks and repairs for missing, duplicate or inconsistent call history data."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from calltide.functions.text import has_call_number, minute_of_day
from calltide.functions.times import DAY, MINUTE, day_of, slot_start
from calltide.operators.skew import aggregate_by_key
from calltide.schemas import CALL_SCHEMA, CALL_FIELDS, CALL_TIME, CRIME_TYPE


def resolve_call_time() -> Column:
    """Return the call timestamp, falling back to the call date plus a well-formed ``HH:MM``."""
    midnight = F.unix_date("call_date").cast("long") * (DAY // MINUTE)
    return F.coalesce(
        CALL_TIME, slot_start(midnight + minute_of_day(F.col("call_time")), MINUTE)
    )


def repaired_times(calls: DataFrame) -> DataFrame:
    """Return each call's event time and its ``time_source``: ``given``, ``rebuilt`` or ``none``."""
    time_source = (
        F.when(F.col(CALL_TIME).isNotNull(), "given")
        .when(F.col("event_time").isNotNull(), "rebuilt")
        .otherwise("none")
    )
    return calls.withColumn("event_time", resolve_call_time()).select(
        "crime_id", CRIME_TYPE, "event_time", time_source.alias("time_source")
    )


def field_profile(calls: DataFrame) -> DataFrame:
    """Profile each call field: row, null, blank and exact distinct counts, and maximum text length.

    A single scan unpivots the fields and counts each value. All metrics derive from those counts.
    """
    value_cols = {"text": StringType(), "date": DateType(), "time": TimestampNTZType()}

    def to_value_struct(field_name: str) -> Column:
        values = {
            value_col: (
                F.col(field_name)
                if CALL_SCHEMA[field_name].dataType == dtype
                else F.lit(None).cast(dtype)
            )
            for value_col, dtype in value_cols.items()
        }
        return F.struct(
            *(value.alias(value_col) for value_col, value in values.items())
        )

    unpivoted = calls.select(
        F.posexplode(F.array(*map(to_value_struct, CALL_FIELDS))).alias(
            "field_no", "cell"
        )
    )
    value_counts = (
        unpivoted.select("field_no", "cell.*").groupBy("field_no", *value_cols).count()
    )
    # Zero-count placeholder rows keep every field in the profile when the input is empty.
    placeholders = calls.sparkSession.range(len(CALL_FIELDS), numPartitions=1).select(
        F.col("id").cast("int").alias("field_no"), F.lit(0).alias("count")
    )
    has_value = reduce(or_, (F.col(value_col).isNotNull() for value_col in value_cols))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.get(F.lit(list(CALL_FIELDS)), F.col("field_no")).alias("field_name"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(~has_value).alias("null_count"),
            count_rows_where(F.trim("text") == "").alias("blank_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def consistency_by_agency(calls: DataFrame) -> DataFrame:
    """Count each agency's calls that violate date and time consistency rules, per rule and overall."""
    call_minute = F.col("clock")
    rules = {
        "malformed_time": F.col("call_time").isNotNull() & call_minute.isNull(),
        "time_mismatch": call_minute != F.hour(CALL_TIME) * 60 + F.minute(CALL_TIME),
        "date_mismatch": F.col("call_date") != day_of(CALL_TIME),
        "report_before_call": F.col("report_date") < F.col("call_date"),
        "offense_after_call": F.col("offense_date") > F.col("call_date"),
    }
    return (
        calls.withColumn("clock", minute_of_day(F.col("call_time")))
        .withColumns(rules)
        .groupBy("agency_id")
        .agg(
            F.count("*").alias("call_count"),
            *(F.count_if(rule).alias(rule) for rule in rules),
            F.count_if(reduce(or_, map(F.col, rules))).alias("flawed_count"),
        )
    )


def unnumbered_calls(calls: DataFrame) -> DataFrame:
    """Return the rows that cannot be deduplicated because they have no call number."""
    return calls.filter(~has_call_number())


def get_latest_versions(calls: DataFrame) -> DataFrame:
    """Deduplicate by call number, keeping the greatest row by report date, call time, then other fields."""
    order_cols = dict.fromkeys(["report_date", CALL_TIME, *CALL_FIELDS[1:]])

    def select_latest(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*CALL_FIELDS).count()
        return versions.groupBy("crime_id").agg(
            F.max(F.struct(*order_cols)).alias("current"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
        )

    return (
        aggregate_by_key(calls.filter(has_call_number()), ["crime_id"], select_latest)
        .select("*", "current.*")
        .select(*CALL_FIELDS, "row_count", "version_count")
    )
