"""Hold out the latest week of call history as a test set, excluded from model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltide.functions.times import day_of
from calltide.schemas import CALL_TIME

TEST_DAYS = 7


def first_test_day(calls: DataFrame) -> int:
    """Return the first epoch day of the seven-day period ending on the latest call's UTC date."""
    last_day = calls.agg(F.unix_date(day_of(F.max(CALL_TIME)))).first()[0]
    return (last_day or 0) - TEST_DAYS + 1


def split_latest_week(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split calls into (train, test) at the start of the latest week, dropping null call times."""
    cutoff = F.date_from_unix_date(F.lit(first_test_day(calls))).cast("timestamp_ntz")
    return calls.filter(F.col(CALL_TIME) < cutoff), calls.filter(
        F.col(CALL_TIME) >= cutoff
    )
