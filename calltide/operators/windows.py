"""Sliding event-time windows for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.functions.times import (
    HOUR,
    epoch_micros,
    from_epoch_micros,
    interval_text,
    micros,
)
from calltide.schemas import CALL_TIME

WINDOW_COLUMNS = ["window_start", "window_end"]
ALLOWED_LATENESS = timedelta(minutes=5)

# Spark's watermark starts at 1970 and treats earlier events as late. To avoid this, event time is
# shifted forward by 2,400 years, a period after which the calendar repeats.
_EVENT_TIME_SHIFT = timedelta(days=6 * 146_097)


@dataclass(frozen=True)
class Windows:
    """Half-open windows of fixed ``length`` that start every ``slide`` from the UTC epoch."""

    length: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    def of(self, time_col: Column | str) -> Column:
        """Return Spark's window expression, which emits a row per window containing the time."""
        return F.window(time_col, interval_text(self.length), interval_text(self.slide))

    @property
    def clock_lead(self) -> int:
        """The event-time shift in microseconds, rounded up to whole slides and hours."""
        return micros(_EVENT_TIME_SHIFT) + -micros(_EVENT_TIME_SHIFT) % lcm(
            micros(self.slide), micros(HOUR)
        )


def assign_windows(
    df: DataFrame, windows: Windows = Windows(), time_col: str = CALL_TIME
) -> DataFrame:
    """Expand each row to one row per window containing its timestamp, dropping null timestamps."""
    bounds = {
        "window_start": F.col("_window.start"),
        "window_end": F.col("_window.end"),
    }
    return (
        df.withColumn("_window", windows.of(time_col))
        .withColumns(bounds)
        .drop("_window")
    )


def count_by_window(
    df: DataFrame,
    keys: Sequence[str],
    windows: Windows = Windows(),
    *aggregates: Column,
) -> DataFrame:
    """Compute ``call_count`` and any additional ``aggregates`` per key and non-empty window.

    No watermark is set, so late rows in a stream are always counted. Rows are aggregated map-side
    before the single shuffle, so a hot key shuffles no more data than any other.
    """
    return (
        assign_windows(df, windows)
        .groupBy(*keys, *WINDOW_COLUMNS)
        .agg(F.count("*").alias("call_count"), *aggregates)
    )


def count_by_window_with_watermark(
    stream: DataFrame,
    keys: Sequence[str],
    windows: Windows = Windows(),
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute ``call_count`` and ``last_call`` per key and window, with a ``lateness`` watermark.

    The result keeps Spark's ``window`` column, which chained streaming aggregations require. Its
    timestamps are shifted, so read it with ``window_bounds``.
    """
    event_time = F.timestamp_micros(epoch_micros(CALL_TIME) + windows.clock_lead)
    shifted_stream = stream.withColumn("event_time", event_time)
    return (
        shifted_stream.withWatermark("event_time", interval_text(lateness))
        .groupBy(*keys, windows.of("event_time"))
        .agg(F.count("*").alias("call_count"), F.max(CALL_TIME).alias("last_call"))
    )


def window_bounds(windows: Windows) -> list[Column]:
    """Return the unshifted start and end of a watermarked window as top-level UTC columns."""
    return [
        from_epoch_micros(F.unix_micros(f"window.{bound}") - windows.clock_lead).alias(
            name
        )
        for bound, name in zip(("start", "end"), WINDOW_COLUMNS)
    ]
