"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Nothing here casts between ``timestamp`` and ``timestamp_ntz``, so results are independent of the
session time zone and its daylight-saving gaps.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch microseconds earlier than any real timestamp, with headroom to avoid arithmetic overflow.
MIN_TIME_SENTINEL = -(1 << 62)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.call_function("div", _to_column(timestamp) - _epoch(), _microsecond())


def from_epoch_micros(microseconds: Column | str) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return _epoch() + _microsecond() * _to_column(microseconds)


def slot_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the epoch-based index of the half-open time bucket containing ``timestamp``."""
    return floor_div(epoch_micros(timestamp), micros(width))


def slot_start(slot_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket at ``slot_index``."""
    return from_epoch_micros(_to_column(slot_index).cast("long") * micros(width))


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_column(timestamp).cast("date")


def from_instant(instant: Column | str) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))
