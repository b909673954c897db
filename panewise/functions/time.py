"""Arithmetic on epoch-millisecond timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panewise.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Sentinels for negative and positive infinity that leave room to add a duration without overflow.
MIN_TIMESTAMP_MS = -(2**62)
MAX_TIMESTAMP_MS = 2**62


def floor_to_window(timestamp_ms: ColumnOrName, window_ms: int) -> Column:
    """Return the start of the epoch-aligned window containing a timestamp, even before 1970.

    Returns null on 64-bit underflow, so a corrupt timestamp cannot fail the job.
    """
    return F.try_subtract(timestamp_ms, F.pmod(timestamp_ms, F.lit(window_ms)))


def shift_timestamp(timestamp_ms: ColumnOrName, duration_ms: int) -> Column:
    """Add a duration to a timestamp, returning null on 64-bit overflow."""
    return F.try_add(timestamp_ms, F.lit(duration_ms))


def is_within(
    first_ms: ColumnOrName, second_ms: ColumnOrName, tolerance_ms: int
) -> Column:
    """Check whether two timestamps are at most ``tolerance_ms`` apart. Never returns null."""
    difference = F.try_subtract(first_ms, second_ms)
    return F.coalesce(difference.between(-tolerance_ms, tolerance_ms), F.lit(False))


def format_utc_date(timestamp_ms: ColumnOrName) -> Column:
    """Format a timestamp as a UTC date (yyyy-MM-dd)."""
    days = F.floor(as_column(timestamp_ms) / DAY_MS).cast("int")
    return F.date_from_unix_date(days).cast("string")
