"""Tumbling windows and an exact per-arrival watermark.

The watermark is the maximum ``event_ms`` seen so far, with each row capped at its arrival time
``log_ms`` so that clock skew cannot close windows early. Spark's built-in watermark advances once
per micro-batch, so which rows are late depends on batch boundaries. This watermark is derived
from the log alone, so a replay produces the same results as the live run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.functions.columns import ColumnOrName
from panewise.functions.time import (
    HOUR_MS,
    MAX_TIMESTAMP_MS,
    floor_to_window,
    shift_timestamp,
)
from panewise.operators.running import with_running_aggregates

_WINDOWS_PER_SLICE = 10_000


@dataclass(frozen=True)
class TumblingWindows:
    """Epoch-aligned windows on ``event_ms``.

    A window closes when the watermark reaches its end. It expires and stops accepting late rows
    when the watermark is ``lateness_ms`` past its end.
    """

    size_ms: int
    lateness_ms: int = 0

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.lateness_ms < 0:
            raise ValueError(
                "A window's size must be positive and its lateness not negative"
            )

    def start(self, event_ms: ColumnOrName = "event_ms") -> Column:
        return floor_to_window(event_ms, self.size_ms)

    def end(self, event_ms: ColumnOrName = "event_ms") -> Column:
        return shift_timestamp(self.start(event_ms), self.size_ms)

    def expiry(self, event_ms: ColumnOrName = "event_ms") -> Column:
        return shift_timestamp(self.start(event_ms), self.size_ms + self.lateness_ms)

    def is_too_late(self) -> Column:
        """Check whether a row's ``watermark_ms`` has reached its window's expiry. Never null."""
        return (F.col("watermark_ms") >= self.expiry()).eqNullSafe(True)


def event_progress() -> Column:
    """Return a row's event time, capped at its arrival time."""
    return F.least("event_ms", "log_ms")


def arrival_watermarks(df: DataFrame) -> DataFrame:
    """Compute ``watermark_ms`` per ``log_ms`` from strictly earlier arrivals; null for the first."""
    return with_running_aggregates(
        df.groupBy("log_ms").agg(F.max(event_progress()).alias("watermark_ms")),
        [],
        "log_ms",
        F.max,
        {"watermark_ms": "watermark_ms"},
        include_current=False,
        slice_ms=HOUR_MS,
    )


def window_deadlines(df: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Compute the arrival times ``closed_ms`` and ``expired_ms`` for each ``window_start_ms``.

    A deadline the watermark has not reached is ``MAX_TIMESTAMP_MS``. Each row emits markers for the
    latest window it closes and the latest it expires. A window's deadline is the earliest marker
    on that or any later window. This shuffles one row per window rather than one per arrival.
    """
    no_deadline = F.lit(MAX_TIMESTAMP_MS)
    arrival_ms = F.col("log_ms")
    latest_closed_window = windows.start(
        shift_timestamp(event_progress(), -windows.size_ms)
    )
    latest_expired_window = windows.start(
        shift_timestamp(event_progress(), -windows.size_ms - windows.lateness_ms)
    )
    markers = df.select(
        F.stack(
            F.lit(3),
            *(windows.start(), no_deadline, no_deadline),
            *(latest_closed_window, arrival_ms, no_deadline),
            *(latest_expired_window, no_deadline, arrival_ms),
        ).alias("window_start_ms", "closed_ms", "expired_ms")
    )
    earliest_markers = markers.groupBy("window_start_ms").agg(
        F.min("closed_ms").alias("closed_ms"), F.min("expired_ms").alias("expired_ms")
    )
    return with_running_aggregates(
        earliest_markers,
        [],
        "window_start_ms",
        F.min,
        {"closed_ms": "closed_ms", "expired_ms": "expired_ms"},
        backwards=True,
        slice_ms=windows.size_ms * _WINDOWS_PER_SLICE,
    )
