"""Delay timers over a log of arrivals.

A key's first arrival starts a timer. All rows that arrive before it fires are assigned to it, and
the next arrival starts a new one. Each timer depends on the previous one, so neither tumbling nor
session windows produce these boundaries: they require an ordered scan of the key's arrivals.

For a hot key, the scan is partitioned into time spans, each several delays long:

1. In each span, for every arrival that could start the span's first timer, compute when the span's
   last timer would fire. Only arrivals near the start of the span are candidates.
2. For each key, scan only those candidates to find the timer that crosses each span boundary.
3. In each span, scan all arrivals, starting from the timer carried over from the previous span.

Throughout, ``_at`` is the arrival time and ``_until`` is when a timer started then would fire.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panewise.functions.time import floor_to_window

DELAYS_PER_SPAN = 32


def with_timers(
    arrivals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    delay_ms: int,
    is_hot: Column | None,
    delays_per_span: int = DELAYS_PER_SPAN,
) -> DataFrame:
    """Add ``timer_ms``, the time at which each row's assigned timer fires.

    Pass at most one row per key and timestamp, and the ``detect_hot_keys`` predicate as ``is_hot``.
    A task then sorts at most one row per millisecond of a span, regardless of skew.
    """
    if delay_ms <= 0:
        raise ValueError("A timer's delay must be positive")
    intervals = arrivals.withColumns(
        {"_at": F.col(time_col), "_until": F.col(time_col) + delay_ms}
    )
    if is_hot is None:
        assigned_df = _set_timers(intervals, keys)
    else:
        span_ms = delays_per_span * delay_ms
        intervals = intervals.withColumn(
            "_span", F.when(is_hot, floor_to_window(time_col, span_ms))
        )
        carryover_df = _propagate_timers_across_spans(
            intervals.filter(is_hot), keys, delay_ms, span_ms
        )
        combined_df = intervals.unionByName(carryover_df, allowMissingColumns=True)
        assigned_df = _set_timers(combined_df, [*keys, "_span"]).filter(
            F.col(time_col).isNotNull()
        )
    return assigned_df.select(
        *arrivals.columns, (F.col("_set_at") + delay_ms).alias("timer_ms")
    )


def _propagate_timers_across_spans(
    intervals: DataFrame, keys: Sequence[str], delay_ms: int, span_ms: int
) -> DataFrame:
    """Return a synthetic arrival in the next span for each timer that crosses a span boundary."""

    def find_candidates(span: pa.Table) -> pa.Table:
        """Pair each possible start of the span's first timer with the resulting last fire time."""
        arrival_times = np.sort(span["_at"].to_numpy())
        starts = arrival_times[
            : arrival_times.searchsorted(span["_span"][0].as_py() + delay_ms) + 1
        ]
        ends = starts + delay_ms
        while (has_next := ends <= arrival_times[-1]).any():
            ends[has_next] = (
                arrival_times[arrival_times.searchsorted(ends[has_next])] + delay_ms
            )
        key_columns = {key: span[key][: len(starts)] for key in keys}
        return pa.table({**key_columns, "_at": starts, "_until": ends})

    spans = intervals.select(*keys, "_span", "_at").groupBy(*keys, "_span")
    candidates = spans.applyInArrow(
        find_candidates, intervals.select(*keys, "_at", "_until").schema
    )
    return (
        _set_timers(candidates, keys)
        .filter("_set_at = _at")
        .select(
            *keys,
            floor_to_window("_until", span_ms).alias("_span"),
            (F.col("_until") - delay_ms).alias("_at"),
            "_until",
        )
        .filter("_at < _span")
    )


def _set_timers(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add ``_set_at``, the start time of each row's assigned timer."""
    is_first = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("_at")) == 1
    )
    sorted_df = df.withColumn("_is_first", is_first).sortWithinPartitions(
        *partition_cols, "_at"
    )
    schema = StructType([*df.schema, StructField("_set_at", LongType())])
    return sorted_df.mapInArrow(_scan_timers, schema)


def _scan_timers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted groups with one binary search per timer, carrying timer state across batches."""
    timer_start = timer_end = 0
    for batch in batches:
        arrival_times, fire_times = (
            batch[name].to_numpy().tolist() for name in ("_at", "_until")
        )
        group_starts = np.flatnonzero(
            batch["_is_first"].to_numpy(zero_copy_only=False)
        ).tolist()
        bounds = [*group_starts, len(arrival_times)]
        timer_starts = np.full(len(arrival_times), timer_start, np.int64)
        for index, group_end in pairwise(
            [bisect_left(arrival_times, timer_end, 0, bounds[0]), *bounds]
        ):
            while index < group_end:
                timer_start = arrival_times[index]
                timer_end = fire_times[index]
                next_index = bisect_left(arrival_times, timer_end, index + 1, group_end)
                timer_starts[index:next_index] = timer_start
                index = next_index
        yield batch.drop_columns("_is_first").append_column(
            "_set_at", pa.array(timer_starts)
        )
