"""Processing-time triggers, with timers that fire even when no data arrives.

Unlike panes driven by ``log_ms``, these depend on when the job runs and are not reproducible.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panewise.functions.time import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from panewise.operators.watermarks import event_progress
from panewise.streaming.panes import EARLY, LATE, ON_TIME
from panewise.streaming.runs import Mode, Run

DROPPED = "DROPPED"

_PANE_SCHEMA = (
    "key string, timing string, pane_index bigint, opened_ms bigint, fired_ms bigint, "
    "records bigint, records_so_far bigint"
)
_STATE_SCHEMA = (
    "panes bigint, opened_ms bigint, pending bigint, so_far bigint, is_closed boolean"
)
_PANE_COLUMNS = [column.split()[0] for column in _PANE_SCHEMA.split(",")]


@dataclass
class _WindowState:
    """Trigger state and record counts for one key and window."""

    panes: int = 0
    opened_ms: int = 0
    pending: int = 0
    so_far: int = 0
    is_closed: bool = False

    def add(self, record_count: int, now_ms: int) -> None:
        self.opened_ms = self.opened_ms if self.pending else now_ms
        self.pending += record_count
        self.so_far += record_count

    def fire(self, timing: str, now_ms: int) -> tuple:
        self.add(0, now_ms)
        pane = timing, self.panes, self.opened_ms, now_ms, self.pending, self.so_far
        self.panes, self.pending = self.panes + 1, 0
        return pane


def count_by_wall_clock(
    stream: DataFrame,
    keys: Sequence[str],
    window_end: str,
    delay_ms: int,
    lateness_ms: int = 0,
) -> DataFrame:
    """Count rows per key and window, emitting panes on processing-time and watermark triggers.

    A pane fires ``delay_ms`` after its first row is processed: ``EARLY`` while the window is open
    and ``LATE`` afterwards. An ``ON_TIME`` pane fires within that delay once the watermark reaches
    the ``window_end`` column. After it advances another ``lateness_ms``, the window's state is
    evicted and further rows are only reported as ``DROPPED``. A window with a null end never closes
    or expires. The watermark is the maximum ``event_ms``, capped at ``log_ms``, across previous
    batches.

    Each pane reports ``records`` (discarding) and ``records_so_far`` (accumulating). Rows are
    pre-aggregated before the shuffle, so a hot key is reduced to one row per Arrow batch.
    """

    def update_window_state(
        key: tuple, counts: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        panes = []
        # Spark's watermark is zero until it sees a timestamp after the epoch.
        overdue_ms = (state.getCurrentWatermarkMs() or MIN_TIMESTAMP_MS) - int(key[1])
        window = (
            _WindowState(*state.get)
            if state.exists
            else _WindowState(is_closed=overdue_ms >= 0)
        )
        if window.pending and now_ms >= window.opened_ms + delay_ms:
            panes.append(window.fire(LATE if window.is_closed else EARLY, now_ms))
        if overdue_ms >= 0 and not window.is_closed:
            window.is_closed = True
            panes.append(window.fire(ON_TIME, now_ms))

        record_count = (
            0 if state.hasTimedOut else sum(int(pdf["records"].sum()) for pdf in counts)
        )
        if overdue_ms < lateness_ms:
            window.add(record_count, now_ms)
        elif record_count:
            panes.append((DROPPED, None, now_ms, now_ms, record_count, None))
        if window.pending or overdue_ms < lateness_ms:
            state.update(astuple(window))
            state.setTimeoutDuration(window.opened_ms + delay_ms - now_ms)
        else:
            state.remove()
        if panes:
            yield pd.DataFrame(
                [(key[0], *pane) for pane in panes], columns=_PANE_COLUMNS
            )

    # Serialize keys as JSON because pandas would cast 64-bit integers with nulls to floats.
    keyed_df = stream.select(
        F.to_json(F.struct(*keys)).alias("key"),
        F.coalesce(window_end, F.lit(MAX_TIMESTAMP_MS)).alias("end_ms"),
        F.greatest(event_progress(), F.lit(0)).alias("progress"),
    )
    panes = (
        keyed_df.mapInArrow(
            _count_keys, "key string, end_ms bigint, records bigint, progress bigint"
        )
        .withColumn("progress", F.timestamp_millis("progress"))
        .withWatermark("progress", "0 seconds")
        .groupBy("key", "end_ms")
        .applyInPandasWithState(
            update_window_state,
            _PANE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    key_fields = F.from_json("key", stream.select(*keys).schema)
    return panes.withColumn("key", key_fields).select("key.*", *_PANE_COLUMNS[1:])


def write_until_idle(run: Run, panes: DataFrame, name: str, delay_ms: int) -> DataFrame:
    """Append processing-time panes to the named folder, and read the folder back.

    Unless the run is live, it stops once the input is drained and all pending timers have fired.
    """
    stop_condition = (
        None if run.mode is Mode.LIVE else partial(_is_idle, delay_ms=delay_ms)
    )
    return run.to_files(panes, name, stop_condition)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            ["key", "end_ms"], use_threads=False
        )
        counts = groups.aggregate([([], "count_all"), ("progress", "max")])
        yield from counts.rename_columns(
            ["key", "end_ms", "records", "progress"]
        ).to_batches()


def _is_idle(query: StreamingQuery, delay_ms: int) -> bool:
    """Return whether a completed batch began over ``delay_ms`` after the last non-empty one ended."""
    batches = query.recentProgress
    if not batches:
        return False
    last_active = next((b for b in reversed(batches) if b["numInputRows"]), batches[0])
    timeout = timedelta(milliseconds=last_active["batchDuration"] + delay_ms)
    deadline = datetime.fromisoformat(last_active["timestamp"]) + timeout
    return datetime.fromisoformat(batches[-1]["timestamp"]) > deadline
