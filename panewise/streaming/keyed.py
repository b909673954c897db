"""Stateful per-key operators. Each returns the rows that one step appends to its output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.operators.dedup import first_per_key
from panewise.operators.running import with_running_aggregates
from panewise.operators.sessions import merge_sessions, build_partial_sessions
from panewise.operators.sets import union_all
from panewise.operators.skew import detect_hot_keys
from panewise.sinks.keyed_table import MaxByMerge
from panewise.sources.logs import ARRIVAL_ORDER, POSITION_COLUMNS
from panewise.streaming.steps import Step


def first_copies(step: Step, rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key across steps, keeping the first arrival. Payloads are not stored."""
    seen_keys = step.keyed_state("seen", MaxByMerge([key], ["log_ms"]))
    deduplicated_df = first_per_key(
        seen_keys.with_recalled(rows), [key], ARRIVAL_ORDER
    ).filter(step.is_new())
    seen_keys.remember(rows.select(key, "log_ms"))
    return deduplicated_df


def new_high_marks(step: Step, rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return rows that set a new maximum for their key, with the prior one as ``previous_high``."""
    max_state = step.keyed_state("high-marks", MaxByMerge([key], [value]))
    rows = rows.filter(F.col(value).isNotNull())
    # Time slicing cannot split a heavily duplicated record. Only one copy matters, so deduplicate.
    is_hot_position = detect_hot_keys(rows, POSITION_COLUMNS)
    if is_hot_position is not None:
        rows = union_all(
            [rows.filter(~is_hot_position), rows.filter(is_hot_position).distinct()]
        )
    running_max_df = with_running_aggregates(
        max_state.with_recalled(rows),
        [key],
        "log_ms",
        F.max,
        {"previous_high": value},
        ties=POSITION_COLUMNS,
        include_current=False,
    )
    max_state.remember(rows.select(key, value, "log_ms"))
    previous_high = F.col("previous_high")
    return running_max_df.filter(
        step.is_new() & (previous_high.isNull() | (F.col(value) > previous_high))
    )


def closed_sessions(
    step: Step, rows: DataFrame, key: str, gap_ms: int, max_delay_ms: int
) -> DataFrame:
    """Return the ``event_ms`` sessions that no row up to ``max_delay_ms`` late can still extend."""
    partial_sessions_df = step.with_carried(
        "sessions", build_partial_sessions(rows, [key], "event_ms", gap_ms)
    )
    is_closed = F.col("last_ms") < step.now_ms - max_delay_ms - gap_ms
    return step.settle(
        "sessions", merge_sessions(partial_sessions_df, [key], gap_ms), is_closed
    )


def silences(step: Step, rows: DataFrame, key: str, timeout_ms: int) -> DataFrame:
    """Emit ``last_seen_ms`` and ``fired_ms`` when a non-null key is inactive for ``timeout_ms``.

    Each timeout marks the end of an arrival-time session. The clock stops when the input ends, so
    a deadline after the last arrival across all keys never fires.
    """
    gap_ms = timeout_ms - 1
    keyed_df = rows.filter(F.col(key).isNotNull())
    partial_sessions_df = step.with_carried(
        "deadlines", build_partial_sessions(keyed_df, [key], "log_ms", gap_ms)
    )
    now_ms = rows.agg(F.max("log_ms")).scalar() if step.is_final else F.lit(step.now_ms)
    deadline = F.col("last_ms") + timeout_ms
    timed_out_df = step.settle(
        "deadlines",
        merge_sessions(partial_sessions_df, [key], gap_ms),
        deadline <= now_ms,
    )
    return timed_out_df.select(
        key, F.col("last_ms").alias("last_seen_ms"), deadline.alias("fired_ms")
    )
