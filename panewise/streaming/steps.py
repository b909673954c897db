"""Micro-batches aligned to log time, with state persisted between them as DataFrames.

Spark's stateful operators are preferred where possible. They are unsuitable when a result must be
independent of batch boundaries, must be finalized at the end of input, or requires ordering a key
too large for one task. Such jobs use ``foreachBatch`` through this module: each step is a regular
distributed batch computation over its new rows and the rows carried over from the previous step.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panewise.functions.time import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from panewise.operators.layout import cached, measured
from panewise.operators.sets import union_all
from panewise.paths import SharedPath
from panewise.session import WorkTables
from panewise.sinks.keyed_table import MaxByMerge, KeyedTable
from panewise.sinks.outputs import Output, VersionedTable
from panewise.sources.literals import empty_like
from panewise.streaming.runs import InputEndedError, Mode, Run
from panewise.streaming.state_store import ArrivalOrderError

# ID of the step that follows the last batch; greater than any batch ID.
_FINAL_STEP_ID = 2**31 - 1
_FINAL_STEP_FILE = "final-step"


class _StateFolders:
    """A job's state tables by name. Each is opened once per run, so it tracks that run's writes."""

    def __init__(self, run: Run):
        self._spark = run.spark
        self._root = SharedPath(run.spark, run.path("state"))
        self._opened: dict[str, Any] = {}

    def end_with(self, step_id: int) -> int:
        """Mark a step as final unless one is already marked, and return the final step's ID."""
        return int(self._root.record(_FINAL_STEP_FILE, str(step_id)))

    def final_step(self) -> int | None:
        marker = self._root / _FINAL_STEP_FILE
        return int(marker.read_text()) if marker.exists() else None

    def carried(self, name: str) -> VersionedTable:
        return self._open(name, VersionedTable)

    def recent(self, name: str) -> Output:
        return self._open(name, Output)

    def keyed(self, name: str, merge: MaxByMerge) -> KeyedTable:
        return self._open(name, KeyedTable, merge=merge)

    def _open(self, name: str, table_cls: type, **kwargs: Any) -> Any:
        if name not in self._opened:
            self._opened[name] = table_cls(
                self._spark, f"{self._root}/{name}", **kwargs
            )
        return self._opened[name]


class Step:
    """A processing step covering exactly the rows with ``since_ms <= log_ms < now_ms``.

    The final step marks the end of input: ``now_ms`` exceeds ``MAX_TIMESTAMP_MS`` and no state is
    saved. Use ``number`` as the batch ID for outputs, since it is stable across retries. Tables
    that a step materializes are removed when it ends.
    """

    def __init__(
        self,
        state: _StateFolders,
        cleanup: ExitStack,
        number: int,
        since_ms: int,
        now_ms: int,
    ):
        self._state = state
        self._cleanup = cleanup
        self.number = number
        self.since_ms = since_ms
        self.now_ms = now_ms
        self.is_final = now_ms > MAX_TIMESTAMP_MS

    def is_new(self, time_col: str = "log_ms") -> Column:
        """Return a predicate for rows that arrived in this step, excluding those read from state."""
        return F.col(time_col) >= self.since_ms

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the step ends."""
        return self._cleanup.enter_context(cached(df))

    def measure(self, df: DataFrame) -> DataFrame:
        """Give the optimizer accurate size statistics for a lookup table until the step ends."""
        return self._cleanup.enter_context(measured(df))

    def carry(self, name: str, df: DataFrame) -> None:
        """Save rows as state for the next step. Rows that are not carried over are discarded."""
        if not self.is_final:
            self._state.carried(name).add(df, self.number)

    def carried(self, name: str) -> list[DataFrame]:
        """Return the previous step's state for ``name``: one DataFrame, or none on the first step."""
        state_df = self._state.carried(name).read_before(self.number)
        return [] if state_df is None else [state_df]

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows carried over from the previous step."""
        return union_all([df, *self.carried(name)])

    def carry_part(self, name: str, df: DataFrame, condition: Column) -> DataFrame:
        """Carry over the rows matching ``condition`` and return all rows, computing them once."""
        if not self.is_final:
            df = self.cache(df)
            self.carry(name, df.filter(condition))
        return df

    def settle(self, name: str, df: DataFrame, is_finalized: Column) -> DataFrame:
        """Return the rows that later input cannot change, and carry over the rest."""
        return self.carry_part(name, df, ~is_finalized).filter(is_finalized)

    def with_recent(self, name: str, df: DataFrame, retention_ms: int) -> DataFrame:
        """Union this step's rows with those of the steps in the preceding ``retention_ms``.

        Unlike carried-over rows, these are written only once, which suits immutable data.
        """
        history = self._state.recent(name)
        cutoff_ms = self.since_ms - retention_ms
        # Each step's rows are stored with the step's end timestamp as the batch ID.
        batch_ids = [
            end_ms
            for end_ms in history.batch_ids()
            if cutoff_ms <= end_ms <= self.since_ms
        ]
        if not self.is_final:
            history.append(df, self.now_ms)
            history.discard_own(before=cutoff_ms)
        return union_all([df, history.read_batches(batch_ids)]) if batch_ids else df

    def keyed_state(self, name: str, merge: MaxByMerge) -> "KeyedState":
        """Return keyed state that never expires. Each step accesses only its own keys."""
        return KeyedState(self, self._state.keyed(name, merge))


class KeyedState:
    """A step's view of a state table with one row per key."""

    def __init__(self, step: Step, table: KeyedTable):
        self._step = step
        self._table = table

    def with_recalled(
        self, df: DataFrame, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Union ``df`` with earlier steps' state for its keys, or those in ``keys_of`` if given."""
        if not self._table.batch_ids(before=self._step.number):
            return df
        state_df = self._table.stored(
            self._step.number, only=df if keys_of is None else keys_of
        )
        return union_all([df, self._step.cache(state_df)])

    def remember(self, df: DataFrame) -> None:
        """Upsert rows into the state visible to all later steps."""
        if not self._step.is_final:
            self._table.upsert(df, self._step.number)


def run_in_steps(
    run: Run,
    streams: Sequence[DataFrame],
    handler: Callable[..., None],
    beside: Mapping[str, DataStreamWriter] | None = None,
) -> None:
    """Call ``handler(step, *dfs)`` with one DataFrame per stream as data arrives.

    The log-time clock follows the slowest stream that has rows in the batch. A stream with no rows
    is considered caught up and does not delay it. Rows at or after the clock are written once to a
    buffer for a later step. Each step therefore receives every row in its time range, including all
    duplicates of a redelivered record. The clock lags by the run's ``disorder_ms``; a row that
    still arrives behind it raises ``ArrivalOrderError``.

    A backfill is a single, final step. A ``FINISH`` run adds a final step after the last batch.
    """
    merged_df = union_all(
        df.withColumn("_stream", F.lit(i)) for i, df in enumerate(streams)
    )
    state = _StateFolders(run)
    buffer = state.recent("waiting")

    def process_batch(df: DataFrame, step_id: int) -> None:
        if run.mode is Mode.BACKFILL and step_id == 0:
            state.end_with(step_id)
        final_step_id = state.final_step()
        if final_step_id not in (None, step_id):
            raise InputEndedError(run.folder)
        is_final = final_step_id == step_id

        # Batch metadata holds the clock and the ID and max log_ms of each batch with buffered rows.
        prior_ids = buffer.batch_ids(before=step_id)
        since_ms, backlog = (
            buffer.note(prior_ids[-1]) if prior_ids else (MIN_TIMESTAMP_MS, [])
        )
        buffered_ids = [batch_id for batch_id, _ in backlog]

        with WorkTables() as work_tables, ExitStack() as cleanup:
            cleanup.callback(work_tables.remove)
            if not is_final or len(streams) > 1:
                df = cleanup.enter_context(cached(df))
            now_ms = MAX_TIMESTAMP_MS + 1
            if not is_final:
                now_ms, max_log_ms = _compute_batch_clock(df, since_ms, run.disorder_ms)
                pending = [
                    entry
                    for entry in [*backlog, (step_id, max_log_ms)]
                    if entry[1] >= now_ms
                ]
                buffer.append(
                    df.filter(F.col("log_ms") >= now_ms),
                    step_id,
                    note=(now_ms, pending),
                )
                buffer.discard_own(
                    before=step_id, spared=[*buffered_ids, *prior_ids[-1:]]
                )
            if buffered_ids:
                buffered_df = buffer.read_batches(buffered_ids)
                df = df.unionByName(buffered_df.filter(F.col("log_ms") >= since_ms))
            if not is_final:
                df = df.filter(F.col("log_ms") < now_ms)
            dfs = [
                df.filter(f"_stream = {i}").select(s.columns)
                for i, s in enumerate(streams)
            ]
            handler(Step(state, cleanup, step_id, since_ms, now_ms), *dfs)

    run.execute(
        {"main": merged_df.writeStream.foreachBatch(process_batch), **(beside or {})}
    )
    if (
        run.mode in (Mode.BACKFILL, Mode.FINISH)
        and state.end_with(_FINAL_STEP_ID) == _FINAL_STEP_ID
    ):
        process_batch(empty_like(merged_df), _FINAL_STEP_ID)


def append_steps(
    run: Run,
    name: str,
    streams: Sequence[DataFrame],
    transform: Callable[..., DataFrame],
) -> DataFrame:
    """Append each step's ``transform(step, *dfs)`` result to the named output, and read it back."""
    output = run.output(name)
    run_in_steps(
        run,
        streams,
        lambda step, *dfs: output.append(transform(step, *dfs), step.number),
    )
    return output.read()


def _compute_batch_clock(
    batch_df: DataFrame, since_ms: int, disorder_ms: int
) -> tuple[int, int]:
    """Return the updated log-time clock and the batch's maximum ``log_ms``."""
    time_ranges = (
        batch_df.groupBy("_stream").agg(F.min("log_ms"), F.max("log_ms")).collect()
    )
    if not time_ranges:
        return since_ms, since_ms - 1
    _, min_times, max_times = zip(*time_ranges)
    if (lag_ms := since_ms - min(min_times)) > 0:
        raise ArrivalOrderError(
            f"A row came {lag_ms} ms behind the clock; reprocess with a larger disorder_ms"
        )
    return max(since_ms, min(max_times) - disorder_ms), max(max_times)
