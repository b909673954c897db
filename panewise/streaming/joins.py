"""Stream-table joins against a changing table, and stream-stream interval joins."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panewise.functions.columns import ColumnOrName
from panewise.functions.time import MIN_TIMESTAMP_MS, is_within
from panewise.operators.layout import estimated_bytes
from panewise.operators.sets import union_labelled
from panewise.operators.time_joins import join_within, flag_matches_within
from panewise.paths import SharedPath
from panewise.session import default_settings
from panewise.sinks.keyed_table import KeyedTable
from panewise.sinks.outputs import Output
from panewise.sources.literals import empty_like
from panewise.streaming.runs import Mode, Run
from panewise.streaming.salting import HotKey, find_recent_hot_keys, assign_salts
from panewise.streaming.state_store import (
    CLOCK_OFFSET_MS,
    ArrivalOrderError,
    with_late_row_check,
)
from panewise.streaming.steps import Step

_OTHER_SIDE = {"left": "right", "right": "left"}

# Output batch ID for backfill pairs, lower than any batch ID of the streaming join.
_BACKFILL_BATCH_ID = -1

# Spark uses a shuffled hash join if all partitions of one side are below this size, and keeps this
# many output writers open at once. Above either limit it falls back to sorting, which can spill.
_NO_SORT_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def run_stream_table_join(
    run: Run,
    table: KeyedTable,
    changes_df: DataFrame,
    stream: DataFrame,
    join_keys: Sequence[ColumnOrName],
    batch_handler: Callable[[DataFrame, DataFrame, int], None],
) -> None:
    """Update a table from ``changes_df`` and call ``batch_handler(batch_df, table_df, batch_id)``.

    ``join_keys`` selects the lookup keys from the stream, named after the table's key columns.

    The table catches up before the stream starts, so that a cold start does not miss entries that
    have not been loaded yet. In a live run, the change feed then runs concurrently with the stream.
    The table is reread for each batch because a stream-static join would not see its updates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch_df,
            lookup_rows(table, changes_df, batch_df.select(*join_keys)),
            batch_id,
        )

    if (feed_writers := run.lead_with(changes_df, table.feed, "feed")) is not None:
        run.execute(
            {"main": stream.writeStream.foreachBatch(process_batch), **feed_writers}
        )


def lookup_rows(
    table: KeyedTable, changes_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return at least the stored rows matching ``keys_df`` from a table fed by ``changes_df``.

    If ``keys_df`` is much smaller than the table, the table is filtered by key before merging.
    """
    if not table.batch_ids():
        return empty_like(changes_df)
    table_df = table.stored()
    return (
        table.stored(only=keys_df)
        if 4 * estimated_bytes(keys_df) < estimated_bytes(table_df)
        else table_df
    )


@dataclass(frozen=True)
class IntervalJoinSpec:
    """An interval join on ``key`` for rows whose event times are at most ``within_ms`` apart.

    Rows whose event time is more than ``max_skew_ms`` from their arrival time are ignored. This
    bounds how late a match can arrive, and therefore state retention. No other rows are lost.
    With ``distinct``, each side is deduplicated before the join.
    """

    key: str
    within_ms: int
    max_skew_ms: int
    distinct: bool = False

    def is_plausible(self) -> Column:
        return is_within("event_ms", "log_ms", self.max_skew_ms)

    def can_pair(self) -> Column:
        return F.col(self.key).isNotNull() & self.is_plausible()

    def watermark_delay_ms(self, disorder_ms: int) -> int:
        """Return the watermark delay. Clock skew counts twice, as rows can be early or late."""
        return 2 * self.max_skew_ms + disorder_ms + 1

    def oldest_pairable_ms(self, now_ms: int) -> int:
        """Return the earliest event time that a row arriving at or after ``now_ms`` can match."""
        return now_ms - self.max_skew_ms - self.within_ms


@dataclass(frozen=True)
class JoinInput:
    """One side of a stream join, with an optional batch view of its log for hot key detection."""

    stream: DataFrame
    history: DataFrame | None = None


def join_streams(
    left_df: DataFrame,
    right_df: DataFrame,
    join_spec: IntervalJoinSpec,
    disorder_ms: int = 0,
    hot_keys: Sequence[HotKey] = (),
) -> DataFrame:
    """Return each matching pair of rows as the join key and the structs ``left`` and ``right``.

    Streaming inputs use Spark's stream-stream join, which evicts state as the watermarks advance.
    Batch inputs produce the same pairs. Pass the smaller input as ``right_df``.
    """
    join_key = F.col(join_spec.key)
    watermark_delay = f"{join_spec.watermark_delay_ms(disorder_ms)} milliseconds"

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        payload_columns = [
            column for column in df.columns if column not in (join_spec.key, "log_ms")
        ]
        watermarked_df = (
            df.filter(join_spec.can_pair())
            .withColumn(
                f"{side}_time", F.timestamp_millis(F.col("event_ms") + CLOCK_OFFSET_MS)
            )
            .withWatermark(f"{side}_time", watermark_delay)
        )
        records_df = (
            watermarked_df.dropDuplicates() if join_spec.distinct else watermarked_df
        )
        salts = assign_salts(records_df, join_spec.key, side, hot_keys)
        salted_df = records_df.withColumn("_salt", F.explode(salts))
        # The state schema, including nullability, must not depend on the hot keys.
        salt = F.coalesce("_salt", F.lit(0)).alias(f"{side}_salt")
        return salted_df.select(
            join_key, f"{side}_time", salt, F.struct(*payload_columns).alias(side)
        )

    # Repeat the time bound in the form Spark needs to derive state eviction.
    interval = F.expr(f"INTERVAL {join_spec.within_ms} MILLISECONDS")
    is_in_range = F.col("left_time").between(
        F.col("right_time") - interval, F.col("right_time") + interval
    )
    same_salt = F.col("left_salt") == F.col("right_salt")
    return join_within(
        prepare_side(left_df, "left"),
        prepare_side(right_df, "right"),
        join_spec.key,
        "left.event_ms",
        "right.event_ms",
        join_spec.within_ms,
        is_in_range & same_salt if left_df.isStreaming else same_salt,
    ).select(join_key, "left", "right")


def write_stream_joins(
    run: Run,
    joins: Mapping[Output, tuple[JoinInput, JoinInput]],
    join_spec: IntervalJoinSpec,
    columns: Sequence[ColumnOrName],
    settle_history: bool = False,
) -> None:
    """Join each output's left and right inputs and append the selected ``columns`` to it.

    The joins run concurrently, each with its own checkpoint and state, from which a later run can
    resume in any mode. A row that arrives after its matches may have been evicted fails the job.

    Spark keeps every row of the first batch in state, regardless of age. With ``settle_history``,
    a backfill keeps only the rows that a later arrival can still match, and a separate stateless
    query joins the rest. This is worthwhile if the logs span much more than ``max_skew_ms``.
    """
    writers = {}
    for output, (left, right) in joins.items():
        join_name, streams = output.folder.name, {
            "left": left.stream,
            "right": right.stream,
        }
        hot_keys, now_ms = _resolve_hot_keys(
            run, join_name, {"left": left, "right": right}, join_spec
        )
        cutoff_ms = (
            _get_backfill_cutoff(run, join_name, join_spec, now_ms)
            if settle_history
            else None
        )
        if cutoff_ms is not None:
            backfill_writers = _write_backfill_pairs(
                run, output, streams, join_spec, columns, cutoff_ms
            )
            if backfill_writers is None:
                return
            writers |= backfill_writers
            is_recent = F.col("event_ms") >= cutoff_ms
            streams = {side: df.filter(is_recent) for side, df in streams.items()}
        joined_df = join_streams(
            streams["left"], streams["right"], join_spec, run.disorder_ms, hot_keys
        )
        append_batch = with_late_row_check(run.spark, output.append, output)
        writers[join_name] = joined_df.select(*columns).writeStream.foreachBatch(
            append_batch
        )
    run.execute(writers)


def _get_backfill_cutoff(
    run: Run, join_name: str, join_spec: IntervalJoinSpec, now_ms: int
) -> int | None:
    """Return the earliest event time kept in state, or None unless the join began as a backfill."""

    def has_started(query_name: str) -> bool:
        offsets_dir = SharedPath(run.spark, run.checkpoint(query_name)) / "offsets"
        return any(name.isdigit() for name in offsets_dir.names())

    is_new_backfill = (
        run.mode is Mode.BACKFILL
        and now_ms > MIN_TIMESTAMP_MS
        and not has_started(join_name)
    )
    if not is_new_backfill and not has_started(f"settled-{join_name}"):
        return None
    cutoff_ms = join_spec.oldest_pairable_ms(now_ms - run.disorder_ms)
    return run.decide_once(f"settled-{join_name}", lambda: cutoff_ms)


def _write_backfill_pairs(
    run: Run,
    output: Output,
    streams: Mapping[str, DataFrame],
    join_spec: IntervalJoinSpec,
    columns: Sequence[ColumnOrName],
    cutoff_ms: int,
) -> dict[str, DataStreamWriter] | None:
    """Append pairs with an event time before ``cutoff_ms`` and return ``Run.lead_with``'s result.

    All their rows must be in the first batch. Later batches only check that no more have arrived.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            left_df, right_df = (
                batch_df.filter(F.col("_side") == side).select(streams[side].columns)
                for side in ("left", "right")
            )
            joined_df = join_streams(left_df, right_df, join_spec)
            backfill_df = joined_df.filter(
                F.least("left.event_ms", "right.event_ms") < cutoff_ms
            )
            with default_settings(batch_df.sparkSession, _NO_SORT_SETTINGS):
                output.append(backfill_df.select(*columns), _BACKFILL_BATCH_ID)
        elif not batch_df.isEmpty():
            raise ArrivalOrderError(
                f"Batch {batch_id} has rows behind the backfill; "
                "reprocess with a larger disorder_ms"
            )

    is_candidate = join_spec.can_pair() & (
        F.col("event_ms") < cutoff_ms + join_spec.within_ms
    )
    candidates_df = union_labelled(streams, "_side").filter(is_candidate)
    return run.lead_with(candidates_df, append_batch, f"settled-{output.folder.name}")


def _resolve_hot_keys(
    run: Run,
    join_name: str,
    inputs: Mapping[str, JoinInput],
    join_spec: IntervalJoinSpec,
) -> tuple[list[HotKey], int]:
    """Return the keys salted by earlier runs plus any hot keys in the data that has arrived since.

    Also return the latest arrival time in the slower log, or ``MIN_TIMESTAMP_MS`` if unknown.
    """
    state_dir = SharedPath(run.spark, run.path(f"state/hot-keys-of-{join_name}"))
    last_version = max(
        (int(name) for name in state_dir.names() if name.isdigit()), default=0
    )
    saved_keys, scanned_until_ms = (
        json.loads((state_dir / str(last_version)).read_text())
        if last_version
        else ([], {})
    )
    hot_keys = {entry[0]: HotKey(*entry) for entry in saved_keys}
    num_salts = run.spark.sparkContext.defaultParallelism

    for side, source in inputs.items():
        if source.history is not None:
            since_ms = scanned_until_ms.get(side, MIN_TIMESTAMP_MS)
            detected_keys, scanned_until_ms[side] = find_recent_hot_keys(
                source.history, join_spec.key, since_ms
            )
            new_keys = [key for key in detected_keys if key not in hot_keys]
            latest_state_times = _get_latest_state_times(
                run, join_name, _OTHER_SIDE[side], new_keys
            )
            for key in new_keys:
                max_match_ms = (
                    latest_state_times.get(key, MIN_TIMESTAMP_MS) + join_spec.within_ms
                )
                hot_keys[key] = HotKey(key, side, num_salts, max_match_ms)
    state_dir.write_new(
        str(last_version + 1), json.dumps([list(hot_keys.values()), scanned_until_ms])
    )
    return list(hot_keys.values()), min(
        scanned_until_ms.get(side, MIN_TIMESTAMP_MS) for side in inputs
    )


def _get_latest_state_times(
    run: Run, join_name: str, side: str, key_values: list
) -> dict:
    """Return the latest event time for each given key in the state store of one join side."""
    checkpoint = SharedPath(run.spark, run.checkpoint(join_name))
    if not key_values or not any(
        name.isdigit() for name in (checkpoint / "commits").names()
    ):
        return {}
    state_df = (
        run.spark.read.format("statestore")
        .option("joinSide", side)
        .load(str(checkpoint))
    )
    values_df = state_df.select("value.*")
    join_key = values_df[0]
    latest_event_ms = F.unix_millis(F.max(f"{side}_time")) - CLOCK_OFFSET_MS
    return dict(
        values_df.filter(join_key.isin(key_values))
        .groupBy(join_key)
        .agg(latest_event_ms)
        .collect()
    )


def find_unmatched_rows(
    step: Step, left_df: DataFrame, right_df: DataFrame, join_spec: IntervalJoinSpec
) -> DataFrame:
    """Return the unmatched rows of ``left_df`` whose match deadline passes during this step.

    An outer stream-stream join would build every pair only to discard it, and would not flush its
    last rows when the input ends. Here each row is checked once, when all its matches are known.
    """
    retention_ms = 2 * (join_spec.max_skew_ms + join_spec.within_ms)
    min_event_ms = join_spec.oldest_pairable_ms(step.since_ms)
    max_event_ms = join_spec.oldest_pairable_ms(step.now_ms) - 1

    def buffer_and_filter(
        state_name: str, new_df: DataFrame, margin_ms: int
    ) -> DataFrame:
        buffered_df = step.with_recent(
            state_name, new_df.filter(join_spec.is_plausible()), retention_ms
        )
        return buffered_df.filter(
            F.col("event_ms").between(
                min_event_ms - margin_ms, max_event_ms + margin_ms
            )
        )

    left_df = buffer_and_filter("candidates", left_df, 0)
    right_df = buffer_and_filter("partners", right_df, join_spec.within_ms)
    flagged_df = flag_matches_within(
        left_df, right_df, join_spec.key, "event_ms", join_spec.within_ms, "_paired"
    )
    return flagged_df.filter("NOT _paired").drop("_paired")
