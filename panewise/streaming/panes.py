"""Windowed aggregations with triggers, panes and allowed lateness.

Terminology follows the Dataflow model (Akidau et al., 2015). A window can emit several results,
called panes: ``EARLY`` panes before the watermark reaches its end, an ``ON_TIME`` pane when it
does, and ``LATE`` panes until it expires. Spark's trigger applies to a whole query, whereas these
triggers apply per key and window. They use ``log_ms`` as their clock, so results are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.time import (
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    SECOND_MS,
    floor_to_window,
)
from panewise.operators.lookup import lookup
from panewise.operators.sets import union_all
from panewise.operators.skew import detect_hot_keys
from panewise.operators.timers import with_timers
from panewise.operators.watermarks import TumblingWindows, window_deadlines
from panewise.sources.literals import literal_collection
from panewise.streaming.combiners import MergeableCombiner, PartialAggregate, total
from panewise.streaming.lateness import with_prior_watermark_row
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, append_steps

EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"

# Sentinel arrival time, before any step, for the state row that aggregates a group's fired panes.
_HISTORY_MS = MIN_TIMESTAMP_MS - 2**61


@dataclass(frozen=True)
class AfterDelay:
    """Fire ``delay_ms`` after a pane's first row arrives.

    Without ``repeat``, a window fires only once and its later rows are not included in any pane.
    """

    delay_ms: int
    repeat: bool = True


@dataclass(frozen=True)
class AfterWatermark:
    """Fire when the window closes, and again at each timestamp when late rows arrive.

    With ``delay_ms``, also fire early, that long after a pane's first row. Closing the window
    cancels any pending timer and includes the rows that arrive exactly at the closing time.
    """

    delay_ms: int | None = None


Trigger = AfterDelay | AfterWatermark


@dataclass(frozen=True)
class PaneSpec:
    """Pane configuration. Without ``windows``, a single global window closes when the input ends.

    Each pane reports ``records``, the ``total`` of the ``value`` column and the ``combiner``
    results. These cover all rows so far if ``accumulating``, otherwise only the pane's own rows.
    """

    trigger: Trigger
    windows: TumblingWindows | None = None
    keys: Sequence[str] = ()
    value: str | None = None
    accumulating: bool = False
    combiner: MergeableCombiner = MergeableCombiner()

    @property
    def group(self) -> list[str]:
        return [*self.keys, "window_start_ms"] if self.windows else list(self.keys)

    @property
    def input_columns(self) -> list[str]:
        time_columns = ["log_ms", "event_ms"] if self.windows else ["log_ms"]
        return list(dict.fromkeys([*time_columns, *self.keys, *self.amounts.inputs]))

    @property
    def amounts(self) -> MergeableCombiner:
        """The combiner for all per-group aggregates. Its ``panes`` partial counts the firings."""
        counts = {"records": F.count("*"), "panes": F.lit(0).cast("bigint")}
        count_combiner = MergeableCombiner(
            partials={
                name: PartialAggregate(count, F.sum) for name, count in counts.items()
            },
            results={"records": F.coalesce("records", F.lit(0))},
        )
        return (
            count_combiner + total(self.value, "total")
            if self.value
            else count_combiner
        ) + self.combiner


def write_panes(
    run: Run, stream: DataFrame, panes: PaneSpec, output_name: str = "panes"
) -> DataFrame:
    """Append each pane of a stream to the named output once and return the output's contents."""
    projected_df = stream.select(*panes.input_columns)
    return append_steps(
        run, output_name, [projected_df], partial(fire_panes, panes=panes)
    )


def select_panes(fired_df: DataFrame, *timings: str) -> DataFrame:
    """Return the panes that fired with one of the given timings."""
    return fired_df.filter(F.col("timing").isin(*timings))


def fire_panes(step: Step, rows: DataFrame, panes: PaneSpec) -> DataFrame:
    """Return the panes that fire during a step.

    Columns: the keys, ``window_start_ms`` if windowed, ``pane_index`` (zero-based), ``timing``,
    ``fired_ms`` (null if triggered by the end of input), ``records`` and the other aggregates.
    """
    return fire_aggregated_panes(step, aggregate_arrivals(step, rows, panes), panes)


def aggregate_arrivals(step: Step, rows: DataFrame, panes: PaneSpec) -> DataFrame:
    """Compute and cache partial aggregates per group and arrival time.

    This is the only stage that reads the raw rows. The state has the same structure: per group,
    one arrival for all fired panes and one for the pane that is still open.
    """
    aggregates = [
        agg.of_rows.alias(name) for name, agg in panes.amounts.partials.items()
    ]
    if panes.windows:
        rows = rows.withColumn("window_start_ms", panes.windows.start())
        aggregates.append(F.max("event_ms").alias("event_ms"))
    return step.cache(rows.groupBy(*panes.group, "log_ms").agg(*aggregates))


def fire_aggregated_panes(
    step: Step, new_arrivals_df: DataFrame, panes: PaneSpec
) -> DataFrame:
    """Like ``fire_panes``, but for rows already aggregated by ``aggregate_arrivals``."""
    arrivals_df = _accepted_arrivals(step, new_arrivals_df, panes)
    if panes.trigger.delay_ms is None:
        arrivals_df = arrivals_df.withColumn("timer_ms", F.lit(None).cast("bigint"))
    else:
        is_hot = detect_hot_keys(new_arrivals_df, panes.group)
        arrivals_df = with_timers(
            arrivals_df, panes.group, "log_ms", panes.trigger.delay_ms, is_hot
        )

    firings_df = _compute_firings(step, arrivals_df, panes)
    if not step.is_final:
        firings_df = step.cache(firings_df)
        step.carry("panes", _retain_open_groups(step, firings_df, panes))

    # Each group has one row per firing here, not per record. EARLY sorts first on timestamp ties.
    running_window = Window.partitionBy(*panes.group).orderBy("fired_ms", "timing")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggregates = {
        name: agg.merged(F.col(name), running_window)
        for name, agg in panes.amounts.partials.items()
        if panes.accumulating or name == "panes"
    }
    is_due = F.col("fired_ms").between(step.since_ms, step.now_ms - 1)
    fired_df = firings_df.withColumns(running_aggregates).filter(is_due)
    if isinstance(panes.trigger, AfterDelay) and not panes.trigger.repeat:
        fired_df = fired_df.filter("panes = 1")
    return fired_df.select(
        *panes.group,
        (F.col("panes") - 1).alias("pane_index"),
        "timing",
        F.nullif("fired_ms", F.lit(MAX_TIMESTAMP_MS)).alias("fired_ms"),
        *[result.alias(name) for name, result in panes.amounts.results.items()],
    )


def _accepted_arrivals(
    step: Step, new_arrivals_df: DataFrame, panes: PaneSpec
) -> DataFrame:
    """Add window deadlines to new and stored arrivals, dropping those after window expiry."""
    state_dfs = step.carried("panes")
    arrivals_df = union_all(
        [
            new_arrivals_df.select(*panes.group, "log_ms", *panes.amounts.partials),
            *state_dfs,
        ]
    )
    if not panes.group:
        # The global window exists from the start, so it closes even if the input is empty.
        placeholder_df = literal_collection(
            new_arrivals_df.sparkSession, [_HISTORY_MS], "log_ms bigint"
        )
        arrivals_df = union_all([arrivals_df, placeholder_df])
    if not panes.windows:
        return arrivals_df.withColumns(
            {
                "closed_ms": F.lit(MAX_TIMESTAMP_MS),
                "expired_ms": F.lit(MAX_TIMESTAMP_MS),
            }
        )

    # Windows in state need their deadlines even if they receive no rows in this step.
    stored_window_dfs = [
        state_df.selectExpr("log_ms", "window_start_ms AS event_ms")
        for state_df in state_dfs
    ]
    progress_df = with_prior_watermark_row(
        step, new_arrivals_df.select("log_ms", "event_ms")
    )
    deadlines_df = step.measure(
        window_deadlines(union_all([progress_df, *stored_window_dfs]), panes.windows)
    )
    return lookup(arrivals_df, deadlines_df, ["window_start_ms"]).filter(
        "log_ms <= expired_ms"
    )


def _compute_firings(step: Step, arrivals_df: DataFrame, panes: PaneSpec) -> DataFrame:
    """Return one row per past, current or pending firing, with partial aggregates of its rows."""
    partials = panes.amounts.partials
    is_primary_firing = F.col("_place") == 0
    firing_keys = [*panes.group, "expired_ms", "timing", "fired_ms"]
    assigned_df = (
        arrivals_df.select(
            "*", F.posexplode(_assign_firings(panes.trigger)).alias("_place", "_firing")
        )
        .select("*", "_firing.*")
        .withColumns(
            {
                name: F.when(is_primary_firing, F.col(name))
                for name in ("log_ms", *partials)
            }
        )
    )
    if any(agg.reduce for agg in partials.values()):
        # Pre-aggregate per second to keep the collected arrays small.
        assigned_df = _merge_arrivals(
            assigned_df, [*firing_keys, floor_to_window("log_ms", SECOND_MS)], panes
        )
    pane_count = F.when(step.is_new("fired_ms"), 1).otherwise(F.col("panes"))
    return _merge_arrivals(assigned_df, firing_keys, panes).withColumn(
        "panes", pane_count
    )


def _merge_arrivals(
    arrivals_df: DataFrame, group_keys: Sequence[Column | str], panes: PaneSpec
) -> DataFrame:
    partials = panes.amounts.partials.items()
    aggregates = [agg.merged(F.col(name)).alias(name) for name, agg in partials]
    return arrivals_df.groupBy(*group_keys).agg(
        F.min("log_ms").alias("log_ms"), *aggregates
    )


def _assign_firings(trigger: Trigger) -> Column:
    """Return an array of the firing that includes an arrival's rows, then any required follow-up."""
    arrival_ms = F.col("log_ms")
    timer_ms = F.col("timer_ms")
    closed_ms = F.col("closed_ms")

    def build_firing(timing: str, fired_ms: Column) -> Column:
        return F.struct(F.lit(timing).alias("timing"), fired_ms.alias("fired_ms"))

    if isinstance(trigger, AfterDelay):
        return F.array(
            F.when(timer_ms <= closed_ms, build_firing(EARLY, timer_ms)).otherwise(
                build_firing(LATE, timer_ms)
            )
        )
    on_time_firing = build_firing(ON_TIME, closed_ms)
    return (
        F.when(arrival_ms > closed_ms, F.array(build_firing(LATE, arrival_ms)))
        .when(
            timer_ms <= closed_ms,
            F.array(build_firing(EARLY, timer_ms), on_time_firing),
        )
        .otherwise(F.array(on_time_firing))
    )


def _retain_open_groups(
    step: Step, firings_df: DataFrame, panes: PaneSpec
) -> DataFrame:
    """Return the arrivals to keep in state, evicting expired groups with no pending firings."""
    is_pending = F.col("fired_ms") >= step.now_ms
    has_pending = F.max(is_pending).over(Window.partitionBy(*panes.group))
    flagged_df = firings_df.withColumns(
        {
            "_is_open": (F.col("expired_ms") >= step.now_ms) | has_pending,
            "_is_pending": is_pending,
            "log_ms": F.when(is_pending, F.col("log_ms")).otherwise(_HISTORY_MS),
            "panes": F.when(is_pending, 0).otherwise(F.col("panes")),
        }
    )
    merged_df = _merge_arrivals(
        flagged_df.filter("_is_open"), [*panes.group, "_is_pending"], panes
    )
    return merged_df.filter("records > 0").drop("_is_pending")
