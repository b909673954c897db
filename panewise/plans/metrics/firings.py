"""Metric sums emitted by timer and watermark triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import HOUR_MS, MINUTE_MS
from panewise.operators.watermarks import TumblingWindows
from panewise.plans.tables import stream_table
from panewise.streaming.panes import (
    EARLY,
    AfterDelay,
    AfterWatermark,
    PaneSpec,
    select_panes,
    write_panes,
)
from panewise.streaming.runs import Run

_FIRING_DELAY_MS = 5 * MINUTE_MS


def early_firing_sum(
    spark: SparkSession, data_dir: str, run: Run | None = None, early_only: bool = False
) -> DataFrame:
    """Emit the global running sum five minutes after each pane's first row and at end of input.

    A global window closes only when the input ends, so consumers of a live stream only see early
    panes. Set ``early_only`` to return just those panes.
    """
    pane_spec = PaneSpec(
        AfterWatermark(_FIRING_DELAY_MS), value="reading", accumulating=True
    )
    fired_panes = _write_metric_panes(spark, data_dir, run, pane_spec).drop("records")
    return select_panes(fired_panes, EARLY) if early_only else fired_panes


def closed_window_sums(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit each hourly window's final count and sum once, when the watermark passes its end."""
    pane_spec = PaneSpec(AfterWatermark(), TumblingWindows(HOUR_MS), value="reading")
    return _write_metric_panes(spark, data_dir, run, pane_spec).select(
        "window_start_ms", F.col("fired_ms").alias("closed_ms"), "records", "total"
    )


def keyed_window_panes(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit hourly sums per key as early, on-time and late panes, allowing one hour of lateness."""
    pane_spec = PaneSpec(
        AfterWatermark(_FIRING_DELAY_MS),
        TumblingWindows(HOUR_MS, lateness_ms=HOUR_MS),
        keys=["metric_key"],
        value="reading",
        accumulating=True,
    )
    return _write_metric_panes(spark, data_dir, run, pane_spec).drop("records")


def discarding_key_panes(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit incremental sums per key, five minutes after each pane's first reading is buffered."""
    pane_spec = PaneSpec(
        AfterDelay(_FIRING_DELAY_MS), keys=["metric_key"], value="reading"
    )
    return _write_metric_panes(spark, data_dir, run, pane_spec).drop("timing")


def _write_metric_panes(
    spark: SparkSession, data_dir: str, run: Run | None, panes: PaneSpec
) -> DataFrame:
    run = run or Run.backfill(spark)
    return write_panes(run, stream_table(run, data_dir, "metric_log"), panes)
