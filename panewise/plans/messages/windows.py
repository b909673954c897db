"""Message counts over five-second tumbling windows, and the effect of late data on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.columns import sum_or_zero
from panewise.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to_window,
    shift_timestamp,
)
from panewise.operators.watermarks import TumblingWindows, arrival_watermarks
from panewise.plans.tables import read_table, stream_table
from panewise.sinks.keyed_table import SumMerge, KeyedTable
from panewise.sources.logs import POSITION_COLUMNS
from panewise.streaming.lateness import split_by_lateness
from panewise.streaming.panes import (
    ON_TIME,
    AfterDelay,
    PaneSpec,
    fire_aggregated_panes,
    aggregate_arrivals,
    write_panes,
)
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, run_in_steps
from panewise.streaming.wall_clock import DROPPED, count_by_wall_clock, write_until_idle

WINDOWS = TumblingWindows(5 * SECOND_MS, lateness_ms=SECOND_MS)
_FIRING_DELAY_MS = 5 * SECOND_MS
_LATENESS_CHOICES_MS = (0, SECOND_MS, 5 * SECOND_MS, MINUTE_MS, 5 * MINUTE_MS)


def timed_window_count(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit each window's count once, five seconds after its first message arrives.

    ``missed`` counts messages left out of that single firing. It can grow long after the result is
    written, so the total count per window is maintained in a separate table.
    """
    run = run or Run.backfill(spark)
    line_sink = run.output("lines")
    counts = KeyedTable(
        spark, run.path("all-messages"), SumMerge(["window_start_ms"], ["seen"])
    )
    pane_spec = PaneSpec(AfterDelay(_FIRING_DELAY_MS, repeat=False), WINDOWS)

    def process_step(step: Step, batch_df: DataFrame) -> None:
        arrivals = aggregate_arrivals(step, batch_df, pane_spec)
        fired_panes = fire_aggregated_panes(step, arrivals, pane_spec).select(
            "window_start_ms",
            "fired_ms",
            F.col("records").alias("messages"),
            F.concat(F.lit("Count in window is "), "records").alias("line"),
        )
        line_sink.append(fired_panes, step.number)
        counts.upsert(
            arrivals.selectExpr("window_start_ms", "records AS seen"), step.number
        )

    messages = stream_table(run, data_dir, "message_log").select(
        *pane_spec.input_columns
    )
    run_in_steps(run, [messages], process_step)
    return (
        line_sink.read()
        .join(counts.read(), "window_start_ms")
        .selectExpr(
            "window_start_ms",
            "fired_ms",
            "messages",
            "seen - messages AS missed",
            "line",
        )
    )


def repeating_window_panes(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit window counts on a repeating five-second trigger; each accepted message counts once."""
    run = run or Run.backfill(spark)
    messages = stream_table(run, data_dir, "message_log")
    return write_panes(
        run, messages, PaneSpec(AfterDelay(_FIRING_DELAY_MS), WINDOWS)
    ).selectExpr("window_start_ms", "pane_index", "fired_ms", "records AS messages")


def late_record_side_output(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return messages that arrived after their window expired, kept intact in a side output."""
    run = run or Run.backfill(spark)
    late_sink = run.output("too-late")
    messages = stream_table(run, data_dir, "message_log")
    split_by_lateness(run, messages, WINDOWS, run.output("accepted"), late_sink)
    return late_sink.read().select(
        *POSITION_COLUMNS, "msg_key", "event_ms", "window_start_ms", "watermark_ms"
    )


def lateness_tradeoff(
    spark: SparkSession, data_dir: str, choices_ms: Sequence[int] = _LATENESS_CHOICES_MS
) -> DataFrame:
    """Count the dropped messages and affected windows for each allowed lateness value."""
    messages = read_table(spark, data_dir, "message_log")
    # Pre-aggregate: messages with the same window and arrival time are kept or dropped together.
    arrivals = messages.groupBy("log_ms", WINDOWS.start().alias("event_ms")).count()
    dropped_count_columns = {
        lateness_ms: f"dropped_{lateness_ms}" for lateness_ms in choices_ms
    }

    def count_dropped(lateness_ms: int) -> Column:
        is_too_late = TumblingWindows(WINDOWS.size_ms, lateness_ms).is_too_late()
        return sum_or_zero(F.when(is_too_late, F.col("count")))

    window_counts = (
        arrivals.join(arrival_watermarks(messages), "log_ms")
        .groupBy("event_ms")
        .agg(
            F.sum("count").alias("messages"),
            *[
                count_dropped(lateness_ms).alias(name)
                for lateness_ms, name in dropped_count_columns.items()
            ],
        )
    )
    outcomes = [
        F.struct(
            F.lit(lateness_ms).cast("bigint").alias("lateness_ms"),
            (sum_or_zero("messages") - sum_or_zero(name)).alias("kept"),
            sum_or_zero(name).alias("dropped"),
            F.count_if(F.col(name) > 0).alias("windows_affected"),
        )
        for lateness_ms, name in dropped_count_columns.items()
    ]
    return window_counts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def wall_clock_panes(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    window_ms: int = MINUTE_MS,
    delay_ms: int = SECOND_MS,
    lateness_ms: int = HOUR_MS,
) -> DataFrame:
    """Emit live message counts on processing-time timers, even while the input is idle.

    ``delayed`` panes count a window's messages since its previous pane, as does the ``on_time``
    pane emitted when the watermark closes it. Messages more than ``lateness_ms`` after that are
    reported as ``dropped``. ``early`` panes hold the global window's running count, which persists
    across idle periods. ``opened_ms`` and ``fired_ms`` are wall-clock timestamps.
    """
    run = run or Run.backfill(spark)
    event_and_global_windows = F.array(
        floor_to_window("event_ms", window_ms), F.lit(None)
    )
    windowed = (
        stream_table(run, data_dir, "message_log")
        .withColumn(
            "window_start_ms", F.explode(F.array_distinct(event_and_global_windows))
        )
        .withColumn("end_ms", shift_timestamp("window_start_ms", window_ms))
    )
    fired_panes = count_by_wall_clock(
        windowed, ["window_start_ms"], "end_ms", delay_ms, lateness_ms
    )
    is_global = F.col("window_start_ms").isNull()
    timing = F.col("timing")
    firing_type = F.when(is_global, "early").when(
        timing.isin(ON_TIME, DROPPED), F.lower(timing)
    )
    panes = fired_panes.select(
        firing_type.otherwise("delayed").alias("firing"),
        "window_start_ms",
        "pane_index",
        "timing",
        "opened_ms",
        "fired_ms",
        F.when(is_global, F.col("records_so_far"))
        .otherwise(F.col("records"))
        .alias("messages"),
        F.col("records_so_far").alias("messages_so_far"),
    )
    return write_until_idle(run, panes, "panes", delay_ms)
