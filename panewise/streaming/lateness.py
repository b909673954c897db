"""Exact watermark tracking across steps, and routing of rows that exceed the allowed lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.operators.lookup import lookup
from panewise.operators.watermarks import (
    TumblingWindows,
    arrival_watermarks,
    event_progress,
)
from panewise.sinks.outputs import Output, fan_out
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, run_in_steps


def with_prior_watermark_row(step: Step, df: DataFrame) -> DataFrame:
    """Return the step's rows plus one synthetic row that restores the previous watermark."""
    combined_df = step.with_carried("watermark", df)
    progress_df = combined_df.agg(
        F.max("log_ms").alias("log_ms"), F.max(event_progress()).alias("event_ms")
    )
    step.carry("watermark", progress_df.dropna())
    return combined_df


def split_by_lateness(
    run: Run,
    stream: DataFrame,
    windows: TumblingWindows,
    accepted_output: Output,
    too_late_output: Output,
) -> None:
    """Route each row to one output by lateness, adding ``watermark_ms`` and ``window_start_ms``."""

    def process_step(step: Step, df: DataFrame) -> None:
        watermarks_df = step.measure(
            arrival_watermarks(with_prior_watermark_row(step, df))
        )
        enriched_df = lookup(df, watermarks_df, ["log_ms"]).select(
            *df.columns, "watermark_ms", windows.start().alias("window_start_ms")
        )
        is_too_late = windows.is_too_late()
        fan_out(
            enriched_df,
            step.number,
            {accepted_output: ~is_too_late, too_late_output: is_too_late},
        )

    run_in_steps(run, [stream], process_step)
