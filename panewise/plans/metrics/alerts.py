"""Metric alerts: new maximums, inactive keys and anomaly scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panewise.functions.time import DAY_MS, MINUTE_MS, floor_to_window
from panewise.operators.baselines import learn_baselines, score_against_baselines
from panewise.plans.tables import deduplicate_by_offset, read_table, stream_table
from panewise.session import new_work_folder
from panewise.sinks.outputs import Snapshot
from panewise.sources.logs import POSITION_COLUMNS
from panewise.streaming.keyed import new_high_marks, silences
from panewise.streaming.runs import Run
from panewise.streaming.steps import append_steps


def running_high_marks(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit each reading that exceeds its key's running maximum, with the previous maximum."""
    run = run or Run.backfill(spark)
    readings = stream_table(run, data_dir, "metric_log").drop("event_ms")
    detect_new_highs = partial(new_high_marks, key="metric_key", value="reading")
    new_highs = append_steps(run, "high-marks", [readings], detect_new_highs)
    return new_highs.select(*POSITION_COLUMNS, "metric_key", "reading", "previous_high")


def silent_key_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    timeout_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Emit one alert each time a key is inactive for ``timeout_ms``, even if it never resumes."""
    run = run or Run.backfill(spark)
    arrivals = stream_table(run, data_dir, "metric_log").select("metric_key", "log_ms")
    detect_inactivity = partial(silences, key="metric_key", timeout_ms=timeout_ms)
    return append_steps(run, "alerts", [arrivals], detect_inactivity)


def metric_baseline_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    min_trained_on: int = 10,
) -> DataFrame:
    """Compute each reading's z-score against its key's baseline from previous days.

    Baselines are stored by key and arrival day. Each day is excluded from its own baseline, so an
    anomaly cannot skew the baseline it is scored against.
    """
    baselines = Snapshot(spark, folder or new_work_folder(spark, "baselines"))
    readings = (
        read_table(spark, data_dir, "metric_log")
        .dropna(subset=["metric_key", "reading"])
        .withColumn("day_ms", floor_to_window("log_ms", DAY_MS))
    )
    columns = ("metric_key", "day_ms", "reading")
    baselines.replace(
        learn_baselines(deduplicate_by_offset(readings, *columns), *columns)
    )
    scored = score_against_baselines(
        readings, baselines.read(), *columns, min_trained_on
    )
    return deduplicate_by_offset(scored, "metric_key", "trained_on", "score")
