"""Global and windowed aggregations of metric readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.columns import sum_or_zero
from panewise.functions.time import HOUR_MS, MINUTE_MS, floor_to_window
from panewise.operators.sets import union_labelled
from panewise.plans.tables import (
    MAX_SKEW_MS,
    deduplicate_by_offset,
    has_plausible_time,
    read_table,
    stream_table,
)
from panewise.session import new_work_folder
from panewise.sinks.keyed_table import MaxByMerge, KeyedTable
from panewise.sinks.outputs import Snapshot
from panewise.streaming.aggregates import Combiner, combine_globally, combine_windows
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, run_in_steps

# Twice the maximum skew: one event's clock can be that far ahead while another event is that late.
_LOSSLESS_DELAY_MS = 2 * MAX_SKEW_MS


def keyed_max_and_mean(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the global maximum and per-key mean as two outputs from a single scan of the log."""
    folder = folder or new_work_folder(spark, "max-and-mean")
    mean_output = Snapshot(spark, f"{folder}/mean")
    max_output = Snapshot(spark, f"{folder}/max")
    mean_output.replace(
        read_table(spark, data_dir, "metric_log")
        .groupBy("metric_key")
        .agg(F.avg("reading").alias("mean_reading"), F.max("reading").alias("key_max"))
    )
    key_stats = mean_output.read()
    max_output.replace(key_stats.agg(F.max("key_max").alias("max_reading")))
    combined = union_labelled(
        {"max": max_output.read(), "mean": key_stats}, "output_name"
    )
    return combined.select("output_name", "metric_key", "max_reading", "mean_reading")


def _count_sum_max(reading: Column) -> dict[str, Column]:
    return {
        "records": F.count("*"),
        "readings": F.count(reading),
        "total": sum_or_zero(reading),
        "max_reading": F.max(reading),
    }


def global_running_totals(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute a global running count, sum and maximum, republished after each micro-batch."""
    run = run or Run.backfill(spark)
    readings = stream_table(run, data_dir, "metric_log")
    return combine_globally(run, readings, "reading", _count_sum_max)


def spread_and_magnitude(reading: Column) -> dict[str, Column]:
    """Return aggregate expressions for the count, range and root mean square.

    Squares are summed as decimals to avoid 64-bit overflow.
    """
    long_reading = reading.cast("bigint")
    sum_of_squares = F.sum((long_reading * long_reading).cast("decimal(28,0)"))
    return {
        "readings": F.count(reading),
        "spread": F.max(long_reading) - F.min(long_reading),
        "root_mean_square": F.sqrt(sum_of_squares.cast("double") / F.count(reading)),
    }


def custom_combiner_windows(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    combiner: Combiner = spread_and_magnitude,
) -> DataFrame:
    """Aggregate readings in hourly windows with ``combiner``. Empty windows produce no row."""
    run = run or Run.backfill(spark)
    return combine_windows(
        run,
        _stream_valid_readings(run, data_dir),
        "reading",
        combiner,
        time="event_ms",
        size_ms=HOUR_MS,
        delay_ms=_LOSSLESS_DELAY_MS,
    )


def sliding_metric_means(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute the mean per key over 15-minute windows that slide every 5 minutes."""
    run = run or Run.backfill(spark)
    return combine_windows(
        run,
        _stream_valid_readings(run, data_dir),
        "reading",
        lambda reading: {"readings": F.count(reading), "mean_reading": F.avg(reading)},
        time="event_ms",
        size_ms=15 * MINUTE_MS,
        slide_ms=5 * MINUTE_MS,
        delay_ms=_LOSSLESS_DELAY_MS,
        keys=["metric_key"],
    )


def _stream_valid_readings(run: Run, data_dir: str) -> DataFrame:
    readings = stream_table(run, data_dir, "metric_log")
    return readings.filter(F.col("reading").isNotNull() & has_plausible_time())


def keyed_window_stats(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain a table of count, sum, maximum and mean per key and hour, ignoring redeliveries.

    Processing in steps allows redeliveries to be deduplicated within a batch, so the state holds
    one row per open window instead of one per record.
    """
    run = run or Run.backfill(spark)
    group_keys = ["metric_key", "window_start_ms"]
    table = KeyedTable(
        spark, run.path("window-stats"), MaxByMerge(group_keys, ["updated_ms"])
    )

    def upsert_window_stats(step: Step, batch_df: DataFrame) -> None:
        partial_stats = deduplicate_by_offset(
            batch_df, "log_ms", *group_keys, "reading"
        ).select(
            *group_keys,
            F.col("log_ms").alias("updated_ms"),
            F.col("reading").isNotNull().cast("bigint").alias("readings"),
            F.col("reading").cast("bigint").alias("total"),
            F.col("reading").alias("max_reading"),
        )
        stats = (
            step.with_carried("open-windows", partial_stats)
            .groupBy(*group_keys)
            .agg(
                F.max("updated_ms").alias("updated_ms"),
                F.sum("readings").alias("readings"),
                sum_or_zero("total").alias("total"),
                F.max("max_reading").alias("max_reading"),
            )
        )
        is_window_open = F.col("window_start_ms") > step.now_ms - MAX_SKEW_MS - HOUR_MS
        stats = step.carry_part("open-windows", stats, is_window_open)
        updated_stats = stats.filter(step.is_new("updated_ms"))
        mean = F.try_divide("total", "readings")
        table.upsert(
            updated_stats.withColumn("mean_reading", mean), step.number, is_merged=True
        )

    readings = stream_table(run, data_dir, "metric_log").filter(has_plausible_time())
    windowed_readings = readings.withColumn(
        "window_start_ms", floor_to_window("event_ms", HOUR_MS)
    )
    run_in_steps(run, [windowed_readings], upsert_window_stats)
    return table.read().drop("updated_ms")
