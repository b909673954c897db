"""Streaming aggregations backed by Spark's built-in state store."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.sinks.keyed_table import MaxByMerge, KeyedTable
from panewise.sinks.outputs import VersionedTable
from panewise.streaming.runs import Run
from panewise.streaming.state_store import CLOCK_OFFSET_MS, with_late_row_check

# Maps a value column to named Spark aggregates, which allow partial aggregation before the shuffle.
Combiner = Callable[[Column], Mapping[str, Column]]

# Number of published versions a long-running job retains for readers that are still using them.
_RETAINED_VERSIONS = 100


def combine_globally(
    run: Run, stream: DataFrame, value: str, combiner: Combiner
) -> DataFrame:
    """Publish a single-row global aggregate after every batch and return the latest version."""
    totals_table = VersionedTable(
        run.spark, run.path("totals"), keep=_RETAINED_VERSIONS
    )
    publish = with_late_row_check(run.spark, totals_table.add, totals_table)
    run.each_batch(
        stream.agg(*_build_aggregates(combiner, value)), publish, output_mode="complete"
    )
    return totals_table.read()


def combine_windows(
    run: Run,
    stream: DataFrame,
    value: str,
    combiner: Combiner,
    *,
    time: str,
    size_ms: int,
    slide_ms: int | None = None,
    delay_ms: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Maintain a table of aggregates per key and window, and return its contents.

    Windows are epoch-aligned and overlap if ``slide_ms`` is less than ``size_ms``. Empty windows
    produce no rows. Each batch upserts the windows it changed, so the table includes open windows.
    A window's state is evicted once ``time`` is ``delay_ms`` past its end. A row that arrives for
    an evicted window fails the job with ``ArrivalOrderError``.
    """
    slide_ms = slide_ms or size_ms
    offset_ms = CLOCK_OFFSET_MS - CLOCK_OFFSET_MS % slide_ms
    window = F.window("_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    aggregated_df = (
        stream.withColumn("_time", F.timestamp_millis(F.col(time) + offset_ms))
        .withWatermark("_time", f"{delay_ms + run.disorder_ms} milliseconds")
        .groupBy(*keys, window)
        .agg(*_build_aggregates(combiner, value))
        .withColumn("window", F.unix_millis("window.start") - offset_ms)
        .withColumnRenamed("window", "window_start_ms")
    )
    merge_latest = MaxByMerge(["window_start_ms", *keys], ["updated_in"])
    table = KeyedTable(run.spark, run.path("windows"), merge_latest)

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            updates_df.withColumn("updated_in", F.lit(batch_id)),
            batch_id,
            is_merged=True,
        )

    run.each_batch(
        aggregated_df,
        with_late_row_check(run.spark, upsert, table),
        output_mode="update",
    )
    return table.read().drop("updated_in")


def _build_aggregates(combiner: Combiner, value: str) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in combiner(F.col(value)).items()]
