"""Traffic metrics: views, unique viewers and load times over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, floor_to_window
from panewise.operators.sets import union_all
from panewise.operators.sketches import distinct_summaries, estimate_distinct
from panewise.operators.watermarks import TumblingWindows
from panewise.plans.tables import has_plausible_time, read_table, stream_table
from panewise.session import new_work_folder
from panewise.sinks.keyed_table import SumMerge, KeyedTable
from panewise.sinks.outputs import Snapshot
from panewise.streaming.aggregates import combine_windows
from panewise.streaming.combiners import (
    MergeableCombiner,
    distinct_count,
    maximum,
    mean,
)
from panewise.streaming.panes import AfterWatermark, PaneSpec, Trigger, write_panes
from panewise.streaming.runs import Run

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1_000


def segment_views_hourly(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Incrementally maintain a table of view counts per hour and member segment.

    Each batch is pre-aggregated by member and hour before joining to profiles, so even a hot key
    such as a bot contributes only one row per hour to the join.
    """
    run = run or Run.backfill(spark)
    group_keys = ["window_start_ms", "segment"]
    table = KeyedTable(
        spark, run.path("segment-views"), SumMerge(group_keys, ["views"])
    )

    def upsert_counts(views: DataFrame, batch_id: int) -> None:
        counts = views.groupBy("member_id", "window_start_ms").agg(
            F.count("*").alias("views")
        )
        segments = read_table(spark, data_dir, "member_profiles").select(
            "member_id", "segment"
        )
        table.upsert(counts.join(segments, "member_id"), batch_id)

    member_views = (
        stream_table(run, data_dir, "page_view_log")
        .filter(F.col("member_id").isNotNull() & has_plausible_time())
        .select(
            "member_id", floor_to_window("event_ms", HOUR_MS).alias("window_start_ms")
        )
    )
    run.each_batch(member_views, upsert_counts)
    return table.read()


def top_pages_hourly(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pages by distinct views in each hour, with their titles."""
    rank_window = Window.partitionBy("hour_ms").orderBy(F.desc("views"), "page_id")
    top_pages = (
        read_table(spark, data_dir, "page_view_log")
        .filter("page_id IS NOT NULL")
        .groupBy(floor_to_window("event_ms", HOUR_MS).alias("hour_ms"), "page_id")
        .agg(F.count_distinct("view_id").alias("views"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    enriched = top_pages.join(
        read_table(spark, data_dir, "page_catalog"), "page_id", "left"
    )
    return enriched.select("hour_ms", "place", "page_id", "views", "title")


def approx_unique_members(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct viewers per page, both daily and across all days (null ``day_ms``).

    Both use persisted daily sketches, so any date range can be queried without rescanning the log.
    """
    snapshot = Snapshot(spark, folder or new_work_folder(spark, "viewer-summaries"))
    views = (
        read_table(spark, data_dir, "page_view_log")
        .dropna(subset=["member_id", "page_id"])
        .withColumn("day_ms", floor_to_window("log_ms", DAY_MS))
    )
    snapshot.replace(distinct_summaries(views, ["page_id", "day_ms"], "member_id"))
    sketches = snapshot.read()
    grouping_sets = (["page_id", "day_ms"], ["page_id"])
    return union_all(
        estimate_distinct(sketches, keys, "members") for keys in grouping_sets
    )


def _load_time_percentiles(load_ms: Column) -> dict[str, Column]:
    percentiles = F.percentile_approx(load_ms, [0.5, 0.95], _PERCENTILE_ACCURACY)
    return {"loads": F.count("*"), "p50_ms": percentiles[0], "p95_ms": percentiles[1]}


def approx_load_percentiles(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate the median and 95th-percentile load time per arrival hour and platform."""
    run = run or Run.backfill(spark)
    views = stream_table(run, data_dir, "page_view_log").filter("load_ms >= 0")
    return combine_windows(
        run,
        views.select("log_ms", "device.platform", "load_ms"),
        "load_ms",
        _load_time_percentiles,
        time="log_ms",
        size_ms=HOUR_MS,
        delay_ms=0,
        keys=["platform"],
    ).selectExpr("window_start_ms AS hour_ms", "platform", "loads", "p50_ms", "p95_ms")


def load_stats_combiner() -> MergeableCombiner:
    """Return a combiner for the maximum and mean load time and the distinct page count."""
    load_time_stats = maximum("load_ms", "max_load_ms") + mean(
        "load_ms", "mean_load_ms"
    )
    return load_time_stats + distinct_count("page_id", "pages")


def load_time_combiner_panes(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    combiner: MergeableCombiner | None = None,
    trigger: Trigger = AfterWatermark(5 * MINUTE_MS),
) -> DataFrame:
    """Emit early and on-time load metrics per platform and hour using ``combiner`` and ``trigger``.

    Panes are accumulating: each covers all of its group's views so far. Views without a valid load
    time are filtered out.
    """
    run = run or Run.backfill(spark)
    views = stream_table(run, data_dir, "page_view_log").filter("load_ms >= 0")
    pane_spec = PaneSpec(
        trigger,
        TumblingWindows(HOUR_MS),
        keys=["platform"],
        accumulating=True,
        combiner=combiner or load_stats_combiner(),
    )
    return write_panes(run, views.select("*", "device.platform"), pane_spec).drop(
        "records"
    )
