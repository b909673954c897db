"""Hourly view counts per page, updated incrementally with one run per arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import DAY_MS, HOUR_MS, floor_to_window
from panewise.plans.tables import deduplicate_by_offset, read_table
from panewise.session import new_work_folder
from panewise.sinks.keyed_table import MaxByMerge, KeyedTable


class HourlyCounts:
    """A persisted table of view counts per event-time hour and page.

    Each daily run's counts are stored separately and superseded by a later run for the same day.
    Reruns therefore never double-count, and they complete a partially processed day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        max_views_merge = MaxByMerge(["hour_ms", "page_id", "day_ms"], ["views"])
        self._table = KeyedTable(spark, folder, max_views_merge)

    def merge_day(self, views: DataFrame, day_ms: int) -> None:
        """Upsert counts per event-time hour and page for views that arrived on one UTC day."""
        daily_views = views.filter(F.col("log_ms").between(day_ms, day_ms + DAY_MS - 1))
        counts = (
            deduplicate_by_offset(daily_views, "event_ms", "page_id")
            .groupBy(floor_to_window("event_ms", HOUR_MS).alias("hour_ms"), "page_id")
            .agg(
                F.lit(day_ms).cast("bigint").alias("day_ms"),
                F.count("*").alias("views"),
            )
        )
        self._table.upsert(counts, is_merged=True)

    def merged_days(self) -> list[int]:
        """Return the arrival days that have contributed views, oldest first."""
        return (
            _distinct_days(self._table.read(), "day_ms")
            if self._table.batch_ids()
            else []
        )

    def read(self) -> DataFrame:
        """Return total ``views`` and the count of contributing daily ``runs`` per hour and page."""
        grouped = self._table.read().groupBy("hour_ms", "page_id")
        return grouped.agg(F.sum("views").alias("views"), F.count("*").alias("runs"))


def hourly_counts_daily_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build hourly view counts per page in daily runs, updating earlier hours with late data.

    Processes the days missing from ``folder`` and reprocesses the latest merged day.
    """
    counts = HourlyCounts(spark, folder or new_work_folder(spark, "hourly-counts"))
    views = read_table(spark, data_dir, "page_view_log")
    completed_days = counts.merged_days()[:-1]
    # Run once even if the log is empty, so that the table is created.
    for day_ms in _distinct_days(views, "log_ms") or [0]:
        if day_ms not in completed_days:
            counts.merge_day(views, day_ms)
    return counts.read()


def _distinct_days(df: DataFrame, time_col: str) -> list[int]:
    return sorted(df.agg(F.collect_set(floor_to_window(time_col, DAY_MS))).first()[0])
