"""Sessionization: grouping each key's rows into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.time import floor_to_window


def build_partial_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int
) -> DataFrame:
    """Aggregate to ``first_ms``, ``last_ms`` and ``records`` per key and gap-sized time bucket.

    Rows in a bucket are at most ``gap_ms`` apart, so they belong to the same session. Even a hot
    key yields only one partial session per bucket, and aggregation starts before the shuffle.
    """
    return (
        df.groupBy(*keys, floor_to_window(time_col, gap_ms + 1).alias("_cell"))
        .agg(
            F.min(time_col).alias("first_ms"),
            F.max(time_col).alias("last_ms"),
            F.count("*").alias("records"),
        )
        .drop("_cell")
    )


def merge_sessions(sessions: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_ms`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    previous_expiry = (
        F.max("last_ms").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + gap_ms
    )
    starts_session = previous_expiry.isNull() | (F.col("first_ms") > previous_expiry)
    return (
        sessions.withColumn("_start", F.when(starts_session, F.col("first_ms")))
        .withColumn("first_ms", F.max("_start").over(window))
        .groupBy(*keys, "first_ms")
        .agg(F.max("last_ms").alias("last_ms"), F.sum("records").alias("records"))
    )
