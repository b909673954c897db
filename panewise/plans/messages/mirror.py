"""Reconciliation checks between the message log and its mirror in an external system."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panewise.functions.columns import sum_or_zero
from panewise.functions.time import MINUTE_MS, floor_to_window
from panewise.operators.sets import bag_difference, missing_rows, union_all
from panewise.plans.tables import deduplicate_by_offset, read_table
from panewise.session import new_work_folder
from panewise.sinks.outputs import Snapshot
from panewise.sources.literals import literal_collection

logger = logging.getLogger(__name__)

# The mirror assigns its own offsets and arrival times, so messages are matched by content.
_CONTENT_COLUMNS = ("event_ms", "msg_key", "msg_value")


def mirror_bag_diff(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the multiset difference between the log and its mirror, counting redeliveries once.

    Writes the ``differences`` to ``folder``, plus a one-row ``verdict`` on whether the logs match.
    """
    folder = folder or new_work_folder(spark, "mirror-check")
    expected = deduplicate_by_offset(
        read_table(spark, data_dir, "message_log"), *_CONTENT_COLUMNS
    )
    actual = deduplicate_by_offset(
        read_table(spark, data_dir, "mirror_log"), *_CONTENT_COLUMNS
    )

    counts_by_side = [
        sum_or_zero(F.when(F.col("side") == side, F.col("copies"))).alias(side)
        for side in ("missing", "unexpected")
    ]
    totals = Observation()
    diff_snapshot = Snapshot(spark, f"{folder}/differences")
    diff_snapshot.replace(
        bag_difference(expected.select(*_CONTENT_COLUMNS), actual).observe(
            totals, *counts_by_side
        )
    )

    missing_count = totals.get["missing"]
    unexpected_count = totals.get["unexpected"]
    summary = (missing_count == unexpected_count == 0, missing_count, unexpected_count)
    logger.info("Logs agree: %s (%d messages missing, %d unexpected)", *summary)
    Snapshot(spark, f"{folder}/verdict").replace(
        literal_collection(
            spark, [summary], "agree boolean, missing bigint, unexpected bigint"
        )
    )
    return diff_snapshot.read()


def mirror_missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key-value pairs in the log that are missing from the mirror."""
    expected = read_table(spark, data_dir, "message_log").select("msg_key", "msg_value")
    return missing_rows(expected, read_table(spark, data_dir, "mirror_log"))


def mirror_copy_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct sent and mirrored message counts and replication lag by minute sent."""
    sent = read_table(spark, data_dir, "message_log").selectExpr(
        *_CONTENT_COLUMNS, "log_ms AS sent_ms"
    )
    mirrored = read_table(spark, data_dir, "mirror_log").selectExpr(
        *_CONTENT_COLUMNS, "log_ms AS copied_ms"
    )
    messages = (
        union_all([sent, mirrored])
        .groupBy(*_CONTENT_COLUMNS)
        .agg(F.min("sent_ms").alias("sent_ms"), F.min("copied_ms").alias("copied_ms"))
        .filter("sent_ms IS NOT NULL")
    )
    replication_lag = F.col("copied_ms") - F.col("sent_ms")
    return messages.groupBy(
        floor_to_window("sent_ms", MINUTE_MS).alias("minute_ms")
    ).agg(
        F.count("*").alias("messages"),
        F.count(replication_lag).alias("copied"),
        F.avg(replication_lag).alias("mean_delay_ms"),
        F.max(replication_lag).alias("max_delay_ms"),
    )
