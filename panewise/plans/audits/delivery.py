"""Log delivery audits: key partitioning, duplicate sends and replay offsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.hashing import row_hash
from panewise.functions.time import HOUR_MS, floor_to_window
from panewise.operators.sets import union_labelled
from panewise.plans.tables import KEY_COLUMNS, has_plausible_time, read_table
from panewise.sources.logs import POSITION_COLUMNS, drop_envelope

_ID_COLUMNS = {
    "page_view_log": "view_id",
    "impression_log": "impression_id",
    "action_log": "action_id",
}


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that occur in more than one partition of their log.

    Ordering is only guaranteed within a partition, so these keys have no well-defined latest value
    and cannot be fully compacted. ``home_partition`` is the partition with the most rows for the
    key (the lowest on a tie), and ``strays`` counts its rows in other partitions.
    """
    keys_by_log = {
        name: read_table(spark, data_dir, name).selectExpr(
            f"{key} AS split_key", "log_partition"
        )
        for name, key in KEY_COLUMNS.items()
    }
    key_partitions = union_labelled(keys_by_log, "log_name").filter(
        "split_key IS NOT NULL"
    )
    row_count = F.col("count")
    return (
        key_partitions.groupBy("log_name", "split_key", "log_partition")
        .count()
        .groupBy("log_name", "split_key")
        .agg(
            F.count("*").alias("partitions"),
            F.min_by("log_partition", F.struct(-row_count, "log_partition")).alias(
                "home_partition"
            ),
            F.sum(row_count).alias("records"),
            (F.sum(row_count) - F.max(row_count)).alias("strays"),
        )
        .filter("partitions > 1")
    )


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resent IDs and IDs with conflicting payloads per log, with the longest resend gap.

    ``longest_gap_ms`` is the state retention required for deduplication. If ``conflicting`` is
    nonzero, the deduplicated result also depends on which duplicate is kept.
    """
    audits = {
        name: _count_resends(read_table(spark, data_dir, name), id_column)
        for name, id_column in _ID_COLUMNS.items()
    }
    return union_labelled(audits, "log_name")


def _count_resends(log_df: DataFrame, id_column: str) -> DataFrame:
    differs = {
        name: F.min(name) < F.max(name) for name in (*POSITION_COLUMNS, "content")
    }
    stats_by_id = (
        log_df.withColumn("content", row_hash(drop_envelope(log_df).schema))
        .groupBy(id_column)
        .agg(
            (differs["log_partition"] | differs["log_offset"]).alias("resent"),
            differs["content"].alias("conflicting"),
            (F.max("log_ms") - F.min("log_ms")).alias("gap_ms"),
        )
    )
    return stats_by_id.agg(
        F.count("*").alias("ids"),
        F.count_if("resent").alias("resent"),
        F.count_if("conflicting").alias("conflicting"),
        F.max("gap_ms").alias("longest_gap_ms"),
    )


def replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay offsets for each log, partition and event-time hour.

    The hour's records span ``first_offset`` to ``last_offset``. Reading from ``resume_offset`` also
    covers all later hours, whose records may have arrived earlier due to clock skew. Records with
    implausible timestamps are excluded, since one outlier could hold back every resume offset.
    """
    logs = {
        name: read_table(spark, data_dir, name)
        .filter(has_plausible_time())
        .select(
            *POSITION_COLUMNS, floor_to_window("event_ms", HOUR_MS).alias("hour_ms")
        )
        for name in _ID_COLUMNS
    }
    hour_desc_window = Window.partitionBy("log_name", "log_partition").orderBy(
        F.desc("hour_ms")
    )
    return (
        union_labelled(logs, "log_name")
        .groupBy("log_name", "log_partition", "hour_ms")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
        .withColumn("resume_offset", F.min("first_offset").over(hour_desc_window))
    )
