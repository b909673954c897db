"""Log health audits: partition statistics, arrival lag and hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.operators.sets import union_labelled, union_tagged
from panewise.operators.sketches import find_heavy_hitters, integer_quantiles
from panewise.plans.tables import KEY_COLUMNS, read_table
from panewise.session import default_settings
from panewise.sources.literals import literal_collection
from panewise.sources.logs import POSITION_COLUMNS

_INPUT_LOGS = ("page_view_log", "impression_log", "action_log", "message_log")
_LAG_PER_MILLES = (500, 900, 990, 999)


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's records, redeliveries, offsets and load relative to its log's mean.

    Distinct offsets are counted with a bitmap of 64-bit words. Dense offsets shuffle one row for
    many records, but sparse offsets need up to one row each. To keep rows small, each holds only
    its bits and a count; the oldest and newest offsets are decoded from the first and last words.
    """
    logs = {
        name: read_table(spark, data_dir, name).select(*POSITION_COLUMNS)
        for name in _INPUT_LOGS
    }
    record_count = F.sum(F.bit_count("offset_bits"))
    oldest_offsets = _bitmap_to_offsets(F.min("word"), F.min_by("offset_bits", "word"))
    newest_offsets = _bitmap_to_offsets(F.max("word"), F.max_by("offset_bits", "word"))
    totals = (
        union_labelled(logs, "log_name")
        .groupBy(
            "log_name", "log_partition", F.shiftright("log_offset", 6).alias("word")
        )
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(F.expr("shiftleft(1L, int(log_offset & 63))")).alias(
                "offset_bits"
            ),
        )
        .groupBy("log_name", "log_partition")
        .agg(
            record_count.alias("records"),
            (F.sum("rows") - record_count).alias("redelivered"),
            F.array_min(oldest_offsets).alias("oldest_offset"),
            F.array_max(newest_offsets).alias("newest_offset"),
        )
    )
    # Bitmap rows are ten times larger in a hash table than in the shuffle, so AQE coalescing by
    # shuffle size would create oversized hash tables. Only one row per log partition is collected.
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_stats = literal_collection(spark, totals.collect(), totals.schema)
    mean_records = F.avg("records").over(Window.partitionBy("log_name"))
    return partition_stats.withColumn("load_ratio", F.col("records") / mean_records)


def _bitmap_to_offsets(word_index: Column, bitmap: Column) -> Column:
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bitmap, pos) == 1
    )
    return F.transform(set_bits, lambda pos: F.shiftleft(word_index, 6) + pos)


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per log, for tuning watermarks and allowed lateness."""
    # Clamp lags that overflow to the 64-bit range so they are still counted.
    overflow_bound = F.when(F.col("log_ms") > F.col("event_ms"), 2**63 - 1).otherwise(
        -(2**63)
    )
    lag = F.coalesce(F.try_subtract("log_ms", "event_ms"), overflow_bound).alias(
        "lag_ms"
    )
    lags_by_log = {
        name: read_table(spark, data_dir, name).select(lag)
        for name in (*_INPUT_LOGS, "metric_log")
    }
    quantiles = integer_quantiles(
        union_labelled(lags_by_log, "log_name"), ["log_name"], "lag_ms", _LAG_PER_MILLES
    )
    return quantiles.select("log_name", "per_mille", "records", "lag_ms")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find hot keys that could cause partition skew, without keeping a count for every key."""
    keys_by_log = {
        name: read_table(spark, data_dir, name).select(F.col(key).alias("hot_key"))
        for name, key in KEY_COLUMNS.items()
    }
    hot_keys = find_heavy_hitters(
        union_labelled(keys_by_log, "log_name"), "hot_key", share, groups=["log_name"]
    )
    return hot_keys.withColumnRenamed("records", "estimate")


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union message values, readings and page views, tagging each row with its source."""
    combined = union_tagged(
        [
            read_table(spark, data_dir, "message_log").select("msg_value"),
            read_table(spark, data_dir, "metric_log").select("reading"),
            read_table(spark, data_dir, "page_view_log").select("view_id", "page_id"),
        ]
    )
    page_view_fields = ("v2.view_id AS v2_view_id", "v2.page_id AS v2_page_id")
    return combined.selectExpr("tag", "v0", "v1", *page_view_fields)
