"""Member activity aggregated across logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.sets import union_labelled
from panewise.plans.tables import read_table

# Activity type -> (source table, record ID column).
_ACTIVITIES = {
    "views": ("page_view_log", "view_id"),
    "impressions": ("impression_log", "impression_id"),
    "actions": ("action_log", "action_id"),
    "changes": ("setting_changes", "change_seq"),
}


def member_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's distinct record count per activity and first and last arrival times.

    The logs are unioned to avoid join fan-out. The first shuffle is keyed by record, so even a hot
    key such as a bot sends only one partial aggregate per task to the second shuffle.
    """
    logs = {
        activity: read_table(spark, data_dir, table).select(
            "member_id", F.col(id_column).alias("record_id"), "log_ms"
        )
        for activity, (table, id_column) in _ACTIVITIES.items()
    }
    distinct_records = (
        union_labelled(logs, "activity")
        .filter("member_id IS NOT NULL")
        .groupBy("member_id", "activity", "record_id")
        .agg(
            F.min("log_ms").alias("first_log_ms"), F.max("log_ms").alias("last_log_ms")
        )
    )
    return distinct_records.groupBy("member_id").agg(
        *[
            F.count_if(F.col("activity") == activity).alias(activity)
            for activity in _ACTIVITIES
        ],
        F.min("first_log_ms").alias("first_log_ms"),
        F.max("last_log_ms").alias("last_log_ms"),
    )
