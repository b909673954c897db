"""Business rules and readers shared by the promotion jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import MINUTE_MS
from panewise.plans.tables import deduplicate_by_id, read_table

# Maximum time gap for attributing an action to an impression or view.
ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS


def is_real_traffic() -> Column:
    """Return a predicate matching impressions whose ``is_test`` flag is false or null."""
    return ~F.col("is_test").eqNullSafe(True)


def read_real_impressions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read impressions, deduplicate by ID keeping the first arrival, then drop test traffic."""
    impressions = read_table(spark, data_dir, "impression_log")
    deduplicated = deduplicate_by_id(impressions, "impression_id", "is_test", *columns)
    return deduplicated.filter(is_real_traffic()).drop("is_test")


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_log").filter("kind = 'click'")


def read_clicked_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of clicked impressions, with ``clicked`` set to true."""
    clicked_ids = read_clicks(spark, data_dir).select("impression_id").distinct()
    return clicked_ids.withColumn("clicked", F.lit(True))
