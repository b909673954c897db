"""Reports on member engagement with promotions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import DAY_MS, floor_to_window, is_within
from panewise.operators.lookup import lookup
from panewise.operators.sets import union_all
from panewise.operators.time_joins import join_as_of, flag_matches_within
from panewise.plans.promotions.rules import (
    ATTRIBUTION_WINDOW_MS,
    read_clicked_impressions,
    read_clicks,
    is_real_traffic,
    read_real_impressions,
)
from panewise.plans.tables import deduplicate_by_id, read_table
from panewise.sources.literals import literal_collection

# Weight of each action kind in a member's engagement score.
KIND_WEIGHTS = {"click": 1, "like": 2, "share": 5, "hide": -3}


def literal_weights_score(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, int] | Iterable[tuple[str, int]] = KIND_WEIGHTS,
) -> DataFrame:
    """Count actions and sum their weights per member, ignoring kinds that have no weight."""
    kind_weights = literal_collection(spark, weights, "kind string, weight bigint")
    actions = read_table(spark, data_dir, "action_log")
    return (
        lookup(actions, kind_weights, ["kind"], on_missing="drop")
        .groupBy("member_id")
        .agg(F.count("*").alias("actions"), F.sum("weight").alias("score"))
    )


def campaign_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of non-test impressions clicked within 30 minutes, per campaign and day."""
    flagged_impressions = flag_matches_within(
        read_real_impressions(spark, data_dir, "campaign", "event_ms"),
        read_clicks(spark, data_dir),
        "impression_id",
        "event_ms",
        ATTRIBUTION_WINDOW_MS,
        into="clicked",
        probe=read_table(spark, data_dir, "impression_log"),
    )
    return (
        flagged_impressions.groupBy(
            "campaign", floor_to_window("event_ms", DAY_MS).alias("day_ms")
        )
        .agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked"))
        .withColumn("click_rate", F.col("clicked") / F.col("impressions"))
    )


def view_to_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total views, views with an impression and views with a click per site section."""
    impressions = (
        read_table(spark, data_dir, "impression_log")
        .filter(is_real_traffic() & F.col("view_id").isNotNull())
        .select("view_id", "impression_id")
    )
    views_with_impressions = (
        lookup(
            impressions, read_clicked_impressions(spark, data_dir), ["impression_id"]
        )
        .groupBy("view_id")
        .agg(F.lit(True).alias("shown"), F.max("clicked").alias("clicked"))
    )
    views = deduplicate_by_id(
        read_table(spark, data_dir, "page_view_log"), "view_id", "page_id"
    )
    page_counts = (
        views.join(views_with_impressions, "view_id", "left")
        .groupBy("page_id")
        .agg(
            F.count("*").alias("views"),
            *[F.count(name).alias(name) for name in ("shown", "clicked")]
        )
    )
    return (
        page_counts.join(read_table(spark, data_dir, "page_catalog"), "page_id", "left")
        .groupBy("section")
        .agg(*[F.sum(name).alias(name) for name in ("views", "shown", "clicked")])
    )


def action_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each action to its member's latest page view in the preceding 30 minutes, if any."""
    action_log = read_table(spark, data_dir, "action_log")
    view_log = read_table(spark, data_dir, "page_view_log")
    actions = deduplicate_by_id(action_log, "action_id", "member_id", "event_ms")
    views = deduplicate_by_id(view_log, "view_id", "member_id", "event_ms", "page_id")
    fields = ["event_ms", "view_id", "page_id"]
    is_recent = is_within("event_ms", "view.event_ms", ATTRIBUTION_WINDOW_MS)
    probe = union_all([action_log, view_log]).select("member_id", "event_ms")
    return (
        join_as_of(
            actions, views, "member_id", "event_ms", "event_ms", fields, "view", probe
        )
        .withColumn("view", F.when(is_recent, F.col("view")))
        .withColumn("gap_ms", F.col("event_ms") - F.col("view.event_ms"))
        .select("action_id", "member_id", "view.view_id", "view.page_id", "gap_ms")
    )
