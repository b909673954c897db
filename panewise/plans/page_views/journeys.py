"""Clickstream analysis: sessionization, navigation chains and page importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import MINUTE_MS
from panewise.operators.chains import follow_links
from panewise.operators.lookup import lookup
from panewise.operators.random_walk import stationary_distribution
from panewise.plans.tables import (
    MAX_SKEW_MS,
    deduplicate_by_offset,
    deduplicate_by_id,
    has_plausible_time,
    read_table,
    stream_table,
)
from panewise.session import materialize
from panewise.sources.logs import ARRIVAL_ORDER
from panewise.streaming.keyed import closed_sessions
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, append_steps


def member_sessions(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    gap_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Sessionize each member's views, splitting on inactivity gaps longer than ``gap_ms``.

    A session is written only once late views can no longer extend it or merge it with another.
    """
    run = run or Run.backfill(spark)

    def sessionize(step: Step, views: DataFrame) -> DataFrame:
        deduplicated = deduplicate_by_offset(views, "member_id", "event_ms")
        sessions = closed_sessions(step, deduplicated, "member_id", gap_ms, MAX_SKEW_MS)
        return sessions.toDF("member_id", "first_event_ms", "last_event_ms", "views")

    member_views = (
        stream_table(run, data_dir, "page_view_log")
        .filter(F.col("member_id").isNotNull() & has_plausible_time())
        .select(*ARRIVAL_ORDER, "member_id", "event_ms")
    )
    return append_steps(run, "sessions", [member_views], sessionize)


def view_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root view and page of each view's ``prev_view_id`` chain, or null for cycles."""
    return follow_links(
        _read_view_links(spark, data_dir), "view_id", "prev_view_id"
    ).selectExpr(
        "view_id",
        "end.view_id AS origin_view_id",
        "end.page_id AS origin_page_id",
        "CAST(hops AS int) AS depth",
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by the stationary distribution of a random walk over observed transitions."""
    pages = read_table(spark, data_dir, "page_catalog").select("page_id")
    views = materialize(_read_view_links(spark, data_dir), "linked-views")
    previous_pages = views.selectExpr("view_id AS prev_view_id", "page_id AS source")
    edges = materialize(
        lookup(views, previous_pages, ["prev_view_id"], on_missing="drop")
        .groupBy("source", F.col("page_id").alias("target"))
        .agg(F.count("*").alias("weight"))
        .join(pages.toDF("source"), "source", "left_semi")
        .join(pages.toDF("target"), "target", "left_semi"),
        "page-moves",
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        stationary_distribution(pages.toDF("node"), edges)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS page_id",
            "coalesce(moves_in, 0) AS moves_in",
            "share AS importance",
        )
    )


def _read_view_links(spark: SparkSession, data_dir: str) -> DataFrame:
    views = read_table(spark, data_dir, "page_view_log")
    return deduplicate_by_id(views, "view_id", "prev_view_id", "page_id")
