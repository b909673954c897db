"""Join page views to member settings: the latest, as of event time, or as of arrival time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import DAY_MS, floor_to_window
from panewise.operators.lookup import lookup, require
from panewise.operators.sets import union_all
from panewise.operators.time_joins import join_as_of
from panewise.plans.settings.table import (
    LATEST_CHANGE_POLICY,
    VERSION_COLUMNS,
    read_settings_export,
    member_key,
    stream_settings_changes,
    open_settings_table,
    field_unless_deleted,
)
from panewise.plans.tables import deduplicate_by_offset, read_table, stream_table
from panewise.sinks.outputs import fan_out
from panewise.streaming.joins import run_stream_table_join
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, append_steps


def stream_views_with_settings(
    run: Run,
    data_dir: str,
    view_columns: list[str],
    batch_handler: Callable[[DataFrame, DataFrame, int], None],
) -> None:
    """Update the settings table and call ``batch_handler(views, settings, batch_id)`` per batch."""
    views = stream_table(run, data_dir, "page_view_log").select(view_columns)
    table = open_settings_table(run.spark, run.folder)
    member_id = F.col(
        "member_id" if "member_id" in view_columns else "msg_key"
    ).try_cast("bigint")
    join_keys = [member_id.alias("member_id")]
    run_stream_table_join(
        run,
        table,
        stream_settings_changes(run, data_dir),
        views,
        join_keys,
        batch_handler,
    )


def page_view_setting_names(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Enrich page views with the current setting name, dropping unmatched or deleted keys."""
    run = run or Run.backfill(spark)
    output = run.output("setting-names")

    def enrich_batch(views: DataFrame, settings: DataFrame, batch_id: int) -> None:
        active_settings = settings.filter("NOT is_delete")
        setting_names = active_settings.select(
            member_key().alias("msg_key"), "setting_name"
        )
        output.append(
            lookup(views, setting_names, ["msg_key"], on_missing="drop"), batch_id
        )

    stream_views_with_settings(run, data_dir, ["view_id", "msg_key"], enrich_batch)
    return output.read().select("view_id", "msg_key", "setting_name")


def page_view_settings_strict(
    spark: SparkSession, data_dir: str, run: Run | None = None, quarantine: bool = True
) -> DataFrame:
    """Enrich each page view with its required setting name, or the reason the lookup failed.

    Views without a setting name are quarantined. If ``quarantine`` is false, the first such view
    fails the job with an error that includes its key.
    """
    run = run or Run.backfill(spark)
    valid_output = run.output("setting-names")
    quarantine_output = run.output("quarantine")
    outcome = (
        F.when(F.col("msg_key").isNull(), "no_key")
        .when(F.col("is_delete").isNull(), "unknown")
        .when(F.col("is_delete"), "deleted")
        .when(F.col("setting_name").isNull(), "no_name")
        .otherwise("ok")
    )
    is_valid = F.col("outcome") == "ok"

    def enrich_batch(views: DataFrame, settings: DataFrame, batch_id: int) -> None:
        settings_lookup = settings.select(
            member_key().alias("msg_key"), "is_delete", "setting_name"
        )
        enriched_views = lookup(views, settings_lookup, ["msg_key"]).select(
            "view_id",
            "msg_key",
            outcome.alias("outcome"),
            F.when(~F.col("is_delete"), F.col("setting_name")).alias("setting_name"),
        )
        if quarantine:
            fan_out(
                enriched_views,
                batch_id,
                {valid_output: is_valid, quarantine_output: ~is_valid},
            )
        else:
            validated_views = require(
                enriched_views, is_valid, "No setting name for", ["msg_key", "outcome"]
            )
            valid_output.append(validated_views, batch_id)

    stream_views_with_settings(run, data_dir, ["view_id", "msg_key"], enrich_batch)
    return (
        union_all([valid_output.read(), quarantine_output.read()])
        if quarantine
        else valid_output.read()
    )


def page_view_settings_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page view to its member's setting version as of the view's event time."""
    views = read_table(spark, data_dir, "page_view_log").select(
        "view_id", "member_id", "event_ms"
    )
    changes = read_table(spark, data_dir, "setting_changes")
    return join_as_of(
        views, changes, "member_id", "event_ms", "last_modified", VERSION_COLUMNS
    ).select(
        *views.columns,
        "version.change_seq",
        field_unless_deleted(F.col("version"), "setting_name").alias("setting_name"),
    )


def views_by_setting_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views and distinct members per setting, as of each view's event time.

    Setting versions come from both the export and the CDC records.
    """
    member_views = read_table(spark, data_dir, "page_view_log").filter(
        "member_id IS NOT NULL"
    )
    views = deduplicate_by_offset(member_views, "member_id", "event_ms")
    versions = union_all(
        [
            read_settings_export(spark, data_dir),
            read_table(spark, data_dir, "setting_changes"),
        ]
    )
    probe = member_views.select("member_id", "event_ms").union(
        versions.select("member_id", "last_modified")
    )
    return (
        join_as_of(
            views,
            versions,
            "member_id",
            "event_ms",
            "last_modified",
            VERSION_COLUMNS,
            probe=probe,
        )
        .groupBy(
            floor_to_window("event_ms", DAY_MS).alias("day_ms"),
            field_unless_deleted(F.col("version"), "setting_name").alias(
                "setting_name"
            ),
        )
        .agg(
            F.count("*").alias("views"), F.count_distinct("member_id").alias("members")
        )
    )


def page_view_settings_on_arrival(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Join each page view to its member's setting as of the view's arrival time.

    This reproduces a live lookup deterministically: the two streams are merged by arrival time,
    changes sort first on ties, and later changes never update an emitted row.
    """
    run = run or Run.backfill(spark)
    views = stream_table(run, data_dir, "page_view_log").select(
        "view_id", "member_id", "log_ms"
    )
    changes = stream_table(run, data_dir, "setting_changes")
    return append_steps(
        run, "views-with-settings", [views, changes], _join_settings_as_of_arrival
    )


def _join_settings_as_of_arrival(
    step: Step, views: DataFrame, changes: DataFrame
) -> DataFrame:
    state = step.keyed_state("settings", LATEST_CHANGE_POLICY)
    versions = state.with_recalled(changes, keys_of=views)
    state.remember(changes)
    return join_as_of(
        views, versions, "member_id", "log_ms", "log_ms", VERSION_COLUMNS
    ).select(
        *views.columns,
        *[
            field_unless_deleted(F.col("version"), f).alias(f)
            for f in ("change_seq", "setting_name")
        ],
    )


def stale_setting_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live lookups that differ from the version valid at event time, per arrival day.

    A lookup is ``too_old`` when the applicable change arrives after the view, and ``too_new`` when
    the view arrives after a later change. ``wrong_names`` counts the views where the setting name
    differs as a result.
    """
    changes = read_table(spark, data_dir, "setting_changes")
    views = read_table(spark, data_dir, "page_view_log").filter("member_id IS NOT NULL")
    enriched_views = views.select("member_id", "log_ms", "event_ms")
    for output_col, view_time_col, change_time_col in (
        ("known", "log_ms", "log_ms"),
        ("in_force", "event_ms", "last_modified"),
    ):
        probe = views.select("member_id", view_time_col).union(
            changes.select("member_id", change_time_col)
        )
        enriched_views = join_as_of(
            enriched_views,
            changes,
            "member_id",
            view_time_col,
            change_time_col,
            VERSION_COLUMNS,
            output_col,
            probe,
        )

    def is_older(version: Column, other: Column) -> Column:
        return F.coalesce(version < other, other.isNotNull())

    arrival_version = F.col("known")
    event_version = F.col("in_force")
    setting_names = [
        field_unless_deleted(version, "setting_name")
        for version in (arrival_version, event_version)
    ]
    return enriched_views.groupBy(
        floor_to_window("log_ms", DAY_MS).alias("day_ms")
    ).agg(
        F.count("*").alias("views"),
        F.count_if(is_older(arrival_version, event_version)).alias("too_old"),
        F.count_if(is_older(event_version, arrival_version)).alias("too_new"),
        F.count_if(~F.equal_null(*setting_names)).alias("wrong_names"),
    )
