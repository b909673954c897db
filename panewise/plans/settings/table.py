"""Maintain the settings table from the settings database's CDC stream and export.

Changes can arrive out of order and more than once, so a member's current version is the one with
the greatest ``(last_modified, change_seq)``, not the last to arrive. Deletes are stored as
tombstones so that a late-arriving older change cannot restore a deleted member.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.layout import cached
from panewise.operators.running import with_running_aggregates
from panewise.operators.sets import union_all
from panewise.operators.time_joins import validity_intervals
from panewise.plans.tables import read_table, stream_table
from panewise.session import new_work_folder
from panewise.sinks.keyed_table import SumMerge, MaxByMerge, KeyedTable
from panewise.sinks.outputs import Snapshot
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, append_steps

LATEST_CHANGE_POLICY = MaxByMerge(["member_id"], ["last_modified", "change_seq"])

# Columns of a setting version. The ordering columns come first, as structs compare field by field.
VERSION_COLUMNS = ("last_modified", "change_seq", "is_delete", "setting_name")


def open_settings_table(
    spark: SparkSession, folder: str, name: str = "settings"
) -> KeyedTable:
    """Open the named settings table in ``folder``. Any job may open and ``read`` it."""
    return KeyedTable(
        spark, f"{folder}/{name}", LATEST_CHANGE_POLICY, visible=~F.col("is_delete")
    )


def stream_settings_changes(run: Run, data_dir: str) -> DataFrame:
    """Read the CDC stream, projected to the settings table schema."""
    return stream_table(run, data_dir, "setting_changes").select(
        "member_id", *VERSION_COLUMNS
    )


def read_settings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export in the table's schema, with a null ``change_seq`` so CDC records win ties."""
    return (
        read_table(spark, data_dir, "settings_dump")
        .withColumns(
            {"change_seq": F.lit(None).cast("bigint"), "is_delete": F.lit(False)}
        )
        .select("member_id", *VERSION_COLUMNS)
    )


def member_key() -> Column:
    """Cast ``member_id`` to a string to match the logs' message keys."""
    return F.col("member_id").cast("string")


def field_unless_deleted(version: Column, field: str) -> Column:
    """Return a field of a ``VERSION_COLUMNS`` struct, or null for a missing version or a delete."""
    return F.when(~version["is_delete"], version[field])


def settings_table_upsert(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Upsert the CDC stream into the settings table and return the current non-deleted rows."""
    run = run or Run.backfill(spark)
    table = open_settings_table(spark, run.folder)
    run.each_batch(stream_settings_changes(run, data_dir), table.feed, name="feed")
    return table.read().select(
        member_key().alias("member_key"), "setting_name", "last_modified", "change_seq"
    )


def settings_bootstrap_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Bootstrap the table from the export, merge the overlapping changes and report their effect.

    Run ``settings_table_upsert`` on the same folder afterwards to keep the table up to date.
    """
    table = open_settings_table(spark, folder or new_work_folder(spark, "settings"))
    export = read_settings_export(spark, data_dir)
    table.upsert(export, is_merged=True)
    table.upsert(
        read_table(spark, data_dir, "setting_changes").select(
            "member_id", *VERSION_COLUMNS
        )
    )

    exported_members = export.select("member_id", F.lit(True).alias("was_exported"))
    was_exported = F.col("was_exported").isNotNull()
    effect = (
        F.when(F.col("change_seq").isNull(), "kept")
        .when(F.col("is_delete"), F.when(was_exported, "deleted").otherwise("absent"))
        .otherwise(F.when(was_exported, "updated").otherwise("inserted"))
    )
    setting_name = field_unless_deleted(F.struct(*VERSION_COLUMNS), "setting_name")
    return (
        table.stored()
        .join(exported_members, "member_id", "left")
        .select(
            "member_id",
            effect.alias("effect"),
            setting_name.alias("setting_name"),
            "last_modified",
        )
    )


def setting_history_intervals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history table with a half-open validity interval per setting version."""
    history = Snapshot(spark, folder or new_work_folder(spark, "setting-history"))
    changes = read_table(spark, data_dir, "setting_changes").select(
        "member_id", *VERSION_COLUMNS
    )
    history.replace(
        validity_intervals(changes, "member_id", "last_modified", "change_seq")
        .filter("NOT is_delete")
        .withColumnRenamed("last_modified", "valid_from_ms")
        .select(
            "member_id", "valid_from_ms", "valid_to_ms", "setting_name", "change_seq"
        )
    )
    return history.read()


def settings_changelog(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit each incoming change's effect on the table, with the old and new setting names."""
    run = run or Run.backfill(spark)
    changes = stream_table(run, data_dir, "setting_changes")
    return append_steps(run, "changelog", [changes], _classify_changes)


def _classify_changes(step: Step, changes: DataFrame) -> DataFrame:
    state = step.keyed_state("settings", LATEST_CHANGE_POLICY)
    incoming = F.struct(*VERSION_COLUMNS)
    previous = F.col("before")
    with_previous = with_running_aggregates(
        state.with_recalled(changes.distinct()),
        ["member_id"],
        "log_ms",
        F.max,
        {"before": incoming},
        ties=["change_seq"],
        include_current=False,
        probe=changes,
    )
    state.remember(changes)
    effect = (
        F.when(incoming < previous, "stale")
        .when(F.col("is_delete"), "delete")
        .when(~previous["is_delete"], "update")
        .otherwise("insert")
    )
    return with_previous.filter(step.is_new()).select(
        "change_seq",
        "member_id",
        effect.alias("effect"),
        field_unless_deleted(previous, "setting_name").alias("old_name"),
        field_unless_deleted(F.greatest(previous, incoming), "setting_name").alias(
            "new_name"
        ),
    )


def setting_member_counts(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Incrementally maintain member counts per setting, accounting for updates and deletes.

    Each batch retracts the affected members' previous contributions and adds their current ones,
    which avoids recounting the rest of the table.
    """
    run = run or Run.backfill(spark)
    table = open_settings_table(spark, run.path("state"), "counted-settings")
    counts = KeyedTable(
        spark, run.path("member-counts"), SumMerge(["setting_name"], ["members"])
    )

    def to_count_deltas(versions: DataFrame, sign: int) -> DataFrame:
        return versions.filter("NOT is_delete").select(
            "setting_name", F.lit(sign).alias("members")
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        is_first_batch = not table.batch_ids(before=batch_id)
        previous = (
            changes.limit(0)
            if is_first_batch
            else table.stored(before=batch_id, only=changes)
        )
        with cached(LATEST_CHANGE_POLICY(union_all([previous, changes]))) as current:
            counts.upsert(
                union_all([to_count_deltas(previous, -1), to_count_deltas(current, 1)]),
                batch_id,
            )
            table.upsert(current, batch_id, is_merged=True)

    run.each_batch(stream_settings_changes(run, data_dir), process_batch)
    return counts.read()
