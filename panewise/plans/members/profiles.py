"""Jobs over the read-only table of member profiles."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.chains import follow_links
from panewise.operators.user_code import call_function
from panewise.plans.tables import read_table
from panewise.session import new_work_folder
from panewise.sinks.outputs import Snapshot
from panewise.sources.databases import Database, ParquetDatabase

_SNAPSHOT_SOURCE_SCHEMA = "member_id bigint, display_name string, segment string, about string, joined_at timestamp"


def remote_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    database: Database | None = None,
    table: str = "member_profiles",
) -> DataFrame:
    """Write and return a keyed snapshot of the profile table to offload lookups from its database.

    ``database`` defaults to the Parquet tables in ``data_dir``. A rerun overwrites the snapshot.
    """
    snapshot = Snapshot(spark, folder or new_work_folder(spark, "profile-snapshot"))
    database = database or ParquetDatabase(data_dir)
    profiles = database.read(spark, table, _SNAPSHOT_SOURCE_SCHEMA, key="member_id")
    snapshot.replace(
        profiles.select(
            F.col("member_id").cast("string").alias("member_key"),
            "display_name",
            "segment",
            "about",
            F.unix_millis("joined_at").alias("joined_ms"),
        ).sortWithinPartitions("member_key")
    )
    return snapshot.read()


def profile_pref_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each member's preferences map into one row per entry."""
    entries = F.explode("prefs").alias("pref_key", "pref_value")
    return read_table(spark, data_dir, "member_profiles").select("member_id", entries)


def initials_or_id(display_name: str | None, member_id: int) -> str:
    """Return the name's initials (e.g. ``A.B.``), or ``member <id>`` if there is no name."""
    initials = "".join(
        f"{part[0]}." for part in (display_name or "").split(" ") if part
    )
    return initials or f"member {member_id}"


def member_label_function(
    spark: SparkSession,
    data_dir: str,
    label: Callable[[str | None, int], Any] = initials_or_id,
    label_type: str = "string",
) -> DataFrame:
    """Label each member by applying a user-defined function to their display name and ID."""
    label_column = call_function(label, label_type, "display_name", "member_id").alias(
        "label"
    )
    return read_table(spark, data_dir, "member_profiles").select(
        "member_id", label_column
    )


def merged_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each member's merge chain to its root, flagging dangling references and cycles."""
    profiles = read_table(spark, data_dir, "member_profiles").select(
        "member_id", "merged_into"
    )
    outcome = (
        F.when(F.col("end").isNull(), "loop")
        .when(F.col("end.merged_into").isNotNull(), "dangling")
        .otherwise("resolved")
    )
    is_resolved = outcome == "resolved"
    return follow_links(profiles, "member_id", "merged_into").select(
        "member_id",
        outcome.alias("outcome"),
        F.when(is_resolved, F.col("end.member_id")).alias("root_id"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )
