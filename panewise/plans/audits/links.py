"""Referential integrity checks between tables."""

from pyspark.sql import DataFrame, SparkSession

from panewise.operators.lookup import count_misses
from panewise.operators.sets import union_labelled
from panewise.plans.tables import read_table

# Relationship name -> (source table, referenced table, join key).
_FOREIGN_KEYS = {
    "view_member": ("page_view_log", "member_profiles", "member_id"),
    "view_page": ("page_view_log", "page_catalog", "page_id"),
    "impression_view": ("impression_log", "page_view_log", "view_id"),
    "action_impression": ("action_log", "impression_log", "impression_id"),
    "change_member": ("setting_changes", "member_profiles", "member_id"),
}


def lookup_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the records with no match in the referenced table."""
    audits = {
        relationship: count_misses(
            read_table(spark, data_dir, source),
            read_table(spark, data_dir, target),
            join_key,
        )
        for relationship, (source, target, join_key) in _FOREIGN_KEYS.items()
    }
    return union_labelled(audits, "link")
