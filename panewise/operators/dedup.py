"""Deduplicate to one complete row per key.

Spark plans a ``row_number() = 1`` filter as a window group limit on both sides of the shuffle. Each
task shuffles only its top row per key, so heavily duplicated keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, [F.asc(name) for name in order])


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order`` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, [F.desc(name) for name in order])


def compact_log(log: DataFrame) -> DataFrame:
    """Return the latest record per log partition and key, unless it is a tombstone (null value)."""
    keyed = log.filter("msg_key IS NOT NULL")
    latest = last_per_key(keyed, ["log_partition", "msg_key"], ["log_offset"])
    return latest.filter("msg_value IS NOT NULL")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
