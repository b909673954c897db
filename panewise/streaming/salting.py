"""Key salting for skewed stream joins. Hot keys are re-evaluated at the start of each run.

A micro-batch spans too little time for time bucketing to split a hot key. Instead, the key's rows
on the skewed side are distributed across several salts, and the other side's rows are replicated to
each salt. Rows already in the join state only have salt 0, so salting starts at the first event
time that can no longer match them.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With divisor N, a key is hot if it has at least 1/N of a side's new rows, and at least N rows.
_HOT_KEY_SHARE_DIVISOR = 100


class HotKey(NamedTuple):
    """A ``key`` whose rows on ``side`` are hashed to ``salts`` salts after ``dealt_after_ms``."""

    key: Any
    side: str
    salts: int
    dealt_after_ms: int


def assign_salts(
    df: DataFrame, key: str, side: str, hot_keys: Sequence[HotKey]
) -> Column:
    """Return an array column of the salts for each row on the given side of the join."""
    unsalted = F.array(F.lit(0))
    if not hot_keys:
        return unsalted

    def lookup_field(field: str) -> Column:
        keys = F.array(
            *(F.lit(spec.key).cast(df.schema[key].dataType) for spec in hot_keys)
        )
        return F.map_from_arrays(
            keys, F.lit([getattr(spec, field) for spec in hot_keys])
        )[F.col(key)]

    hot_side = lookup_field("side")
    num_salts = lookup_field("salts")
    row_hash = F.hash(*df.columns)
    return (
        F.when(hot_side.isNull(), unsalted)
        .when(hot_side != side, F.sequence(F.lit(0), num_salts - 1))
        .when(
            F.col("event_ms") > lookup_field("dealt_after_ms"),
            F.array(F.pmod(row_hash, num_salts)),
        )
        .otherwise(unsalted)
    )


def find_recent_hot_keys(
    history_df: DataFrame, key: str, after_ms: int
) -> tuple[list, int]:
    """Return the hot keys and the latest ``log_ms`` among rows that arrived after ``after_ms``.

    Scans two columns in a single pass, using a fixed-size sketch.
    """
    top_keys, row_count, max_log_ms = (
        history_df.filter(F.col(key).isNotNull() & (F.col("log_ms") > after_ms))
        .agg(
            F.expr(f"approx_top_k(`{key}`, {_HOT_KEY_SHARE_DIVISOR})"),
            F.count("*"),
            F.max("log_ms"),
        )
        .first()
    )
    threshold = max(_HOT_KEY_SHARE_DIVISOR, row_count / _HOT_KEY_SHARE_DIVISOR)
    return [value for value, count in top_keys if count >= threshold], (
        max_log_ms if row_count else after_ms
    )
