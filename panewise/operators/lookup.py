"""Lookup joins against tables with one row per join key."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.functions.columns import sum_or_zero
from panewise.operators.layout import is_broadcastable
from panewise.operators.sets import union_all
from panewise.operators.skew import detect_hot_keys

OnMissing = Literal["null", "drop", "error"]

# Minimum salt buckets per hot key. Larger clusters use more to keep every core busy.
_MIN_SALT_BUCKETS = 64


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    on_missing: OnMissing = "null",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Enrich each row with the lookup table's non-key columns. Null keys never match.

    Depending on ``on_missing``, an unmatched row gets nulls, is dropped, or fails the job with its
    key in the error message. The join strategy depends on the input sizes:

    * a table under the session's broadcast threshold is broadcast, so ``rows`` is not shuffled;
    * if ``rows`` is under the threshold, as a micro-batch may be, the table is first filtered with
      a semi join, so the full table is scanned but not shuffled;
    * otherwise both sides are shuffled, and hot keys are salted.

    Hot key detection runs an action, so for a stream call this inside ``foreachBatch``. If ``rows``
    is expensive to compute, pass its source as ``probe`` to estimate size and detect hot keys.
    """
    keys, probe = list(keys), probe or rows
    how = "inner" if on_missing == "drop" else "left"
    if on_missing == "error":
        table = table.withColumn("_found", F.lit(True))

    if is_broadcastable(table):
        joined = rows.join(F.broadcast(table), keys, how)
    elif rows.isStreaming:
        joined = rows.join(table, keys, how)
    elif is_broadcastable(probe):
        joined = rows.join(table.join(rows.select(*keys), keys, "left_semi"), keys, how)
    else:
        joined = _salted_join(rows, table, keys, how, detect_hot_keys(probe, keys))

    if on_missing == "error":
        return require(joined, F.col("_found"), "No entry for", keys).drop("_found")
    return joined


def lookup_in_each(
    rows: DataFrame, tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Run ``lookup`` on several tables with the same keys; a miss gives nulls for that table only.

    Tables that would each require a shuffle are joined together first, so ``rows`` is shuffled once.
    """
    small = [table for table in tables if is_broadcastable(table)]
    large = [table for table in tables if not is_broadcastable(table)]
    if large and not is_broadcastable(rows):
        large = [
            reduce(lambda left, right: left.join(right, list(keys), "full"), large)
        ]
    return reduce(
        lambda acc, table: lookup(acc, table, keys, probe=rows), large + small, rows
    )


def require(
    rows: DataFrame, condition: Column, message: str, detail_cols: Sequence[str]
) -> DataFrame:
    """Pass rows through, failing the job with a row's ``detail_cols`` if it violates ``condition``."""
    details = F.to_json(F.struct(*detail_cols), {"ignoreNullFields": "false"})
    failure = F.raise_error(F.concat(F.lit(f"{message} "), details))
    return rows.filter(F.when(condition, True).otherwise(failure))


def filter_by_keys(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``table`` to the keys present in ``rows`` using a null-safe semi join.

    A large table is first filtered to the min/max range of the first key in ``rows``. When keys
    increase over time, as ids tend to, predicate pushdown skips most of the table.
    """
    if not is_broadcastable(table):
        first_key = F.col(keys[0])
        min_key, max_key = rows.agg(F.min(first_key), F.max(first_key)).first()
        table = table.filter(first_key.isNull() | first_key.between(min_key, max_key))
    distinct_keys = rows.select(
        *[F.col(key).alias(f"_wanted_{key}") for key in keys]
    ).distinct()
    join_condition = [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys]
    return table.join(distinct_keys, join_condition, "left_semi")


def count_misses(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return one row counting ``records``, ``null_keys``, ``misses`` and distinct ``missing_keys``.

    Both sides are aggregated by key instead of joined, so either may contain duplicate keys.
    """
    combined = union_all(
        [
            rows.selectExpr(key, "true AS _is_row"),
            target.selectExpr(key, "false AS _is_row"),
        ]
    )
    key_stats = combined.groupBy(key).agg(
        F.count_if("_is_row").alias("_rows"),
        F.bool_and("_is_row").alias("_lacks_target"),
    )
    is_miss = F.col(key).isNotNull() & F.col("_lacks_target")
    return key_stats.agg(
        sum_or_zero("_rows").alias("records"),
        sum_or_zero(F.when(F.col(key).isNull(), F.col("_rows"))).alias("null_keys"),
        sum_or_zero(F.when(is_miss, F.col("_rows"))).alias("misses"),
        F.count_if(is_miss).alias("missing_keys"),
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, is_hot: Column | None
) -> DataFrame:
    """Join with hot keys spread across salt buckets, replicating their lookup rows to each bucket.

    Adaptive query execution is not enough here: it does not split a skewed join when the table
    comes directly from an aggregation.
    """
    if is_hot is None:
        return rows.join(table, keys, how)
    n_buckets = max(
        _MIN_SALT_BUCKETS, 2 * rows.sparkSession.sparkContext.defaultParallelism
    )
    row_salt = F.when(is_hot, F.spark_partition_id() % n_buckets).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_buckets - 1).otherwise(0))
    )
    return (
        rows.withColumn("_salt", row_salt)
        .join(table.withColumn("_salt", exploded_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )
