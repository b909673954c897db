"""Approximate aggregates using bounded-size sketches that each task builds before the shuffle."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog with 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.01% and takes less than 1 MB.
_QUANTILE_SKETCH_SIZE = 32_768

# A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count. This
# many counters per possible heavy hitter keeps the error below a fifth of a heavy hitter's count.
_COUNTERS_PER_HEAVY_KEY = 20

# Number of intermediate groups used to merge the per-task sketches.
_MERGE_GROUPS = 512


def distinct_summaries(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each key's distinct values as ``summary``."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_agg(value, _DISTINCT_PRECISION).alias("summary")
    )


def estimate_distinct(
    sketches: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Merge HyperLogLog sketches by key and estimate the distinct count."""
    merged_sketch = F.hll_union_agg("summary")
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(merged_sketch).alias(output_col)
    )


def integer_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, per_milles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile and exact ``records`` count per key and ``per_mille``.

    Each quantile is an actual input value with full 64-bit precision. Null values are ignored.
    """
    sketches = _aggregate_sketches(
        df.dropna(subset=[value]),
        keys,
        F.kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE),
        lambda sketch_col: F.kll_merge_agg_bigint(sketch_col, _QUANTILE_SKETCH_SIZE),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([per_mille / 1000 for per_mille in per_milles])
    )
    return sketches.select(
        *keys,
        F.kll_sketch_get_n_bigint("sketch").alias("records"),
        F.explode(F.map_from_arrays(F.lit(list(per_milles)), quantiles)).alias(
            "per_mille", value
        ),
    )


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float, groups: Sequence[str] = ()
) -> DataFrame:
    """Return keys with at least ``min_share`` of the non-null-key rows, and their ``records`` count.

    The first pass finds at most ``2 / min_share`` candidates in fixed memory (Anderson et al.,
    2017); this bound makes them safe to broadcast. The second pass counts each candidate exactly
    and all other keys together. ``groups`` separates a few inputs, with shares computed per group.
    """
    max_heavy_hitters = math.ceil(1 / min_share)
    num_counters = F.lit(_COUNTERS_PER_HEAVY_KEY * max_heavy_hitters)
    keys_df = df.select(*groups, key).dropna(subset=[key])
    sketches = _aggregate_sketches(
        keys_df,
        groups,
        F.call_function("approx_top_k_accumulate", key, num_counters),
        lambda sketch_col: F.call_function(
            "approx_top_k_combine", sketch_col, num_counters
        ),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * max_heavy_hitters)
    )
    candidates = sketches.select(*groups, F.explode(top_items["item"]).alias(key))
    counts = (
        keys_df.join(
            F.broadcast(candidates.withColumn("_key", F.col(key))),
            [*groups, key],
            "left",
        )
        .groupBy(*groups, "_key")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "_share",
            F.col("records") / F.sum("records").over(Window.partitionBy(*groups)),
        )
    )
    is_heavy_hitter = F.col("_key").isNotNull() & (F.col("_share") >= min_share)
    return counts.filter(is_heavy_hitter).select(
        *groups, F.col("_key").alias(key), "records"
    )


def _aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge_func: Callable[[Column], Column],
) -> DataFrame:
    """Build one ``sketch`` per key, merging in two stages so no task gets every partial sketch."""
    grouped_df = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = grouped_df.groupBy(*keys, "_group").agg(
        sketch_agg.alias("sketch")
    )
    # Group by a literal even without keys, because Spark fails when merging zero sketches.
    return partial_sketches.groupBy(*keys, F.lit(True)).agg(
        merge_func(F.col("sketch")).alias("sketch")
    )
