"""Distributed suffix array and LCP construction by prefix doubling (Manber and Myers, 1993).

The input is a set of sequences with one row per symbol: ``at``, a position that is consecutive
within a sequence; ``name``, the symbol; ``left``, the length of the suffix that starts there; and
``size``, the length of the whole sequence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.frames import (
    add_ordered_row_ids,
    ranked,
    stored,
    materialize_with_metric,
)
from panewise.operators.sets import union_all


def rank_prefixes(symbols: DataFrame, max_length: int) -> list[DataFrame]:
    """Return a DataFrame per level ``k`` that ranks the first ``2 ** k`` symbols of each suffix.

    ``name`` is the prefix's order-preserving id, and ``names`` lists the ids up to that level. A
    sequence is dropped from later levels once the prefix length covers it. Pairs are deduplicated
    before sorting, so frequent ones do not skew the sort.
    """
    levels = [
        symbols.select("at", "left", "size", "name", F.array("name").alias("names"))
    ]
    sequence_window = Window.partitionBy(F.col("at") + F.col("left")).orderBy("at")
    while (prefix_length := 1 << len(levels) - 1) < max_length:
        next_id = F.lead("name", prefix_length, -1).over(sequence_window)
        pairs = (
            levels[-1]
            .filter(F.col("size") > prefix_length)
            .withColumn("following", next_id)
        )
        distinct_pairs = pairs.select("name", "following").distinct()
        pair_ids = add_ordered_row_ids(
            distinct_pairs, "doubled", *distinct_pairs.columns
        )
        next_level = (
            pairs.join(pair_ids.hint("shuffle_hash"), distinct_pairs.columns)
            .withColumn("name", F.col("doubled"))
            .withColumn("names", F.array_append("names", F.col("doubled")))
        )
        levels.append(stored(next_level.select(*levels[0].columns), "prefix-names"))
    return levels


def suffix_array(levels: list[DataFrame]) -> DataFrame:
    """Return every suffix with its ``rank``. Equal suffixes are adjacent, in arbitrary order."""
    fully_ranked = [
        level.filter(F.col("size") <= 1 << k) for k, level in enumerate(levels)
    ]
    return ranked(union_all(fully_ranked).select("at", "left", "names"), "names", "at")


def common_prefixes(suffixes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute the longest common prefix (LCP) of each suffix and its predecessor by rank.

    Returns ``rank``, ``at``, ``before`` (the predecessor's position) and ``common`` (the LCP
    length), omitting ranks with no common prefix. Matching prefix ids give the highest power of
    two in the length. The lower powers are found by descending through the levels.
    """
    previous = suffixes.select(
        (F.col("rank") + 1).alias("rank"), F.struct("*").alias("earlier")
    )
    level_matches = F.zip_with(
        "names", "earlier.names", lambda left, right: left == right
    )
    adjacent_pairs = (
        suffixes.join(previous, "rank")
        .select(
            "rank",
            "at",
            F.col("earlier.at").alias("before"),
            F.least("left", "earlier.left").alias("most"),
            (F.size(F.filter(level_matches, lambda is_match: is_match)) - 1).alias(
                "level"
            ),
        )
        .filter("level >= 0")
        .withColumn("common", F.least("most", F.expr("shiftleft(1, level)")))
    )
    can_extend = (F.col("common") < F.col("most")) & (F.col("level") > 0)
    max_level_expr = F.max(F.when(can_extend, F.col("level")))
    adjacent_pairs, max_level = materialize_with_metric(
        adjacent_pairs, "neighbours", max_level_expr
    )

    pending = adjacent_pairs.filter(can_extend)
    for k in reversed(range(max_level)):
        prefix_ids = levels[k].filter(F.col("left") >= 1 << k).select("at", "name")
        for side in ("at", "before"):
            shifted = pending.withColumn("onward", F.col(side) + F.col("common"))
            pending = shifted.join(
                prefix_ids.toDF("onward", f"{side}_name"), "onward", "left"
            )
        increment = F.when(F.col("at_name") == F.col("before_name"), 1 << k).otherwise(
            0
        )
        pending = pending.withColumn("common", F.col("common") + increment).select(
            *adjacent_pairs.columns
        )
    return (
        adjacent_pairs.filter(~can_extend)
        .unionByName(pending)
        .select("rank", "at", "before", "common")
    )
