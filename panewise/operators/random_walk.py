"""Stationary distribution of a random walk with teleportation (PageRank; Page et al., 1999)."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panewise.functions.columns import sum_or_zero
from panewise.operators.layout import cached
from panewise.operators.lookup import lookup
from panewise.operators.sets import union_all
from panewise.operators.skew import get_hot_key_threshold
from panewise.session import WorkTables, materialize

# Number of iterations to run before materializing the ranks and checking for convergence.
_ITERATIONS_PER_PASS = 6


class ConvergenceError(ArithmeticError):
    """The ranks did not converge after more iterations than exact arithmetic would require."""


def stationary_distribution(
    nodes: DataFrame,
    edges: DataFrame,
    follow_probability: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Return the stationary probability (PageRank) of each ``node`` as ``share``.

    ``edges`` has one row per ``source`` and ``target``, both in ``nodes``, with a positive
    ``weight``. With ``follow_probability``, the walk follows an outgoing edge chosen by weight.
    Otherwise, or at a dangling node (no outgoing edges), it teleports to a random node. Iteration
    stops when the total absolute change in ranks over a pass is below ``tolerance``.

    Edges are partitioned once and cached. Edges from hot nodes are salted to reduce skew.
    """
    if not 0 < follow_probability < 1:
        raise ValueError(
            "The probability of following an edge must lie between 0 and 1"
        )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("share", F.lit(0.0))

    edges = edges.withColumnRenamed("source", "node")
    num_salts = F.ceil(F.count("*") / get_hot_key_threshold(nodes.sparkSession)).alias(
        "salts"
    )
    outgoing_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("outgoing"), num_salts
    )
    nodes = materialize(nodes.join(outgoing_stats, "node", "left"), "walk-nodes")
    transitions = lookup(edges, nodes, ["node"]).select(
        "node",
        F.pmod(F.xxhash64("target"), "salts").alias("salt"),
        "target",
        (follow_probability * F.col("weight") / F.col("outgoing")).alias("chance"),
    )

    ranks = nodes.withColumn("share", F.lit(1 / node_count))
    dangling_mass = 0.0
    max_passes = 2 + 2 * math.ceil(
        math.log(tolerance, follow_probability) / _ITERATIONS_PER_PASS
    )
    previous_tables = WorkTables()
    with cached(transitions.repartition("node", "salt")) as transitions:
        for _ in range(max_passes):
            teleport_mass = (1 - follow_probability * (1 - dangling_mass)) / node_count
            with WorkTables() as current_tables:
                ranks, delta, dangling_mass = _stored(
                    _after_pass(ranks, transitions, teleport_mass)
                )
            previous_tables.remove()
            previous_tables = current_tables
            if delta < tolerance:
                return ranks.select("node", "share")
    raise ConvergenceError(
        f"The shares still change by {delta} after {max_passes} passes"
    )


def _after_pass(
    ranks: DataFrame, transitions: DataFrame, teleport_mass: float
) -> DataFrame:
    previous_ranks = ranks.select("node", "salts", F.col("share").alias("previous"))
    for _ in range(_ITERATIONS_PER_PASS):
        salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
        salted_ranks = ranks.select("node", salt, "share").hint("shuffle_hash")
        contributions = transitions.join(salted_ranks, ["node", "salt"]).select(
            F.col("target").alias("node"),
            (F.col("share") * F.col("chance")).alias("inflow"),
        )
        ranks = (
            union_all([previous_ranks, contributions])
            .groupBy("node")
            .agg(
                F.max("salts").alias("salts"),
                F.max("previous").alias("previous"),
                (sum_or_zero("inflow") + teleport_mass).alias("share"),
            )
        )
    return ranks


def _stored(ranks: DataFrame) -> tuple[DataFrame, float, float]:
    """Materialize the ranks and return (normalized ranks, L1 change, dangling node mass)."""
    rank, metrics = F.col("share"), Observation()
    observed_df = ranks.observe(
        metrics,
        F.sum(rank).alias("total"),
        F.sum(F.abs(rank - F.col("previous"))).alias("change"),
        sum_or_zero(F.when(F.col("salts").isNull(), rank)).alias("stranded"),
    )
    ranks = materialize(observed_df, "walk-shares")
    total = metrics.get["total"]
    normalized_ranks = ranks.withColumn("share", rank / total)
    return normalized_ranks, metrics.get["change"], metrics.get["stranded"] / total
