"""Resolve chains of links to their terminal nodes with iterative lookups."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panewise.operators.lookup import lookup
from panewise.operators.sets import union_all
from panewise.session import materialize

# Traversal state of a path: start node, last visited row, next node and hop count.
_TRAVERSAL_COLUMNS = ("start", "end", "next", "hops")


def follow_links(nodes: DataFrame, id_col: str, link_col: str) -> DataFrame:
    """Return the full row at the ``end`` of each node's chain and the number of ``hops`` to it.

    Ids must be unique. A chain ends at a node whose link is null or references a missing node.
    Both results are null for a chain that leads to a cycle.

    Uses pointer jumping: each iteration extends an active path with the path from its next node,
    doubling its length, so a chain of n links takes about log2(n) iterations. Each iteration reads
    only the previous one's output, so its cost falls with the number of active paths. The shortest
    acyclic path always completes in the next iteration, so if none completes, all remaining paths
    lead to cycles.
    """
    paths, n_active = _checkpoint_traversals(
        nodes.select(
            F.col(id_col).alias("start"),
            F.struct("*").alias("end"),
            F.col(link_col).alias("next"),
            F.lit(0).cast("bigint").alias("hops"),
        )
    )
    known_paths = paths
    completed: list[DataFrame] = []
    prev_n_active = None
    while n_active not in (0, prev_n_active):
        completed.append(paths.filter("next IS NULL"))
        prev_n_active = n_active
        paths, n_active = _checkpoint_traversals(
            _extend(
                paths.filter("next IS NOT NULL").select(*_TRAVERSAL_COLUMNS),
                known_paths,
            )
        )
        # An extended path inherits another path's next node, so a previously completed path can
        # only be needed again if this iteration has already reached it.
        reached = paths.filter("reached IS NOT NULL").select("reached.*").distinct()
        known_paths = union_all([paths.select(*_TRAVERSAL_COLUMNS), reached])

    is_complete = F.col("next").isNull()
    return union_all([*completed, paths]).select(
        F.col("start").alias(id_col),
        F.when(is_complete, F.col("end")).alias("end"),
        F.when(is_complete, F.col("hops")).alias("hops"),
    )


def _extend(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path from its next node, or complete it if there is none.

    ``reached`` holds the matched path if that path was already complete.
    """
    suffixes = known_paths.select(
        F.col("start").alias("next"), F.struct(*_TRAVERSAL_COLUMNS).alias("onward")
    )
    return lookup(paths, suffixes, ["next"]).select(
        "start",
        F.coalesce("onward.end", "end").alias("end"),
        "onward.next",
        (F.col("hops") + F.coalesce(F.col("onward.hops") + 1, F.lit(0))).alias("hops"),
        F.when(F.col("onward.next").isNull(), F.col("onward")).alias("reached"),
    )


def _checkpoint_traversals(paths: DataFrame) -> tuple[DataFrame, int]:
    """Materialize paths to shared storage and count the active ones in the same pass."""
    observation = Observation()
    materialized = materialize(
        paths.observe(observation, F.count("next").alias("unfinished")), "walks"
    )
    return materialized, observation.get["unfinished"]
