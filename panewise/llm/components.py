"""Connected components by repeated contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.frames import stored, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges (``node``, ``other``).

    A component is labeled by its minimum node ID. Each iteration maps every node to the minimum of
    itself and its neighbours. If node IDs are independent of the graph structure, as hashes are,
    the number of iterations is logarithmic in the graph size.
    """
    mappings = []
    while True:
        endpoints = F.explode(F.array("node", "other")).alias("end")
        min_node = F.least("node", "other").alias("least")
        mapping = edges.select(endpoints, min_node).groupBy("end").min("least")
        mappings.append(stored(mapping.toDF("node", "component"), "moves"))
        contracted = (
            edges.join(mappings[-1].toDF("node", "a"), "node")
            .join(mappings[-1].toDF("other", "b"), "other")
            .filter("a != b")
            .select(
                F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
            )
        )
        edges, n_edges = materialize_with_metric(
            contracted.distinct(), "edges", F.count("*")
        )
        if not n_edges:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "later"), "component", "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return components
