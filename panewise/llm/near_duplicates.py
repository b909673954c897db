"""Near-duplicate clustering using a MinHash LSH similarity join on word n-grams.

Exact duplicates are counted and collapsed into one *node*. Nodes are shuffled by band hash, and
each bucket is identified by its minimum node id, the *leader*. Buckets with the same leader are
verified as a group, so each text is shuffled once per leader instead of once per band or pair.
Large groups are split into blocks, and each pair of blocks (a *tile*) is verified by one task. A
pair of texts is counted only under the leader of their first shared band. Tiles return counts and
a spanning forest, never individual pairs.

In groups larger than one block (the ``crowd`` column), highly similar texts are first verified to
form a clique (see ``cliques``), whose link counts are derived from its size. Clique members are
then compared with the remaining nodes in tiles, but not with each other.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.cliques import find_clique_members
from panewise.llm.components import connected_components
from panewise.llm.frames import build_row_key, add_row_ids, stored, text_or_empty
from panewise.llm.minhash import Banding, jaccard
from panewise.operators.layout import ensure_parallelism
from panewise.operators.lookup import lookup
from panewise.session import materialize

# Average text size assumed when sizing blocks.
_BYTES_PER_TEXT = 4096


def similarity_classes(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_texts: int = 256,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``class_id`` (the minimum id in its connected
    component), ``n_links`` (the number of other rows linked to it) and ``is_first`` (whether it is
    the first document in its class). A pair at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability. Every link is verified against the full sets of
    64-bit n-gram hashes.

    Texts are tokenized by the ``words`` module, and a text with fewer than ``n`` words is a single
    n-gram. Texts without words are linked only to identical texts, with null treated as empty. Long
    texts are not truncated. Duplicate rows are linked like any other exact duplicates and get
    identical results. Null ids sort first, but ``class_id`` is null only if the class has no other
    id. Other columns are ignored. Empty input returns no rows.
    """
    classes = _compute_classes(documents, n, threshold, recall, max_hashes, block_texts)
    return classes.select(
        F.col("doc.id").alias("doc_id"), "class_id", "n_links", "is_first"
    )


def drop_near_duplicates(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_texts: int = 256,
) -> DataFrame:
    """Keep exactly one unchanged row for the first document of each ``similarity_classes`` class."""
    classes = _compute_classes(documents, n, threshold, recall, max_hashes, block_texts)
    first_docs = stored(classes.filter("is_first").select("doc").distinct(), "firsts")
    rows = documents.select(build_row_key().alias("doc"), F.struct("*").alias("row"))
    return (
        rows.dropDuplicates(["doc"])
        .join(first_docs, "doc", "left_semi")
        .select("row.*")
    )


def _compute_classes(
    documents: DataFrame,
    n: int,
    threshold: float,
    recall: float,
    max_hashes: int,
    block_texts: int,
) -> DataFrame:
    banding = Banding.for_recall(threshold, recall, max_hashes)

    @F.arrow_udf("array<long>")
    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        return banding.band_hashes(texts, n)

    texts = documents.select(
        build_row_key().alias("doc"), text_or_empty().alias("text")
    )
    signatures = ensure_parallelism(texts).select(
        "doc",
        F.unhex(F.md5("text")).alias("content"),
        F.octet_length("text").alias("bytes"),
        compute_band_hashes("text").alias("buckets"),
    )
    signatures = materialize(signatures, "signatures")
    nodes = signatures.groupBy("content").agg(
        F.min("doc").alias("doc"),
        F.min("doc.id").alias("least_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("bytes", "buckets")),
    )
    nodes = stored(add_row_ids(nodes, "node", "content"), "nodes")

    candidates = _find_candidates(nodes, banding, block_texts)
    candidate_texts = texts.join(
        _with_largest_group(candidates).hint("shuffle_hash"), "doc"
    )
    candidate_texts = stored(candidate_texts.dropDuplicates(["doc"]), "candidate-texts")
    cliques = find_clique_members(candidate_texts.dropna(subset="crowd"), n, threshold)
    cliques = stored(cliques.select("node", "copies", "clique"), "cliques")
    tiles = _assign_tiles(candidates.join(cliques.drop("copies"), "node", "left"))
    links = (
        candidate_texts.join(tiles.hint("shuffle_hash"), "node")
        .select("node", "copies", "leaders", "clique", "text", F.inline("tiles"))
        .groupBy("leader", "low_block", "high_block")
        .applyInArrow(_make_verifier(n, threshold), "node long, other long, links long")
    )
    links = stored(links.unionByName(_clique_links(cliques)), "links")

    clustered = (
        nodes.drop("bytes", "buckets")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links.select("node", "other")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    )
    clustered = stored(clustered, "classed")
    class_ids = clustered.groupBy("component").agg(F.min("least_id"), F.min("doc"))
    class_ids = stored(class_ids.toDF("component", "class_id", "first"), "heads")
    return (
        signatures.select("doc", "content")
        .join(
            clustered.select("content", "component", "n_links").join(
                class_ids, "component"
            ),
            "content",
        )
        .select(
            "doc",
            "class_id",
            "n_links",
            (F.col("doc") == F.col("first")).alias("is_first"),
        )
    )


def _find_candidates(nodes: DataFrame, banding: Banding, block_texts: int) -> DataFrame:
    """Return nodes that share a bucket, with per-band leaders and load as a fraction of a block."""
    entries = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    buckets = stored(buckets.filter("n > 1").drop("n"), "buckets")

    # Use a unique negative leader for bands in which the node shares no bucket.
    sentinel = -1 - F.col("node")
    leaders = F.array(
        *(F.coalesce(F.col("led")[band], sentinel) for band in range(banding.bands))
    )
    load = F.least(
        F.greatest(F.col("bytes") / _BYTES_PER_TEXT, F.lit(1)) / block_texts, F.lit(1)
    )
    candidates = (
        entries.join(buckets.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias("led")
        )
        .join(nodes, "node")
        .select("node", "doc", "copies", load.alias("load"), leaders.alias("leaders"))
    )
    return stored(candidates, "candidates")


def _explode_memberships(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and group it belongs to, identified by ``leader``."""
    memberships = candidates.withColumn(
        "leader", F.explode(F.array_distinct("leaders"))
    )
    return memberships.filter("leader >= 0")


def _with_largest_group(candidates: DataFrame) -> DataFrame:
    """Add ``crowd``: the leader of the node's largest group, or null if it fits in one block."""
    members = _explode_memberships(candidates)
    oversized_groups = (
        members.groupBy("leader").agg(F.sum("load").alias("size")).filter("size > 1")
    )
    largest_groups = (
        members.join(stored(oversized_groups, "crowds"), "leader")
        .groupBy("node")
        .agg(F.max(F.struct("size", "leader"))["leader"].alias("crowd"))
    )
    return candidates.join(largest_groups, "node", "left")


def _clique_links(cliques: DataFrame) -> DataFrame:
    """Derive the links within each clique, in the same format as tile verification results."""
    sizes = cliques.groupBy("clique").agg(F.min("node"), F.sum("copies"))
    members = cliques.join(
        stored(sizes.toDF("clique", "other", "size"), "clique-sizes"), "clique"
    )
    return members.select(
        "node", "other", (F.col("size") - F.col("copies")).alias("links")
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Return ``node``, ``clique`` and ``tiles`` for nodes that still have pairs to verify.

    A group's largest clique is its *core*. Core blocks are numbered after the blocks of all other
    members (``loose_blocks``). Each block pair with at least one non-core block becomes a tile.
    """
    members = _explode_memberships(candidates)
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
    )
    core_load = F.coalesce("core.load", F.lit(0.0))
    groups = (
        members.groupBy("leader", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(F.sum("load").alias("load"), largest_clique.alias("core"))
        .select(
            "leader",
            F.col("core.clique").alias("core"),
            F.ceil(core_load).alias("core_blocks"),
            F.ceil(F.col("load") - core_load).alias("loose_blocks"),
        )
    )

    in_core = F.col("clique") == F.col("core")
    non_core_blocks = F.col("loose_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_core, non_core_blocks + F.pmod(node_hash, "core_blocks")
    ).otherwise(F.pmod(node_hash, non_core_blocks))
    tile_count = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + F.col("core_blocks")
    )
    tiles = F.transform(
        F.sequence(F.lit(0), tile_count - 1),
        lambda other: F.struct(
            "leader",
            F.least(block, other).alias("low_block"),
            F.greatest(block, other).alias("high_block"),
            block.alias("block"),
        ),
    )
    assignments = (
        members.join(stored(groups.filter(non_core_blocks > 0), "groups"), "leader")
        .groupBy("node", "clique")
        .agg(F.flatten(F.collect_list(tiles)).alias("tiles"))
    )
    return stored(assignments, "tiles")


def _make_verifier(n: int, threshold: float) -> Callable[[pa.Table], pa.Table]:
    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        source, target = _find_similar_pairs(tile, n, threshold)
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, source, copy_counts[target])
        np.add.at(link_counts, target, copy_counts[source])
        roots = _find_component_roots(nodes, source, target)
        return pa.table({"node": nodes, "other": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    return verify_tile


def _find_similar_pairs(
    tile: pa.Table, n: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the similar pairs that this tile is responsible for counting."""
    leader, low, high = (
        tile[name][0].as_py() for name in ("leader", "low_block", "high_block")
    )
    blocks = tile["block"].to_numpy()
    left = slice(blocks.searchsorted(low, "right"))
    right = slice(blocks.searchsorted(high), None)
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )

    band_matches = leaders[left, None] == leaders[right]
    first_leader = np.take_along_axis(
        leaders[left], band_matches.argmax(axis=2), axis=1
    )
    pair_mask = band_matches.any(axis=2) & (first_leader == leader)
    cliques = tile["clique"].fill_null(-1).to_numpy()
    pair_mask &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    if low == high:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        pair_mask &= jaccard(tile["text"].combine_chunks(), left, right, n) >= threshold
    left_indices, right_indices = pair_mask.nonzero()
    return left_indices, right_indices + right.start


def _find_component_roots(
    nodes: np.ndarray, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    roots = nodes.copy()
    while (roots[source] != roots[other]).any():
        np.minimum.at(roots, source, roots[other])
        np.minimum.at(roots, other, roots[source])
    return roots
