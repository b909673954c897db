"""Test the similarity join against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from panewise.llm import near_duplicates
from panewise.llm.components import connected_components
from panewise.llm.frames import stored
from panewise.llm.minhash import Banding
from panewise.llm.near_duplicates import similarity_classes
from tests.comparing import rows_of
from tests.llm.texts import EDGE_CASE_ROWS, random_words, split_words


def brute_force_pairs(rows) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = split_words(text) or [text or ""]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    shingles = [get_shingles(text) for _, text in rows]
    adjacency = [
        {j for j, b in enumerate(shingles) if 9 * len(a & b) >= 4 * (len(a) + len(b))}
        for a in shingles
    ]
    results = []
    for (doc_id, _), neighbors in zip(rows, adjacency):
        component = set(neighbors)
        while frontier := set().union(*(adjacency[j] for j in component)) - component:
            component |= frontier
        ids = {rows[j][0] for j in component} - {None}
        results.append((doc_id, min(ids, default=None), len(neighbors) - 1))
    return results


def test_edges_and_clusters_match_brute_force_with_tiled_groups(corpus):
    rng, texts = random.Random(0), []
    for num_copies in (1, 2, 3, 5, 60):
        original = random_words(rng, 100)
        for _ in range(num_copies):
            words = list(original)
            for position in rng.sample(range(100), rng.randrange(4)):
                words[position] = random_words(rng, 1)[0]
            texts.append(" ".join(words))
    chain_words = random_words(rng, 400)
    threshold_words = random_words(rng, 14)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:12]),
        "Two words",
        "two, WORDS!",
        "two",
        "?",
        "!",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = similarity_classes(corpus(rows), block_texts=8)
    assert rows_of(result_df.drop("is_first")) == rows_of(brute_force_pairs(rows))


def test_large_clique_matches_brute_force_without_intra_clique_tiles(
    corpus, monkeypatch
):
    tables = {}

    def stored_spy(df, purpose):
        tables[purpose] = stored(df, purpose)
        return tables[purpose]

    def make_variant(*positions: int) -> str:
        words = list(original)
        for position in positions:
            words[position] = f"edit{rng.random()}".replace(".", "")
        return " ".join(words)

    monkeypatch.setattr(near_duplicates, "stored", stored_spy)
    rng = random.Random(0)
    original = random_words(rng, 100)
    # The original is not in the corpus, and pairs of variants barely meet the threshold at 0.81.
    clique = [make_variant(rng.randrange(100)) for _ in range(300)]
    outliers = [make_variant(20, 60), make_variant(0, 50), make_variant(10, 40, 70, 90)]
    rows = list(enumerate([*clique, *clique[:20], *outliers, outliers[0]]))
    result_df = similarity_classes(corpus(rows), block_texts=8)
    assert rows_of(result_df.drop("is_first")) == rows_of(brute_force_pairs(rows))
    assert tables["cliques"].count() == len(clique)
    # Of the 780 block pairs in the largest group, only the 39 involving outliers become tiles.
    assert tables["groups"].groupBy().max("core_blocks", "loose_blocks").first() == (
        38,
        1,
    )
    assert tables["tiles"].filter("size(tiles) > 24").count() <= len(outliers) + 1


def test_lsh_banding_achieves_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(24, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)

    rng = random.Random(0)
    banding = Banding.for_recall(0.8, 0.9, 64)
    originals = [random_words(rng, 54, 10**6) for _ in range(2_000)]
    full_hashes, truncated_hashes = (
        banding.band_hashes(
            pa.array([" ".join(words[:size]) for words in originals]), 5
        ).to_pylist()
        for size in (54, 44)
    )
    collisions = sum(
        not set(a).isdisjoint(b) for a, b in zip(full_hashes, truncated_hashes)
    )
    assert collisions / len(originals) == pytest.approx(banding.recall(0.8), abs=0.02)


def test_path_graph_is_one_connected_component(frame):
    path = random.Random(0).sample(range(40), 40)
    edges_df = frame(
        [*zip(path, path[1:]), (50, 50), (61, 60)], "node bigint, other bigint"
    )
    expected = [*((node, 0) for node in range(40)), (50, 50), (60, 60), (61, 60)]
    assert rows_of(connected_components(edges_df)) == expected
