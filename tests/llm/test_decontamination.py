"""Test automaton-based decontamination against a brute-force n-gram lookup."""

import hashlib
import random
from collections import defaultdict

import pytest

from panewise.llm import decontamination
from panewise.llm.decontamination import decontaminate
from panewise.llm.queries import benchmark_overlap
from panewise.session import materialize
from tests.comparing import records, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, random_words, split_words

ITEM_SCHEMA = "item_id bigint, text string"


def expected_contamination(documents, items, window: int) -> list[tuple]:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram[tuple(words[start : start + window])].add(str(item_id))
    sizes, results = set(map(len, ids_by_ngram)), []
    for doc_id, text in documents:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {"None"}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return results


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 400])
def test_single_and_multi_pass_hits_match_brute_force(corpus, frame, automaton_bytes):
    rng = random.Random(0)
    items = [(n, " ".join(random_words(rng, rng.randint(3, 12), 4))) for n in range(40)]
    items += [
        (40, None),
        (41, "?!"),
        (None, "LONG7, long8"),
        (3, "中文"),
        items[0],
        (42, "twice"),
    ]
    rows = [
        (n, ", ".join(random_words(rng, rng.randrange(40), 5)).title())
        for n in range(200)
    ] + EDGE_CASE_ROWS
    result_df = decontaminate(
        corpus(rows), frame(items, ITEM_SCHEMA), 5, automaton_bytes=automaton_bytes
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert rows_of(result_df.select(*columns)) == rows_of(
        expected_contamination(rows, items, 5)
    )


def test_additional_passes_materialize_only_hits(
    corpus, frame, monkeypatch, as_if_large
):
    tables = []

    def materialize_spy(df, purpose):
        tables.append(materialize(df, purpose))
        return tables[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(n, f"a{n} b{n} c{n}") for n in range(8)]
    benchmark_text = " ".join(text for _, text in items)
    rows = (
        [(1, f"x {benchmark_text} y")] * 5
        + [(n, f"z{n}") for n in range(2, 30)]
        + [(0, None)]
    )
    result_df = decontaminate(
        corpus(rows), frame(items, ITEM_SCHEMA), window=3, automaton_bytes=24
    )
    hits_df = result_df.filter("contaminated").selectExpr(
        "n_hit", "size(spans)", "size(item_ids)"
    )
    assert rows_of(hits_df) == [(24, 1, 8)] * 5
    assert len(tables) == 2
    assert all(table.count() == 5 and "row" not in table.columns for table in tables)


def test_removes_spans_by_length_or_coverage(corpus, frame):
    items_df = frame([(1, "a b c"), (2, "d e f g h")], ITEM_SCHEMA)
    filler = "é " * 200
    rows = [(1, f"{filler}A b, c; x d e f g h!"), (2, "é a b c."), (3, None), (4, "")]
    result_df = decontaminate(corpus(rows), items_df, window=3, span_words=5)
    assert rows_of(
        result_df.select("doc_id", "clean_text", "longest_match", "found")
    ) == [
        (1, f"{filler}A b, c; x !", 5, "found"),
        (2, "é .", 3, "found"),
        (3, None, 0, "found"),
        (4, "", 0, "found"),
    ]


def test_handles_empty_corpus_or_benchmark(corpus, frame):
    assert decontaminate(corpus([]), frame([(1, "a")], ITEM_SCHEMA)).isEmpty()
    result_df = decontaminate(corpus(EDGE_CASE_ROWS), frame([], ITEM_SCHEMA)).filter(
        "n_hit = 0"
    )
    assert rows_of(result_df.select("doc_id", "clean_text")) == rows_of(EDGE_CASE_ROWS)


def test_benchmark_overlap_on_sample_data(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in records(sample_dir, "documents")
    ]
    items = [(row["item_id"], row["text"]) for row in records(sample_dir, "benchmark")]
    assert rows_of(
        benchmark_overlap(spark, sample_dir).drop("longest_match")
    ) == rows_of(
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in expected_contamination(
            documents, items, 13
        )
    )
