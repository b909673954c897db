"""Test WAND-pruned search against exhaustive BM25 scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panewise.llm import wand
from panewise.llm.queries import related_documents
from panewise.llm.search import build_index, search
from tests.comparing import records, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, split_words

QUERY_SCHEMA = "query_id bigint, text string"


def generate_skewed_texts(count: int) -> list[str]:
    rng = random.Random(0)
    sizes = (rng.randrange(1, 60) for _ in range(count))
    return [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(size))
        for size in sizes
    ]


def assert_top_k(result_df, documents, queries, k: int) -> None:
    term_freqs = [Counter(split_words(text)) for _, text in documents]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    idf = {
        word: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for word, n in doc_freqs.items()
    }

    def score_bm25(query: Counter, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        shared_terms = query.keys() & tf.keys()
        return math.fsum(
            query[w] * idf[w] * tf[w] * 2.2 / (tf[w] + length_norm)
            for w in shared_terms
        )

    expected = []
    for query_id, text in queries:
        query = Counter(split_words(text))
        ranking = rows_of(
            (-score_bm25(query, tf), row[0]) for row, tf in zip(documents, term_freqs)
        )
        expected += [
            (query_id, n, d, -neg_score)
            for n, (neg_score, d) in enumerate(ranking[:k], 1)
            if neg_score
        ]
    actual, expected = rows_of(result_df), rows_of(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], 1e-6, 1e-5
    )


def test_returns_global_top_k_across_shards_and_blocks_with_id_tiebreak(corpus):
    texts = generate_skewed_texts(1_200)
    rows = [
        *enumerate(texts, 1_000),
        *((n, texts[0]) for n in range(30)),
        *EDGE_CASE_ROWS,
    ]
    queries = [*enumerate(texts[:25]), (30, "unheard of"), *EDGE_CASE_ROWS]
    index_df = build_index(corpus(rows), shard_postings=1_000)
    assert index_df.count() > 6
    assert_top_k(
        search(index_df, corpus(queries, QUERY_SCHEMA), k=5, block_terms=20_000),
        rows,
        queries,
        5,
    )


def test_pruning_skips_scoring_most_documents():
    postings = wand.count_terms(pa.array(generate_skewed_texts(5_000)))
    shard = wand.Shard(
        wand.build_inverted_shard(np.arange(5_000), postings), wand.Bm25(1.2, 0.75, 30)
    )
    terms = np.concatenate(
        [wand.count_terms(pa.array([w])).terms for w in ("w1", "w2", "w200")]
    )
    shard.search(
        shard.lists_of(terms), np.array([0.1, 0.2, 5.0]), top_k := wand.TopK(5)
    )
    assert len(top_k.doc_ids) == 5 and shard.n_scored < 100


@pytest.mark.parametrize(("rows", "queries"), [([], [(1, "a")]), ([(1, None)], [])])
def test_empty_documents_or_queries_return_no_rows(corpus, rows, queries):
    assert search(build_index(corpus(rows)), corpus(queries, QUERY_SCHEMA)).isEmpty()


def test_related_documents_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]
    queries = [row for row in rows if row[0] % 50 == 0]
    assert_top_k(related_documents(spark, sample_dir), rows, queries, 10)
