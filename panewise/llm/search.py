"""Exact top-k BM25 search over a sharded inverted index.

The index is partitioned by document, so it is built without a shuffle and frequent terms are spread
across all shards. Every shard scores with corpus-wide statistics, so merging the per-shard results
is exact.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panewise.functions.columns import sum_or_zero
from panewise.llm import arrays, wand
from panewise.llm.frames import (
    cache_per_worker,
    stored,
    materialize_with_metric,
    task_count,
)
from panewise.operators.layout import ensure_parallelism
from panewise.operators.sets import union_all
from panewise.session import materialize, session_settings

# Sentinel for a null id in the index.
_NO_ID = -(2**63)

_SLICE_BYTES = 2 << 20
# Each task searches this many shards sequentially, reusing its top-k score thresholds.
_SHARDS_PER_TASK = 16

# Each index row takes megabytes, so rows are read and passed to Python one at a time.
_SINGLE_SHARD_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


def build_index(documents: DataFrame, shard_postings: int = 2_500_000) -> DataFrame:
    """Build and materialize an inverted index of ``text`` by ``doc_id``, with one row per shard.

    Null and empty texts count as documents without words, and long texts are indexed in full. Every
    row is a document, including duplicates and rows with a null id. Other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, postings = [], []

        def flush_shard() -> pa.RecordBatch:
            shard_data = np.concatenate(doc_ids), wand.concat_postings(postings)
            doc_ids.clear()
            postings.clear()
            return wand.build_inverted_shard(*shard_data)

        for batch in _split_batches(batches):
            exceeds_doc_limit = (
                sum(map(len, doc_ids)) + len(batch) > wand.MAX_SHARD_DOCUMENTS
            )
            if (
                exceeds_doc_limit
                or sum(len(chunk.terms) for chunk in postings) >= shard_postings
            ):
                yield flush_shard()
            doc_ids.append(batch["doc_id"].fill_null(_NO_ID).to_numpy().copy())
            postings.append(wand.count_terms(batch["text"]))
        if postings:
            yield flush_shard()

    texts = ensure_parallelism(documents.select(F.col("doc_id").cast("long"), "text"))
    return materialize(
        texts.mapInArrow(index_partition, from_arrow_schema(wand.SHARD_SCHEMA)), "index"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Find the top ``k`` documents for each row of ``queries`` (``query_id``, ``text``).

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score`` (rounded to six decimals).
    Each occurrence of a term in the query adds ``ln(1 + (N - df + 0.5) / (df + 0.5))`` times its
    saturated frequency in the document. Ties are broken by ascending id, nulls first. Queries are
    broadcast in blocks of about ``block_terms`` terms, each of which takes one pass over the index.

    Only documents that share a term with the query are returned, so a null or empty query, or an
    empty index, gives no rows. Long queries are not truncated. Each row of ``queries`` is evaluated
    independently, regardless of its id.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for")
    totals = index.agg(
        F.count("*"), sum_or_zero("n_documents"), sum_or_zero("n_words")
    ).first()
    n_shards, n_documents, n_words = totals
    bm25 = wand.Bm25(k1, b, n_words / n_documents if n_words else 1.0)
    keyed_queries = queries.select(
        F.monotonically_increasing_id().alias("query"), "query_id", "text"
    )
    keyed_queries = materialize(keyed_queries, "queries")
    weights, n_terms = materialize_with_metric(
        _compute_term_weights(keyed_queries, index, n_documents),
        "weights",
        F.count("*"),
    )

    coalesced_index = index.coalesce(
        task_count(index.sparkSession, n_shards, _SHARDS_PER_TASK, 1)
    )
    n_blocks = max(1, math.ceil(n_terms / block_terms))
    block_id = F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    results = [
        _search_block(coalesced_index, weights.where(block_id == block), bm25, k)
        for block in range(n_blocks)
    ]
    return (
        union_all(results)
        .join(keyed_queries.select("query", "query_id"), "query")
        .select(
            "query_id",
            "rank",
            F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
            "score",
        )
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
            for start in range(
                row_slice.start, row_slice.stop, wand.MAX_SHARD_DOCUMENTS
            ):
                yield batch[
                    start : min(row_slice.stop, start + wand.MAX_SHARD_DOCUMENTS)
                ]


def _compute_term_weights(
    queries: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    def count_query_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            postings = wand.count_terms(batch["text"])
            columns = [
                batch["query"].take(postings.texts),
                postings.terms,
                postings.frequencies,
            ]
            yield pa.record_batch(columns, ["query", "term", "uses"])

    terms = queries.select("query", "text").mapInArrow(
        count_query_terms, "query long, term long, uses int"
    )
    posting_counts = index.select(F.inline(F.arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    doc_freqs = stored(
        posting_counts.groupBy("term").agg(F.sum("size").alias("df")), "frequencies"
    )
    idf = F.log1p((n_documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = (F.col("uses") * idf).alias("weight")
    return terms.join(doc_freqs.hint("shuffle_hash"), "term").select(
        "query", "term", weight
    )


class _QueryBlock:
    def __init__(self, weights: pa.Table):
        weights = weights.sort_by("query")
        query_keys = weights["query"].to_numpy()
        starts = arrays.run_starts(query_keys)
        self.queries = query_keys[starts]
        self.offsets = [*starts.tolist(), len(query_keys)]
        self.vocabulary, terms = np.unique(
            weights["term"].to_numpy(), return_inverse=True
        )
        self.terms = terms.astype(np.int32)
        self.weights = weights["weight"].to_numpy()

    def search(self, shard: wand.Shard, results: list[wand.TopK]) -> None:
        posting_lists = shard.lists_of(self.vocabulary)
        for top_k, (start, end) in zip(results, pairwise(self.offsets)):
            shard.search(
                posting_lists[self.terms[start:end]], self.weights[start:end], top_k
            )


def _search_block(
    index: DataFrame, weights: DataFrame, bm25: wand.Bm25, k: int
) -> DataFrame:
    query_block = _QueryBlock(weights.toArrow())
    get_query_block = cache_per_worker(index.sparkSession, lambda: query_block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = get_query_block()
        results = [wand.TopK(k) for _ in block.queries]
        for batch in batches:
            for row in range(len(batch)):
                block.search(wand.Shard(batch[row : row + 1], bm25), results)
        if results:
            yield pa.record_batch(
                {
                    "query": block.queries.repeat(
                        [len(top_k.scores) for top_k in results]
                    ),
                    "doc_id": np.concatenate([top_k.doc_ids for top_k in results]),
                    "score": np.concatenate([top_k.scores for top_k in results]),
                }
            )

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    hits = index.mapInArrow(search_shards, "query long, doc_id long, score double")
    merged = hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    with session_settings(index.sparkSession, _SINGLE_SHARD_BATCH_SETTINGS):
        return stored(merged, "results")
