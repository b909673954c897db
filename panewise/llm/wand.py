"""Inverted index shards and block-max WAND search (Ding and Suel, 2011).

The algorithm is vectorized over documents instead of advancing one cursor at a time:

1. A document is a *pivot* if the summed upper bounds of the posting lists that may contain it reach
   the threshold, the lowest score in the current top k. Short lists are scanned in full, which is
   cheaper than skipping, and contribute exact scores; long lists contribute their maximum score
   without being scanned.
2. The shallow check replaces each long list's bound with the maximum of the pivot's block.
3. The remaining pivots are fully scored, highest bound first. Each increase in the threshold
   prunes more candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panewise.llm import arrays
from panewise.llm.words import SLICE_BYTES, split_words

SHARD_SCHEMA = pa.schema(
    {
        "n_documents": pa.int64(),
        "n_words": pa.int64(),
        "terms": pa.list_(pa.int64()),
        "list_sizes": pa.list_(pa.int32()),
        "doc_ids": pa.binary(),
        "doc_lengths": pa.binary(),
        "postings": pa.binary(),
        "frequencies": pa.binary(),
    }
)
# Postings store shard-local document ids in 16 bits.
MAX_SHARD_DOCUMENTS = 1 << 16

# Round scores so identical texts tie regardless of the summation order in their shards.
_DECIMALS = 6
_SCORE_TOLERANCE = 10.0**-_DECIMALS

# Keep blocks small: a query may be an entire text, and the bounds of its many terms add up.
_BLOCK_DOCUMENTS = 4
# A posting list is long if it covers at least 1 / _LONG_LIST_SHARE of the shard's documents.
_LONG_LIST_SHARE = 8


class Postings(NamedTuple):
    """Parallel arrays of term, text index and term frequency, plus the word count of each text."""

    terms: np.ndarray
    texts: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Bm25:
    k1: float
    b: float
    mean_length: float

    def impacts(
        self, frequencies: np.ndarray, doc_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        norms = (self.k1 * (1 - self.b + self.b * lengths / self.mean_length)).astype(
            np.float32
        )
        impacts = frequencies.astype(np.float32)
        impacts /= impacts + norms[doc_indices]
        impacts *= self.k1 + 1
        return impacts


def count_terms(texts: pa.Array) -> Postings:
    """Compute the postings for a batch of texts. A term is the 64-bit hash of a word."""
    hasher, parts = arrays.RollingHash(), []
    for chunk in arrays.slice_by_bytes(texts, SLICE_BYTES):
        words = split_words(texts[chunk])
        terms = words.hashes(hasher).view(np.int64)
        doc_indices = np.repeat(
            np.arange(len(words.counts), dtype=np.int32), words.counts
        )
        term_doc_keys = terms + doc_indices
        order = np.argsort(term_doc_keys)
        run_starts = arrays.run_starts(term_doc_keys[order])
        frequencies = np.diff(run_starts, append=len(order)).astype(np.int32)
        distinct = order[run_starts]
        parts.append(
            Postings(terms[distinct], doc_indices[distinct], frequencies, words.counts)
        )
    return concat_postings(parts)


def concat_postings(parts: Sequence[Postings]) -> Postings:
    offsets = arrays.lengths_to_offsets([len(part.lengths) for part in parts]).tolist()
    shifted = [
        part._replace(texts=part.texts + offset) for part, offset in zip(parts, offsets)
    ]
    return Postings(*map(np.concatenate, zip(*shifted)))


def build_inverted_shard(doc_ids: np.ndarray, postings: Postings) -> pa.RecordBatch:
    """Build an index shard as a single row of ``SHARD_SCHEMA``.

    Local document ids are assigned by most frequent term, then by length. This clusters similar
    documents into the same block, which tightens the block-max bounds.
    """
    terms, doc_indices, frequencies, lengths = postings
    top_terms = np.zeros(len(lengths), np.int64)
    np.maximum.at(
        top_terms, doc_indices, frequencies.astype(np.int64) << 24 | terms & 0xFFFFFF
    )
    doc_order = np.lexsort([lengths, top_terms & 0xFFFFFF])
    local_ids = np.argsort(doc_order).astype("<u2")

    term_order = np.argsort(terms)
    terms = terms[term_order]
    list_starts = arrays.run_starts(terms)
    frequency_dtype = np.min_scalar_type(frequencies.max(initial=0)).newbyteorder("<")
    columns = [
        [len(lengths)],
        [lengths.sum()],
        arrays.list_array(terms[None, list_starts]),
        arrays.list_array(
            np.diff(list_starts, append=len(terms))[None].astype(np.int32)
        ),
        [doc_ids[doc_order].astype("<i8").tobytes()],
        [lengths[doc_order].astype("<i8").tobytes()],
        [local_ids[doc_indices[term_order]].tobytes()],
        [frequencies.astype(frequency_dtype)[term_order].tobytes()],
    ]
    return pa.record_batch(columns, SHARD_SCHEMA)


class TopK:
    """A query's current top ``k`` documents, sorted by descending score, then ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.empty(0)
        self.doc_ids = np.empty(0, np.int64)
        self.threshold = np.finfo(np.float64).tiny

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        candidates = (scores >= self.threshold).nonzero()[0]
        if len(candidates):
            scores = np.concatenate([self.scores, scores[candidates].round(_DECIMALS)])
            doc_ids = np.concatenate([self.doc_ids, doc_ids[candidates]])
            order = np.lexsort([doc_ids, -scores])[: self.k]
            self.scores, self.doc_ids = scores[order], doc_ids[order]
            if len(order) == self.k:
                self.threshold = max(self.threshold, self.scores[-1] - _SCORE_TOLERANCE)


class Shard:
    """A loaded index shard, with impacts and upper bounds computed from corpus statistics."""

    def __init__(self, row: pa.RecordBatch, bm25: Bm25):
        def unpack(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(row[name][0].as_buffer(), dtype)

        self._terms = row["terms"].flatten().to_numpy()
        self._sizes = row["list_sizes"].flatten().to_numpy().astype(np.int64)
        self._starts = arrays.lengths_to_offsets(self._sizes)
        self._doc_ids = unpack("doc_ids", "<i8")
        self._postings = unpack("postings", "<u2")
        itemsize = (
            row["frequencies"][0].as_buffer().size // max(1, len(self._postings)) or 1
        )
        frequencies = unpack("frequencies", f"<u{itemsize}")
        lengths = unpack("doc_lengths", "<i8")
        self._impacts = bm25.impacts(frequencies, self._postings, lengths)
        self.n_scored = 0

        # Store long lists in a dense matrix indexed by document, so pivot lookups need no search.
        n_docs = len(self._doc_ids)
        long_lists = np.flatnonzero(
            self._sizes >= max(_BLOCK_DOCUMENTS, n_docs / _LONG_LIST_SHARE)
        )
        self._column_of = np.full(len(self._terms), -1, np.int32)
        self._column_of[long_lists] = np.arange(len(long_lists))
        self._by_document = np.zeros((n_docs, len(long_lists)))
        indices = arrays.expand_ranges(
            self._starts[long_lists], self._sizes[long_lists]
        )
        columns = np.repeat(np.arange(len(long_lists)), self._sizes[long_lists])
        self._by_document[self._postings[indices], columns] = self._impacts[indices]
        blocks = np.maximum.reduceat(
            self._by_document, np.arange(0, n_docs, _BLOCK_DOCUMENTS)
        )
        self._block_maxima = np.ascontiguousarray(blocks.T)
        self._list_maxima = self._block_maxima.max(axis=1)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if the term is not in this shard."""
        indices = self._terms.searchsorted(terms)
        found = (indices < len(self._terms)) & (
            np.append(self._terms, 0)[indices] == terms
        )
        return np.where(found, indices, -1)

    def search(self, list_ids: np.ndarray, weights: np.ndarray, top_k: TopK) -> None:
        """Update ``top_k`` with every document that could reach its threshold."""
        is_present = list_ids >= 0
        list_ids = list_ids[is_present]
        weights = weights[is_present]
        columns = self._column_of.take(list_ids)
        is_short, is_long = columns < 0, columns >= 0
        partial_scores = self._read_lists(list_ids[is_short], weights[is_short])
        columns = columns[is_long]
        weights = weights[is_long]

        pivots = (
            partial_scores
            >= top_k.threshold - weights @ self._list_maxima.take(columns)
        ).nonzero()[0]
        if not len(pivots):
            return
        block_bounds = weights @ self._block_maxima.take(columns, axis=0)
        bounds = partial_scores.take(pivots) + block_bounds.take(
            pivots // _BLOCK_DOCUMENTS
        )

        batch_size = 4 * top_k.k
        col_weights = np.bincount(columns, weights, len(self._list_maxima))
        while len(candidates := (bounds >= top_k.threshold).nonzero()[0]):
            if len(candidates) > 2 * batch_size:
                candidates = candidates[
                    np.argpartition(bounds[candidates], -batch_size)[-batch_size:]
                ]
            batch, bounds[candidates], batch_size = (
                pivots[candidates],
                -1,
                8 * batch_size,
            )
            scores = (
                partial_scores.take(batch)
                + self._by_document.take(batch, axis=0) @ col_weights
            )
            top_k.add(scores, self._doc_ids.take(batch))
            self.n_scored += len(batch)

    def _read_lists(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self._sizes.take(list_ids)
        indices = arrays.expand_ranges(self._starts.take(list_ids), sizes)
        contributions = weights.repeat(sizes) * self._impacts.take(indices)
        return np.bincount(
            self._postings.take(indices), contributions, len(self._doc_ids)
        )
