"""Word n-gram sets, MinHash LSH bands and exact Jaccard similarity for a block of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panewise.llm import arrays
from panewise.llm.words import SLICE_BYTES, split_words

_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, texts: pa.Array, n: int) -> pa.Array:
        """Return one hash per band for each text, or an empty list for a text without words."""
        hasher = arrays.RollingHash()
        seeds = arrays.mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        hashes, sizes = [], []
        for chunk in arrays.slice_by_bytes(texts, 2 * SLICE_BYTES):
            ngrams, counts = ngram_hashes(texts[chunk], n, hasher)
            starts = arrays.lengths_to_offsets(counts[counts > 0])[:-1]
            values = ngrams.astype(np.uint32) | 1
            permuted = np.empty_like(values)
            signatures = np.empty((len(seeds), len(starts)), np.uint32)
            for factor, row in zip(seeds.astype(np.uint32) | 1, signatures):
                np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), starts, out=row
                )
            mixed = arrays.mix64(signatures.T + seeds).reshape(
                -1, self.bands, self.rows
            )
            hashes.append(mixed.sum(axis=2).ravel().view(np.int64))
            sizes.append((counts > 0) * self.bands)
        offsets = arrays.lengths_to_offsets(np.concatenate(sizes))
        return pa.ListArray.from_arrays(offsets, np.concatenate(hashes))


def ngram_hashes(
    texts: pa.Array, n: int, hasher: arrays.RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit n-gram hashes and the n-gram count for each text.

    A text with at least one but fewer than ``n`` words is treated as a single n-gram.
    """
    words = split_words(texts)
    widths = np.minimum(words.counts, n)
    counts = (words.counts - widths + 1) * (widths > 0)
    starts = arrays.expand_ranges(words.offsets[:-1], counts)
    hashes = hasher(words.hashes(hasher), starts, starts + np.repeat(widths, counts))
    return arrays.mix64(hashes), counts


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the distinct n-gram hashes of each text as signed integers."""
    hasher = arrays.RollingHash()
    for chunk in arrays.slice_by_bytes(texts, SLICE_BYTES):
        ngrams, counts = ngram_hashes(texts[chunk], n, hasher)
        for text_ngrams in np.split(
            ngrams.view(np.int64), arrays.lengths_to_offsets(counts)[1:-1]
        ):
            text_ngrams.sort()
            yield text_ngrams[arrays.run_starts(text_ngrams)]


def jaccard(texts: pa.Array, left: slice, right: slice, n: int) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix of the ``left`` and ``right`` texts."""
    hasher = arrays.RollingHash()
    chunk_results = [
        ngram_hashes(texts[chunk], n, hasher)
        for chunk in arrays.slice_by_bytes(texts, SLICE_BYTES)
    ]
    ngrams, counts = map(np.concatenate, zip(*chunk_results))
    _, columns = np.unique(ngrams, return_inverse=True)
    cells = np.sort(columns * len(texts) + np.repeat(np.arange(len(texts)), counts))
    columns, text_indices = np.divmod(cells[arrays.run_starts(cells)], len(texts))
    sizes = np.bincount(text_indices, minlength=len(texts))

    # Only n-grams that occur in multiple texts contribute to an intersection.
    is_shared = np.bincount(columns) > 1
    mask = is_shared[columns]
    columns = (np.cumsum(is_shared) - 1)[columns[mask]]
    text_indices = text_indices[mask]
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, n_shared - start)
        cells = slice(*columns.searchsorted([start, start + width]))
        incidence = np.zeros((len(texts), width), np.float32)
        incidence[text_indices[cells], columns[cells] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
