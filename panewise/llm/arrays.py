"""Arrow and NumPy helpers for the work done inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The indices at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def slice_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut texts into stretches of about ``size`` bytes. No text is cut, however long it is."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for first, last in pairwise([*run_starts(starts // size).tolist(), len(texts)]):
        yield slice(first, last)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and each text's offset in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 32)) * np.uint64(_MULTIPLIER)
    values = (values ^ (values >> 29)) * np.uint64(_MULTIPLIER)
    return values ^ (values >> 32)


class RollingHash:
    """Polynomial 64-bit hashes of any number of ranges of an array, from one running sum."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(self._powers) <= len(values):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(values) * 5 // 4 + 1, base, np.uint64))
                for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))
            )
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self._inverses[starts]
