"""Disk-backed arrays and a priority queue for use within a single task.

Data is stored in anonymous temporary files in Spark's local spill directories. The files are
removed when the task ends and are never needed by other tasks.
"""

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


def spill_file() -> BinaryIO:
    # Spark passes the executor's spill directories to Python workers through this variable.
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def disk_array(length: int, dtype: DTypeLike, *row_shape: int) -> np.ndarray:
    """Allocate a zero-filled array backed by a memory-mapped file."""
    with spill_file() as file:
        mapped = np.memmap(file, dtype, "w+", shape=(max(length, 1), *row_shape))
    return np.asarray(mapped)[:length]


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys, using the much faster plain sort."""
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(stable_order(records[:, 0]), axis=0)


class DiskQueue:
    """A monotone priority queue of records, stored as matrix rows keyed by their first column.

    Records with equal keys are popped in FIFO order. Pushes are buffered up to ``block`` records,
    then spilled as a sorted run. ``bounds`` partitions the keys into ranges that are read back one
    at a time. A single-key range is streamed, so it can be arbitrarily large.
    """

    def __init__(
        self, file: BinaryIO, bounds: np.ndarray, row_dtype: DTypeLike, block: int
    ):
        self._file = file
        self._bounds = bounds
        self._row = np.dtype(row_dtype)
        self._block = block
        self._chunks: list[deque[tuple[int, int]]] = [deque() for _ in bounds[1:]]
        self._buffer: list[np.ndarray] = []
        self._buffered = 0

    def push(self, records: np.ndarray) -> None:
        self._buffer.append(records)
        self._buffered += len(records)
        if self._buffered >= self._block:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Pop all records in sorted batches, each with the minimum key that can still be pushed."""
        for chunks, (low, high) in zip(self._chunks, pairwise(self._bounds.tolist())):
            self._spill()
            while chunks:
                if high - low == 1:
                    yield self._read(chunks, self._block), low
                else:
                    yield _sort_by_key(self._read(chunks, np.inf)), high
                self._spill()

    def _spill(self) -> None:
        if self._buffered:
            run = _sort_by_key(np.concatenate(self._buffer))
            split_indices = run[:, 0].searchsorted(self._bounds.astype(run.dtype))
            offsets = (
                self._file.seek(0, os.SEEK_END) + self._row.itemsize * split_indices
            )
            self._file.write(run)
            sizes = np.diff(offsets)
            for index in np.flatnonzero(sizes).tolist():
                self._chunks[index].append((offsets.item(index), sizes.item(index)))
        self._buffer, self._buffered = [], 0

    def _read(self, chunks: deque[tuple[int, int]], target_rows: float) -> np.ndarray:
        data = bytearray()
        while chunks and len(data) < target_rows * self._row.itemsize:
            offset, size = chunks.popleft()
            self._file.seek(offset)
            data += self._file.read(size)
        return np.frombuffer(data, self._row)
