"""Longest common subsequence (LCS) in linear space, using a bit-parallel Hirschberg algorithm."""

from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

from panewise.llm.arrays import lengths_to_offsets

# Bitmasks are cached for values with more occurrences than this, and built on demand otherwise.
_MAX_SPARSE_POSITIONS = 16


def common_subsequence(own: Sequence[Hashable], other: Sequence[Hashable]) -> list[int]:
    """Return the indices in ``own`` of a longest common subsequence with ``other``."""
    shared = set(own).intersection(other)
    indices = [index for index, value in enumerate(own) if value in shared]
    aligned = _align(
        [own[i] for i in indices], [value for value in other if value in shared], 0
    )
    return [indices[position] for position in aligned]


def _align(own: list, other: list, offset: int) -> list[int]:
    if own == other:
        return list(range(offset, offset + len(own)))
    if len(own) <= 1 or not other:
        return [offset] if own and own[0] in other else []
    mid = len(own) // 2
    forward = _lengths(own[:mid], other)
    backward = _lengths(own[mid:][::-1], other[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    return _align(own[:mid], other[:split], offset) + _align(
        own[mid:], other[split:], offset + mid
    )


def _lengths(own: list, other: list) -> np.ndarray:
    """Return the LCS length of ``own`` with each prefix of ``other``."""
    positions = defaultdict(list)
    for index, value in enumerate(other):
        positions[value].append(index)

    def build_mask(value: Hashable) -> int:
        return sum(1 << index for index in positions.get(value, ()))

    masks = {
        value: build_mask(value)
        for value, indices in positions.items()
        if len(indices) > _MAX_SPARSE_POSITIONS
    }
    row = ones = (1 << len(other)) - 1
    for value in own:
        matches = row & (masks.get(value) or build_mask(value))
        row = (row + matches | row - matches) & ones
    deltas = np.frombuffer(
        (row ^ ones).to_bytes(len(other) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(deltas, count=len(other), bitorder="little").astype(np.int64)
    )
