"""Vectorized word splitting for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. ``A`` to ``Z`` are folded to
lowercase. A null text has no words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panewise.llm import arrays

# Chunk size for splitting, chosen to keep the working arrays in the CPU cache.
SLICE_BYTES = 1 << 18

_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``folded[starts[w]:ends[w]]``. Text ``t`` starts at byte ``text_starts[t]`` and
    contains words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive)."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        word_bytes = self.folded.tobytes().translate(None, b"\0")
        return arrays.binary_array(
            word_bytes, arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self, hasher: arrays.RollingHash) -> np.ndarray:
        return arrays.mix64(hasher(self.folded, self.starts, self.ends))


def split_words(texts: pa.Array) -> Words:
    data, offsets = arrays.flatten_bytes(texts)
    # Insert a separator before and after each text so words cannot cross text boundaries.
    folded = np.insert(arrays.translate(data, _CASE_FOLD_TABLE), offsets, 0)
    text_starts = offsets + np.arange(1, len(offsets) + 1)
    in_word = folded != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        folded, starts, ends, text_starts, np.searchsorted(starts, text_starts)
    )
