"""A file format that packs token IDs at the minimum bit width, readable with NumPy alone.

File layout (all little-endian)::

    blocks          token IDs of whole documents as one bit stream, least significant bit first
    block offsets   int64 x blocks: byte offset of each block
    block starts    int64 x blocks: token offset of each block
    document starts int64 x (documents + 1): token offset of each document
    document ids    int64 x documents, ascending; the first ``null_count`` represent null
    trailer         magic, then int64: bits, blocks, documents, null_count
"""

import os
import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from panewise.llm import arrays

_MAGIC = b"PWTOKEN1"
_TRAILER = "<8s4q"
_TRAILER_BYTES = struct.calcsize(_TRAILER)

# A group of this many IDs is byte-aligned at any bit width.
_GROUP = 8


def bits_for(vocab_size: int) -> int:
    return max(1, (vocab_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack IDs of 1 to 32 bits into a bit stream, zero-padded to a multiple of eight IDs."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP)).reshape(-1, _GROUP)
    words = np.zeros((len(groups), -(-bits // 8)), "<u8")
    for lane in range(_GROUP):
        word, shift = divmod(lane * bits, 64)
        values = groups[:, lane].astype(np.uint64)
        words[:, word] |= values << shift
        if shift + bits > 64:
            words[:, word + 1] |= values >> (64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack a bit stream produced by ``pack_bits``. The result includes the padding."""
    groups = np.empty((len(data) // bits, _GROUP), "<u4")
    padded = data + bytes(bits + 8)
    for lane in range(_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte_offset, (bits,))
        groups[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()


class TokenFileWriter:
    """Streams blocks to a file and keeps only their index in memory."""

    def __init__(self, file: BinaryIO, bits: int):
        self._file, self._bits = file, bits
        self._block_offsets = []
        self._block_starts = []
        self._doc_ids = []
        self._lengths = []
        self.n_tokens = 0

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._block_offsets.append(self._file.tell())
        self._block_starts.append(self.n_tokens)
        # Copy the IDs, because a slice would keep the same batch's texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self._file.write(pack_bits(token_ids, self._bits))
        self.n_tokens += len(token_ids)

    def finish(self) -> pa.Array:
        """Write the index and trailer, and return the file's document IDs."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        starts = arrays.lengths_to_offsets(np.concatenate(self._lengths))
        for section in (
            self._block_offsets,
            self._block_starts,
            starts,
            doc_ids.fill_null(0),
        ):
            self._file.write(np.asarray(section, "<i8").tobytes())
        counts = len(self._block_starts), len(doc_ids), doc_ids.null_count
        self._file.write(struct.pack(_TRAILER, _MAGIC, self._bits, *counts))
        return doc_ids


class TokenFile:
    """Random-access reader for a seekable token file. Each call reads only the bytes it needs."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_TRAILER_BYTES, os.SEEK_END)
        trailer = file.read(_TRAILER_BYTES)
        magic, self.bits, n_blocks, n_docs, null_count = struct.unpack(
            _TRAILER, trailer
        )
        if magic != _MAGIC:
            raise ValueError("Not a complete token file")
        index_bytes = 8 * (2 * n_blocks + 2 * n_docs + 1)
        file.seek(-_TRAILER_BYTES - index_bytes, os.SEEK_END)
        self._block_offsets, self._block_starts, self.starts, doc_ids = np.split(
            np.frombuffer(file.read(index_bytes), "<i8"),
            np.cumsum([n_blocks, n_blocks, n_docs + 1]),
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < null_count)
        self._named_ids = doc_ids[null_count:]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of the first document with the given ``doc_id``."""
        index = self.doc_ids.null_count + int(np.searchsorted(self._named_ids, doc_id))
        if index == len(self.doc_ids) or self.doc_ids[index].as_py() != doc_id:
            raise KeyError(doc_id)
        return self._read(*self.starts[index : index + 2].tolist())

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at offsets ``[start, end)``, which may span documents and blocks."""
        if not 0 <= start < end <= self.starts[-1]:
            raise IndexError(f"No ids {start} to {end} in a file of {self.starts[-1]}")
        block_slice = slice(*np.searchsorted(self._block_starts, [start + 1, end]))
        boundaries = [start, *self._block_starts[block_slice].tolist(), end]
        return np.concatenate(
            [self._read(*token_range) for token_range in pairwise(boundaries)]
        )

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's document IDs, document offsets and token IDs.

        Offsets count tokens from the start of the file and include the block's end offset.
        """
        first_docs = np.searchsorted(self.starts, self._block_starts).tolist()
        for start, end in pairwise([*first_docs, len(self.doc_ids)]):
            offsets = self.starts[start : end + 1]
            yield self.doc_ids[start:end], offsets, self._read(
                int(offsets[0]), int(offsets[-1])
            )

    def _read(self, start: int, end: int) -> np.ndarray:
        block = np.searchsorted(self._block_starts, start, "right") - 1
        group, local_start = divmod(start - int(self._block_starts[block]), _GROUP)
        local_end = local_start + end - start
        self._file.seek(int(self._block_offsets[block]) + group * self.bits)
        data = self._file.read(-(-local_end // _GROUP) * self.bits)
        return unpack_bits(data, self.bits)[local_start:local_end]
