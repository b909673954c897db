"""Batch tokenization with a word cache, so each distinct word is encoded only once."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panewise.llm import arrays
from panewise.llm.frames import cache_per_worker

# Approximate amount of text that callers pass to the encoder per call.
SLICE_BYTES = 6 << 20

_LOOKUP_BYTES = 1 << 20
_WORDS_PER_CALL = 2048

# Byte classes. Non-ASCII letters are detected by UTF-8 lead bytes that never start whitespace.
_SPACE, _NEWLINE, _MARK, _ASCII_LETTER, _OTHER_LETTER = range(1, 6)
_CLASS_OF = {
    ord(" "): _SPACE,
    ord("\n"): _NEWLINE,
    **dict.fromkeys(b".,;:!?#$%&*", _MARK),
    **dict.fromkeys(string.ascii_letters.encode(), _ASCII_LETTER),
    **dict.fromkeys([*range(0xC3, 0xE1), *range(0xE4, 0xF5)], _OTHER_LETTER),
}
_CLASSES = bytes(_CLASS_OF.get(byte, 0) for byte in range(256))

_PROBE_TEXT = (
    "It's one,  two...\n\nThree:\nfour \n é́ f  g!? 12 345.\r\nh.i a*b 中 文\t Σ end"
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as a ``tokenizers`` tokenizer with ``add_special_tokens=False``.

    Texts are pre-split at boundaries the tokenizer would use anyway, and token ids are cached for
    up to ``cache_bytes`` of words. If the tokenizer merges across them, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int, cache_bytes: int = 16 << 20):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self._cache_bytes = cache_bytes
        self._words = _ByteStringPool()
        self._ids = _ByteStringPool()
        self._hash = arrays.RollingHash()
        # Maps each hash slot to a word's pool index. Collisions overwrite the older entry.
        self._places = np.zeros(cache_bytes // 2 + 1, np.int32)
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1

        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "\n\n".join([_PROBE_TEXT, *added, _PROBE_TEXT])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._cuts_words = True
        self._cuts_words = (
            self.encode(pa.array([probe]))[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and per-text offsets."""
        parts = [
            self._encode(texts[chunk])
            for chunk in arrays.slice_by_bytes(texts, _LOOKUP_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(*parts))
        return ids, arrays.lengths_to_offsets(counts)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_starts = arrays.flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        # Ignore a boundary before a text's last byte: its lookahead comes from the next text.
        is_boundary[text_starts - 1] = False
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        ids, id_starts = arrays.flatten_bytes(
            self._look_up(arrays.binary_array(data, word_starts))
        )
        offsets = id_starts[np.searchsorted(word_starts, text_starts)] // 4
        terminated_ids = np.insert(ids.view("<u4"), offsets[1:], self._end_id)
        return terminated_ids, np.diff(offsets) + 1

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words.data) > self._cache_bytes:
            self._words, self._ids, self._places[:] = (
                _ByteStringPool(),
                _ByteStringPool(),
                0,
            )
        dict_array = words.dictionary_encode()
        data, offsets = arrays.flatten_bytes(dict_array.dictionary)
        slots = arrays.mix64(self._hash(data, offsets[:-1], offsets[1:])) % len(
            self._places
        )
        indices = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), dict_array.dictionary)
        )
        self._places[slots[misses]] = indices[misses] = len(self._words) + np.arange(
            len(misses)
        )
        for start in range(0, len(misses), _WORDS_PER_CALL):
            uncached_words = dict_array.dictionary.take(
                misses[start : start + _WORDS_PER_CALL]
            )
            self._ids.add(self._encode_each(uncached_words))
            self._words.add(uncached_words)
        return self._ids.take(indices).take(dict_array.indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return arrays.binary_array(
            np.fromiter(chain.from_iterable(ids), "<u4"), 4 * offsets
        )


class _ByteStringPool:
    """Append-only byte strings backed by data and offset buffers. Entry 0 is the empty string."""

    def __init__(self):
        self.data = bytearray()
        self._offsets = bytearray(16)

    def add(self, values: pa.Array) -> None:
        data, offsets = arrays.flatten_bytes(values)
        self._offsets += (offsets[1:] + len(self.data)).tobytes()
        self.data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        return arrays.binary_array(
            self.data, np.frombuffer(self._offsets, np.int64)
        ).take(indices)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: before a space or around a newline that precedes a letter,
    and between an ASCII letter and punctuation."""
    classes = arrays.translate(data, _CLASSES)
    current, following = classes[:-1], classes[1:]
    precedes_letter = following >= _ASCII_LETTER
    is_line_break = (current == _NEWLINE) & precedes_letter
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current == _SPACE) & precedes_letter | is_line_break
    is_boundary[1:-1] |= (current == _ASCII_LETTER) & (
        following == _MARK
    ) | is_line_break
    return is_boundary


def shared_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder. Only the driver needs the tokenizer file."""
    return cache_per_worker(
        spark, partial(Encoder, Path(tokenizer_path).read_text("utf-8"), end_id)
    )
