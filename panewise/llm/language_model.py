"""Estimate per-language text likelihoods from byte trigram frequencies."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm import arrays

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_SLICE_BYTES = 1 << 17

# Translation table that lowercases ASCII letters, keeps non-ASCII bytes and maps the rest to zero.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()

# Probability mass reserved in each language for trigrams not seen during training.
_TRIGRAM_SMOOTHING = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A byte trigram model. The first language, ``UNDETERMINED``, has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of per-language log-likelihoods per text, all zeros if it has no letters.

        Each letter appears in three trigrams, so the sum is divided by three to count it once.
        """
        sums = np.empty((len(texts), len(self.languages)))
        for chunk in arrays.slice_by_bytes(texts, _SLICE_BYTES):
            buckets, offsets = _trigrams(texts[chunk])
            for language, weights in enumerate(self.log_probabilities):
                sums[chunk, language] = np.add.reduceat(
                    weights.take(buckets), offsets[:-1]
                )
        return sums / 3


def train_language_model(
    documents_df: DataFrame, label_column: str = "lang", texts_per_language: int = 5_000
) -> LanguageModel:
    """Train a trigram model on a sample of about ``texts_per_language`` rows per label.

    Rows are sampled by a hash of ``doc_id`` and ``text``. Rows with a null label or text are
    ignored. Empty input produces a model that contains only ``UNDETERMINED``.
    """
    labeled_df = documents_df.select(
        F.col(label_column).alias("language"), "doc_id", "text"
    )
    labeled_df = labeled_df.filter(F.col("language") != UNDETERMINED)
    doc_counts = dict(labeled_df.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_column} has more than {MAX_LANGUAGES} different values"
        )
    languages = (UNDETERMINED, *sorted(doc_counts))

    language_index = (
        F.array_position(F.lit(list(languages)), F.col("language")).cast("int") - 1
    )
    num_docs = F.lit([doc_counts.get(language, 1) for language in languages])[
        language_index
    ]
    sample_df = labeled_df.filter(
        F.pmod(F.xxhash64("doc_id", "text"), num_docs) < texts_per_language
    )
    count_table = (
        sample_df.select(language_index.alias("language"), "text")
        .mapInArrow(_count_trigrams, "language int, bucket long, n long")
        .groupBy("language", "bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts[count_table[0].to_numpy(), count_table[1].to_numpy()] = count_table[
        2
    ].to_numpy()
    totals = counts.sum(axis=1, keepdims=True)
    unseen_mass = np.where(totals > 0, _TRIGRAM_SMOOTHING, 1)
    log_probs = np.log(
        (1 - unseen_mass) * counts / np.maximum(totals, 1) + unseen_mass / _BUCKETS
    )
    log_probs[:, 0] = 0
    return LanguageModel(languages, log_probs.astype(np.float32))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's centered trigram hash bucket (0 for non-letters) and the text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    padded = np.insert(
        arrays.translate(data, _LETTERS), np.append(offsets, offsets[-1]), 0
    )
    padded = padded.astype(np.uint32)
    codes = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = (codes * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS) * (padded[1:-1] > 0)
    return buckets.astype(np.intp), offsets + np.arange(len(offsets))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        labels = batch["language"].to_numpy()
        for lang in np.unique(labels):
            texts = batch["text"].filter(labels == lang)
            for chunk in arrays.slice_by_bytes(texts, 8 * _SLICE_BYTES):
                counts_by_lang[lang] += np.bincount(
                    _trigrams(texts[chunk])[0], minlength=_BUCKETS
                )
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts[1:]) + 1
        columns = {
            "language": np.full(len(buckets), lang),
            "bucket": buckets,
            "n": counts[buckets],
        }
        yield pa.record_batch(columns)
