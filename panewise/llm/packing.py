"""Hierarchical multi-length packing of documents into training sequences.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each partition is tokenized and packed
locally, so token ids are never shuffled. Forming steps sorts only one metadata row per sequence.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panewise.llm import arrays
from panewise.llm.frames import ranked
from panewise.llm.tokenizing import SLICE_BYTES, shared_encoder
from panewise.operators.layout import ensure_parallelism
from panewise.session import materialize

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "tier": pa.int32(),
        "attention_cost": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (1024, 2048, 4096),
) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``) into the sequence lengths in ``tiers``.

    Returns a materialized DataFrame with one row per sequence: ``sequence_id``, ``tier``, ``ids``
    (little-endian uint32, unpadded), ``pieces`` (``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens``, ``offset`` in the sequence) and ``attention_cost`` (the sum of squared piece
    lengths). Every token of a document, including its ``end_id``, belongs to exactly one piece.
    Documents are packed in chunks of a few megabytes; only a chunk's last sequence may need padding.

    A null or empty text produces only ``end_id``, and a long text is split into full windows plus a
    remainder. All rows are packed, including duplicates and rows with null ids. Other columns are
    ignored. Empty input returns no sequences.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("Tiers must be positive sequence lengths")
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], SLICE_BYTES):
                token_ids, offsets = get_encoder().encode(batch["text"][chunk])
                yield _build_sequence_batch(
                    batch["doc_id"][chunk], token_ids, offsets, tiers
                )

    texts = ensure_parallelism(documents.select(F.col("doc_id").cast("long"), "text"))
    sequences = texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    sequences_with_ids = sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )
    return materialize(sequences_with_ids, "sequences")


def balance_steps(sequences: DataFrame, tokens_per_step: int = 32_768) -> DataFrame:
    """Assign each ``sequence_id`` to a training ``step`` and a ``slot`` within that step.

    Each step holds ``tokens_per_step`` tokens in sequences of one tier that are adjacent in the
    global attention cost order, which avoids straggler devices. Only the last step of each tier may
    be incomplete.
    """
    sort_keys = ("tier", "attention_cost", "sequence_id")
    by_cost = ranked(sequences.select(*sort_keys), *sort_keys)
    step = slot = F.lit(None).cast("long")
    first_rank = first_step = 0
    for tier, count in sorted(by_cost.groupBy("tier").count().collect()):
        batch_size = max(1, tokens_per_step // tier)
        tier_rank = F.col("rank") - first_rank
        in_tier = F.col("tier") == tier
        step = F.when(in_tier, first_step + F.floor(tier_rank / batch_size)).otherwise(
            step
        )
        slot = F.when(in_tier, tier_rank % batch_size).otherwise(slot)
        first_rank += count
        first_step += -(-count // batch_size)
    return by_cost.select("sequence_id", step.alias("step"), slot.alias("slot"))


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths into windows, starting with the longest tier.

    The longest pending piece starts a window of the smallest tier that fits it. The remaining space
    is filled best-fit from that tier and shorter ones. A piece is split only if none fits whole.
    """
    pending = sorted(
        Piece(min(tiers[-1], length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    while pending:
        tier = capacity = tiers[bisect_left(tiers, pending[-1].length)]
        window = []
        while capacity and pending:
            n_fitting = bisect_right(pending, capacity, key=lambda piece: piece.length)
            piece = pending.pop(max(n_fitting - 1, 0))
            if piece.length > capacity:
                insort(
                    pending,
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    ),
                )
                piece = piece._replace(length=capacity)
            window.append(piece)
            capacity -= piece.length
        yield tier, window


def _build_sequence_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    tiers: Sequence[int],
) -> pa.RecordBatch:
    doc_tokens = np.diff(doc_offsets)
    window_tiers, windows = zip(*plan_windows(doc_tokens.tolist(), tiers))
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_counts = np.array([len(window) for window in windows])
    piece_offsets = arrays.lengths_to_offsets(piece_counts)
    token_offsets = arrays.lengths_to_offsets(lengths)
    local_offsets = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    fields = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        local_offsets,
    ]
    packed_ids = np.concatenate(
        [
            token_ids[pos : pos + n]
            for pos, n in zip(doc_offsets[doc_indices] + starts, lengths)
        ]
    )
    columns = [
        pa.array(window_tiers, pa.int32()),
        np.add.reduceat(lengths**2, piece_offsets[:-1]),
        pa.ListArray.from_arrays(
            piece_offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
        ),
        arrays.binary_array(packed_ids, 4 * token_offsets[piece_offsets]).cast(
            pa.binary()
        ),
    ]
    return pa.record_batch(columns, _SEQUENCE_SCHEMA)
