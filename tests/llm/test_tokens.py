"""Tests for encoding, packing and token files, using full-text tokenization as the reference."""

import io
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from panewise.llm.bit_packing import (
    TokenFile,
    TokenFileWriter,
    bits_for,
    pack_bits,
    unpack_bits,
)
from panewise.llm.packing import pack_documents, plan_windows
from panewise.llm.queries import bit_packed_tokens, packed_pieces
from panewise.llm.token_files import read_token_files, write_token_files
from panewise.llm.tokenizing import Encoder, tokenizer_file
from tests.comparing import records, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, random_words

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def encode_texts(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def raw(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(0)
    parts = [*"ab Z  \n\n\t\r.,!#*'1é̸́  \u0085中😀Σİ<", "'s", "<|endoftext|>"]
    encoder = Encoder(
        Path(tokenizer_file(name)).read_text("utf-8"), 7, cache_bytes=5_000
    )
    for _ in range(5):
        texts = [
            None,
            "",
            *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(800)),
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [doc.tolist() for doc in np.split(ids, offsets[1:-1])] == encode_texts(
            name, texts, 7
        )


def test_encoder_uses_full_texts_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"s": 0, " ": 1, "o": 2, "s ": 3}, [("s", " ")]))
    assert Encoder(tokenizer.to_str(), 4).encode(pa.array(["s o"]))[0].tolist() == [
        3,
        2,
        4,
    ]


def test_windows_are_full_and_long_windows_include_short_documents():
    rng = random.Random(0)
    lengths = [int(rng.expovariate(1 / 30)) + 1 for _ in range(2_000)]
    windows = list(plan_windows(lengths, [16, 32, 64]))
    assert all(
        sum(piece.length for piece in pieces) == tier for tier, pieces in windows[:-1]
    )
    assert {tier for tier, _ in windows} == {16, 32, 64}
    assert all(tier == 16 or pieces[0].length > tier // 2 for tier, pieces in windows)
    assert any(
        tier == 64 and lengths[pieces[-1].document] <= 16 for tier, pieces in windows
    )
    extra_splits = sum(len(pieces) for _, pieces in windows) - sum(
        -(-length // 64) for length in lengths
    )
    assert extra_splits < len(lengths) / 10


def test_packing_covers_each_token_once_and_balances_steps(corpus):
    rng = random.Random(0)
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(600)))) for n in range(150)
    ] + EDGE_CASE_ROWS
    documents = defaultdict(list)
    for (doc_id, _), ids in zip(
        rows, encode_texts(WORDS, [text for _, text in rows], 2)
    ):
        documents[doc_id, len(ids)].append(ids)

    coverage = {key: np.zeros(key[1], int) for key in documents}
    sequences = defaultdict(list)
    for piece in packed_pieces(corpus(rows)).orderBy("offset").collect():
        key, span = (piece.doc_id, piece.doc_tokens), slice(
            piece.start, piece.start + piece.length
        )
        assert piece.ids_crc32 == zlib.crc32(raw(documents[key][0][span]))
        coverage[key][span] += 1
        sequences[piece.tier, piece.step, piece.slot, piece.sequence_id].append(piece)
    assert all(
        (coverage[key] == len(copies)).all() for key, copies in documents.items()
    )

    costs = []
    for (tier, *_), pieces in sorted(sequences.items()):
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= tier
        costs.append((tier, sum(piece.length**2 for piece in pieces)))
    assert costs == sorted(costs)
    sequences_per_step = Counter(key[:2] for key in sequences)
    assert (
        sum(tier * count != 32_768 for (tier, _), count in sequences_per_step.items())
        <= 3
    )


def test_empty_corpus_produces_no_sequences_or_token_files(spark, corpus, tmp_path):
    assert pack_documents(corpus([]), tokenizer_file(WORDS), 2).isEmpty()
    write_token_files(corpus([]), str(tmp_path), tokenizer_file(BYTES), 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(corpus([]), str(tmp_path), tokenizer_file(BYTES), 0)


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_of_any_width_pack_into_a_contiguous_bit_stream(bits):
    ids = np.append(np.random.default_rng(bits).integers(2**bits, size=36), 2**bits - 1)
    packed = pack_bits(ids.astype(np.uint32), bits)
    stream = sum(value << bits * index for index, value in enumerate(ids.tolist()))
    assert packed == stream.to_bytes(5 * bits, "little")
    assert unpack_bits(packed, bits)[:37].tolist() == ids.tolist()


def test_token_file_supports_random_access_by_doc_id():
    assert [bits_for(count) for count in (2, 32_000, 50_257, 65_537)] == [1, 15, 16, 17]
    file = io.BytesIO()
    writer = TokenFileWriter(file, 11)
    writer.add_block(pa.array([None, -5, 0]), np.arange(20), np.array([0, 3, 9, 20]))
    writer.add_block(pa.array([4, 6]), np.arange(2_000), np.array([0, 1_995, 2_000]))
    writer.finish()
    token_file = TokenFile(file)
    assert token_file.document(0).tolist() == list(range(9, 20))
    assert token_file.document(6).tolist() == list(range(1_995, 2_000))
    with pytest.raises(KeyError):
        token_file.document(5)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(io.BytesIO(file.getvalue()[:-1]))
    with pytest.raises(ValueError, match="fit"):
        pack_bits(np.array([2_048]), 11)


def test_token_file_reads_ranges_across_blocks():
    file = io.BytesIO()
    writer = TokenFileWriter(file, 5)
    for doc_id, ids in enumerate(np.split(np.arange(30), [3, 4, 20])):
        writer.add_block(pa.array([doc_id]), ids, np.array([0, len(ids)]))
    writer.finish()
    token_file = TokenFile(file)
    for start, end in combinations(range(31), 2):
        assert token_file.ids(start, end).tolist() == list(range(start, end))
    with pytest.raises(IndexError):
        token_file.ids(29, 31)


def test_edge_case_rows_round_trip_through_token_files_in_order(
    spark, corpus, tmp_path
):
    output_dir = str(tmp_path / "a folder")
    write_token_files(corpus(EDGE_CASE_ROWS), output_dir, tokenizer_file(BYTES), 0)
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = rows_of(zip(doc_ids, map(raw, encode_texts(BYTES, texts, 0))))
    assert rows_of((row.doc_id, bytes(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_token_files_roll_over_at_the_token_limit(spark, corpus, tmp_path):
    rows = [(doc_id, "a") for doc_id in range(500)]
    write_token_files(
        corpus(rows), str(tmp_path), tokenizer_file(BYTES), 0, tokens_per_file=10
    )
    assert len(list(tmp_path.glob("*.tokens"))) >= 5
    offsets_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert rows_of(offsets_df) == [(doc_id, 2 * doc_id) for doc_id in range(500)]


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir):
    documents = sorted(records(sample_dir, "documents"), key=lambda row: row["doc_id"])
    encoded = encode_texts(BYTES, [row["text"] for row in documents], 0)
    assert rows_of(bit_packed_tokens(spark, sample_dir)) == [
        (row["doc_id"], start, len(ids), zlib.crc32(raw(ids)))
        for row, ids, start in zip(
            documents, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
