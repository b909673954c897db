"""Tests for batches that contain only null, empty or whitespace-only texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from panewise.llm import decontamination, wand
from panewise.llm.language_model import LanguageModel
from panewise.llm.minhash import Banding
from panewise.llm.tokenizing import Encoder, tokenizer_file


@pytest.fixture(params=[[None], ["", None, ""], [" "]], ids=["null", "empty", "blank"])
def texts(request) -> pa.Array:
    return pa.array(request.param, pa.string())


def test_encoder_emits_only_the_eos_token_per_text(texts):
    encoder = Encoder(Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8"), 2)
    ids, offsets = encoder.encode(texts)
    assert ids.tolist() == [2] * len(texts) and offsets.tolist() == list(
        range(len(texts) + 1)
    )


def test_band_hashes_are_empty_and_language_scores_are_zero(texts):
    assert Banding(3, 2).band_hashes(texts, 5).to_pylist() == [[]] * len(texts)
    assert (
        not LanguageModel(("und",), -np.arange(1 << 16)[None])
        .log_likelihoods(texts)
        .any()
    )


def test_shard_search_returns_no_results(texts):
    row = wand.build_inverted_shard(np.arange(len(texts)), wand.count_terms(texts))
    shard = wand.Shard(row, wand.Bm25(1.2, 0.75, 1))
    top_k = wand.TopK(1)
    shard.search(shard.lists_of(np.array([0, 5])), np.ones(2), top_k)
    assert len(top_k.doc_ids) == 0


def test_decontamination_never_matches_blank_items_or_documents(texts):
    for items, documents in [(texts, pa.array(["a"])), (pa.array(["a"]), texts)]:
        matcher = decontamination._Matcher(
            pa.table({"item_id": items, "text": items}), 13
        )
        assert not any(
            row["spans"] for row in matcher.scan(documents, pa.nulls(len(documents)))
        )
