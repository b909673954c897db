"""Test induced suffix sorting against a naive sort, and repeat detection against window counts."""

import hashlib
import random
import tracemalloc
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from panewise.llm import repeats
from panewise.llm.induced_sort import sort_suffixes
from panewise.llm.queries import repeated_passages
from tests.comparing import records, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, random_words, find_true_runs, split_words


def expected_repeat_removal(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(doc[i : i + length]) for i in range(len(doc) - length + 1)]
        for doc in texts
    ]
    counts = Counter(window for doc in windows for window in doc)
    results = []
    for (doc_id, _), text, doc in zip(rows, texts, windows):
        mask = np.zeros(len(text), bool)
        for start, end in find_true_runs([counts[window] > 1 for window in doc]):
            mask[start : end + length - 1] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~mask].tobytes()
        results.append(
            (
                doc_id,
                kept_bytes,
                [{"start": a, "end": b} for a, b in find_true_runs(mask.tolist())],
            )
        )
    return results


def repeated_word_spans(rows, length: int) -> list[list[dict]]:
    texts = [tuple(split_words(text)) for _, text in rows]
    windows = [
        [hash(doc[i : i + length]) for i in range(len(doc) - length + 1)]
        for doc in texts
    ]
    counts = Counter(window for doc in windows for window in doc)
    results = []
    for words, doc in zip(texts, windows):
        mask = np.zeros(len(words), bool)
        for start, end in find_true_runs([counts[window] > 1 for window in doc]):
            mask[start : end + length - 1] = True
        results.append(
            [{"start": a, "end": b} for a, b in find_true_runs(mask.tolist())]
        )
    return results


@pytest.mark.parametrize("block", [2, 16, 1_000])
def test_suffix_and_lcp_arrays_match_naive_sort(block):
    rng = random.Random(block)
    for size in range(60):
        pattern = bytes(rng.choices(b"\0ab\xff"[: rng.randint(1, 4)], k=size))
        text, max_lcp = (
            pattern[: size // 4] * 7 if size % 3 == 0 else pattern
        ), rng.randint(1, 30)
        suffix_array, lcp = sort_suffixes(
            np.frombuffer(text, np.uint8), 256, max_lcp, block
        )
        suffixes = sorted(text[start:] for start in range(len(text)))
        assert [text[start:] for start in suffix_array] == suffixes
        assert list(lcp) == [
            min(max_lcp, len(commonprefix(p))) for p in pairwise([b"", *suffixes])
        ]


def test_sort_peak_allocation_is_below_suffix_array_size():
    text = np.random.default_rng(0).integers(30, size=500_000, dtype=np.uint8)
    sort_suffixes(text[:100], 256, 400)
    tracemalloc.start()
    suffix_array, _ = sort_suffixes(text, 256, 400, block=4_096)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    prefixes = [text[start : start + 20].tobytes() for start in suffix_array[::50]]
    assert prefixes == sorted(prefixes) and peak_bytes < suffix_array.nbytes


def test_finds_repeats_within_and_across_documents_and_chunks(corpus, monkeypatch):
    monkeypatch.setattr(repeats, "_PART_WINDOWS", 150)
    rng = random.Random(0)
    source = "".join(rng.choices("abcé", k=3_000))

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(90)]

    rows = [
        (n, sample_excerpt() + sample_excerpt() + sample_excerpt()) for n in range(40)
    ] + EDGE_CASE_ROWS
    rows += [
        (50, "x" * 30),
        (51, "y" * 31),
        (52, "pq" * 200),
        (53, "z" * 15),
        (54, "z" * 29),
    ]
    result_df = repeats.remove_repeats(corpus(rows), 30, shard_bytes=3_000).filter(
        "doc = 'doc'"
    )
    actual = rows_of(result_df.select("doc_id", "kept", "removed_spans"))
    assert actual == rows_of(expected_repeat_removal(rows, 30))


def test_finds_passage_in_many_contexts_after_hot_key_split(corpus):
    rng = random.Random(1)

    def make_text(size: int) -> str:
        return "".join(rng.choices("ab", k=size))

    short_passage = make_text(49)
    long_passage = make_text(70)
    rows = [
        (n, make_text(30) + rng.choice([short_passage, long_passage]) + make_text(30))
        for n in range(60)
    ]
    result_df = repeats.remove_repeats(corpus(rows), 50, hot_segments=2)
    assert rows_of(
        result_df.select("doc_id", "kept", "removed_spans")
    ) == expected_repeat_removal(rows, 50)


def test_finds_letter_followed_by_asterisk_run_in_short_and_long_documents(corpus):
    passage = "a" + "*" * 399
    rows = [
        (1, passage),
        (2, passage + " ".join(random_words(random.Random(2), 4_000))),
    ]
    result_df = repeats.remove_repeats(corpus(rows[:1]).union(corpus(rows[1:])))
    expected = [{"start": 0, "end": 400}]
    assert rows_of(result_df.select("doc_id", "removed_spans")) == [
        (1, expected),
        (2, expected),
    ]


@pytest.mark.parametrize("hot_segments", [2, 1_024])
def test_reports_repeated_word_spans_without_removing_them(
    corpus, monkeypatch, hot_segments
):
    monkeypatch.setattr(repeats, "_PART_WINDOWS", 50)
    rng = random.Random(3)
    source = rng.choices(["a", "B", "é", "ab"], k=1_500)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        text = rng.choice([" ", ",\n"]).join(source[start : start + rng.randrange(45)])
        return rng.choice([text, text.lower()])

    rows = [
        (n, f"{sample_excerpt()} {sample_excerpt()} {sample_excerpt()}")
        for n in range(40)
    ] + EDGE_CASE_ROWS
    rows += [
        (50, "x " * 12),
        (51, "y " * 13),
        (52, "p q " * 90),
        (53, "z " * 6),
        (54, "z " * 11),
    ]
    rows += 2 * [(55, " ".join(random_words(rng, 12)))]
    result_df = repeats.remove_repeats(
        corpus(rows), 60, hot_segments=hot_segments, passage_words=12
    )
    expected = zip(expected_repeat_removal(rows, 60), repeated_word_spans(rows, 12))
    actual = rows_of(
        result_df.select("doc_id", "kept", "removed_spans", "repeated_word_spans")
    )
    assert actual == rows_of((*row, spans) for row, spans in expected)


def test_counts_repeats_over_fifty_words_below_removal_threshold(
    spark, frame, tmp_path
):
    over_limit = " ".join(f"a{n}" for n in range(51))
    at_limit = " ".join(f"b{n}" for n in range(50))
    rows = [
        (1, f"one {over_limit}"),
        (2, f"{over_limit} two"),
        (3, f"three {at_limit}"),
        (4, at_limit),
        (5, None),
    ]
    frame(rows, "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = repeated_passages(spark, str(tmp_path))
    actual = rows_of(result_df.select("doc_id", "n_removed", "n_repeated_words"))
    assert actual == [(1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0), (5, 0, 0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, " ")]], ids=["none", "wordless"]
)
def test_input_without_words_has_no_repeated_word_spans(corpus, rows):
    result_df = repeats.remove_repeats(corpus(rows), passage_words=1)
    assert rows_of(result_df.select("doc_id", "repeated_word_spans")) == [
        (n, []) for n, _ in rows
    ]


def test_empty_input_returns_no_rows(corpus):
    assert repeats.remove_repeats(corpus([])).isEmpty()


def test_repeated_passages_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]
    expected = []
    passages = repeated_word_spans(rows, 51)
    for (doc_id, kept_bytes, spans), word_spans in zip(
        expected_repeat_removal(rows, 400), passages
    ):
        n_removed = sum(span["end"] - span["start"] for span in spans)
        n_repeated_words = sum(span["end"] - span["start"] for span in word_spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                digest,
                n_repeated_words,
            )
        )
    assert rows_of(repeated_passages(spark, sample_dir)) == rows_of(expected)
