"""Test PII patterns against reference regexes, and the model against brute force and held-out data.

All addresses, numbers, names and keys here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from panewise.llm import semi_crf
from panewise.llm.personal_data import (
    KINDS,
    find_personal_data,
    train_personal_data_model,
)
from panewise.llm.pii_features import find_candidate_regions
from panewise.llm.pii_patterns import find_pattern_spans
from panewise.llm.pii_training import generate_synthetic_lines
from panewise.llm.queries import personal_data_spans, read_corpus_table
from panewise.llm.semi_crf import Candidates, LabelledSequence, Segment, SemiCrf
from tests.comparing import records, rows_of
from tests.llm.texts import EDGE_CASE_ROWS


def expected_pii_matches(text: str) -> list[tuple]:
    def reverse_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def is_valid_card(value: str) -> bool:
        doubled = [digit * (1 + i % 2) for i, digit in enumerate(reverse_digits(value))]
        return (
            13 <= len(doubled) <= 19
            and sum(n // 10 + n % 10 for n in doubled) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(reverse_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_personal_data_model(read_corpus_table(spark, sample_dir, "documents"))


def test_pattern_spans_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    fragments = [*"a@.+- (é7", "1.", "255.", "256", "0009", "4111", "b.c"]
    for _ in range(5_000):
        text = "".join(rng.choices(fragments, k=30))
        assert find_pattern_spans(text) == expected_pii_matches(text)
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert len(kinds) == 4
    assert find_pattern_spans("a" * 10**6 + "@ " + "9" * 10**6 + ".1.1.1") == []


def test_decoding_and_gradient_match_brute_force():
    def iter_segmentations(start: int):
        if start == len(sequence):
            yield []
        for size, label in [
            (1, 0),
            *((size, label) for size in (1, 2, 3) for label in (1, 2)),
        ]:
            if start + size <= len(sequence):
                first = Segment(start, start + size, label)
                yield from ([first, *rest] for rest in iter_segmentations(start + size))

    def count_features(path: list[Segment]) -> np.ndarray:
        features = np.zeros((30, 3))
        transitions = np.zeros((3, 3))
        labels = [s.label for s in path]
        np.add.at(features, ([5 * s.start + s.end for s in path], labels), 1)
        np.add.at(transitions, ([0, *labels], [*labels, 0]), 1)
        return np.concatenate([features, transitions])

    sequence = [
        Candidates(
            (6 * end - 5,), {n: (6 * end - 5 * n,) for n in (1, 2, 3) if n <= end}
        )
        for end in range(1, 6)
    ]
    paths = list(iter_segmentations(0))
    counts = np.array(list(map(count_features, paths)))
    entities = [[s for s in p if s.label] for p in paths]
    for seed in range(10):
        weights = np.random.default_rng(seed).normal(size=(33, 3))
        crf = SemiCrf(3, [{n: n for n in range(30)}], weights[:30], weights[30:])
        scores = (counts * weights).sum(axis=(1, 2))
        assert crf.decode(sequence) == entities[scores.argmax()]
        gradients = semi_crf._Batch(
            crf, [LabelledSequence(sequence, entities[50])]
        ).gradient(crf)
        assert np.allclose(
            np.concatenate(gradients),
            counts[50] - np.average(counts, 0, np.exp(scores)),
        )


def test_exact_span_precision_and_recall_on_held_out_lines(model):
    expected, predicted = set(), set()
    words = "quiet lantern über marché otherwise yesterday lluvia harbour violet copper".split()
    for line_index, (line, spans) in enumerate(
        generate_synthetic_lines(words, 600, seed=1)
    ):
        expected.update((line_index, *span) for span in spans)
        for region in find_candidate_regions(line):
            for start, end, label in model.decode(region.candidates()):
                offsets = region.tokens[start][0], region.tokens[end - 1][1]
                predicted.add((line_index, KINDS[label - 1], *offsets))
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_model_supplements_patterns_and_preserves_non_pii_numbers(corpus, model):
    masked = {
        "😀 Write to ana@mail.example or ana [at] mail [dot] org today.": (
            "😀 Write to [EMAIL] or [EMAIL] today."
        ),
        "Ring (555) 010-2233, or +44 20 7946 0000.\nAsk Dr. Ada Quill about 10.0.0.1": (
            "Ring [PHONE], or [PHONE].\nAsk Dr. [NAME] about [IP]"
        ),
        f'set token = "{"0a1b" * 10}" and pay with 4111 1111 1111 1111': (
            'set token = "[SECRET]" and pay with [CARD]'
        ),
    }
    clean_texts = ["Version 2.0 came out on 2021-03-14 at 10:45 and costs $120.50."]
    clean_texts.append("word " * 200_000 + "7")
    rows = [*enumerate([*masked, *clean_texts]), *EDGE_CASE_ROWS[:-1]]
    result_df = find_personal_data(corpus(rows), model).filter("found = 'found'")
    expected = rows_of((doc_id, masked.get(text, text)) for doc_id, text in rows)
    assert rows_of(result_df.select("doc_id", "masked_text")) == expected


def test_masks_obfuscated_emails_and_alphabetic_secrets(corpus, model):
    # Synthetic test data.
    masked = {
        "Write to ana at mail dot org today.": "Write to [EMAIL] today.",
        "Use password: swordfish to enter": "Use password: [SECRET] to enter",
        'the secret token = "opensesame"': 'the secret token = "[SECRET]"',
    }
    clean_texts = [
        "Meet at noon in the secret garden.",
        "Change your password often",
        "a red dot there",
    ]
    rows = [*enumerate([*masked, *clean_texts])]
    result_df = find_personal_data(corpus(rows), model).select("doc_id", "masked_text")
    assert rows_of(result_df) == [
        (doc_id, masked.get(text, text)) for doc_id, text in rows
    ]


def test_training_and_detection_handle_empty_corpus(corpus):
    assert find_personal_data(
        corpus([]), train_personal_data_model(corpus([]), lines=50)
    ).isEmpty()


def test_personal_data_spans_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in records(sample_dir, "documents")}
    for row in personal_data_spans(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        matches = [":".join(map(str, span)) for span in expected_pii_matches(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(matches).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(x.startswith(kind) for x in matches) for kind in KINDS[:4]
        ]
        secret_spans = [
            f"secret:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{40}", text)
        ]
        assert set(row.spans.split(",")) >= {*matches, *secret_spans}
        assert not row.spans or matches or re.search(r"\w{16}", text)
    assert not texts
