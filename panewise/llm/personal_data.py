"""Finding and masking personal data with a semi-Markov conditional random field."""

import random
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panewise.llm.frames import cache_per_worker, unpack_row
from panewise.llm.pii_features import (
    MAX_TOKENS,
    PII_HINT_PATTERN,
    find_candidate_regions,
)
from panewise.llm.pii_patterns import Span, find_pattern_spans
from panewise.llm.pii_training import TEMPLATES, generate_synthetic_lines
from panewise.llm.semi_crf import LabelledSequence, Segment, SemiCrf
from panewise.operators.layout import ensure_parallelism

# Label 0 of the model is outside, and label n is kind n - 1.
KINDS = tuple(TEMPLATES)

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_PII_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN), "masked": pa.string()})

# Words to train amid when the corpus has few of its own.
_FILLER_WORDS = (
    "about after and before from garden river stone the under window with".split()
)


def train_personal_data_model(
    documents: DataFrame, sample_texts: int = 500, lines: int = 2_500
) -> SemiCrf:
    """Fit the model to so many ``lines`` of invented entities and decoys.

    They are set amid words of the corpus, so that the model learns what is ordinary there: up to 20
    from each of about ``sample_texts`` texts, which are drawn by their hash.
    """
    is_drawn = (
        F.pmod(F.xxhash64("text"), F.lit(max(1, documents.count()))) < sample_texts
    )
    pieces = F.explode(F.slice(F.split("text", " ", 21), 1, 20)).alias("piece")
    sample = (
        documents.where(is_drawn).select(pieces).where(F.length("piece").between(3, 20))
    )
    found = (row.piece.lower() for row in sample.distinct().collect())
    words = {word for word in found if word.isalpha()}
    return _fit([*_FILLER_WORDS, *sorted(words)], lines)


def _fit(words: list[str], lines: int) -> SemiCrf:
    sequences = []
    for line, spans in generate_synthetic_lines(words, lines):
        for stretch in find_candidate_regions(line):
            starts, candidates = [start for start, _ in stretch.tokens], list(
                stretch.candidates()
            )
            entities = [
                Segment(
                    bisect_left(starts, start),
                    bisect_left(starts, end),
                    KINDS.index(kind) + 1,
                )
                for kind, start, end in spans
            ]
            if all(
                end - start in candidates[end - 1].entities
                for start, end, _ in entities
            ):
                sequences.append(LabelledSequence(candidates, entities))
    random.Random(0).shuffle(sequences)
    return SemiCrf.fit(sequences, len(KINDS) + 1, MAX_TOKENS)


def find_personal_data(documents: DataFrame, model: SemiCrf) -> DataFrame:
    """Add ``spans`` and ``masked_text``, in which each span of ``text`` is replaced by ``[KIND]``.

    A span has a ``kind`` out of ``KINDS``, a ``start`` and an exclusive ``end`` in code points, and
    says whether it was found ``by_pattern``. The matches of ``pii_patterns`` always stay; the model
    adds its entities where they overlap none of them. Spans are in the order of their kinds, then
    of their starts. Nothing is shuffled.

    Null and empty texts have no spans and stay as they are; long ones are searched whole. Rows are
    judged one by one, so ids may be null or repeated. Columns of the names above are replaced and
    all others kept. No documents give no rows.
    """
    shared = cache_per_worker(documents.sparkSession, lambda: model)

    @F.arrow_udf(from_arrow_type(_PII_RESULT_TYPE))
    def find(texts: pa.Array) -> pa.Array:
        findings = [([], None)] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_HINT_PATTERN)
        ).to_pylist():
            text = texts[index].as_buffer().to_pybytes().decode(errors="replace")
            if spans := _detect_spans(text, shared()):
                findings[index] = spans, _mask_spans(text, spans)
        return pa.array(findings, _PII_RESULT_TYPE)

    rows = ensure_parallelism(documents).select(
        F.struct("*").alias("row"), find("text").alias("found")
    )
    masked = F.coalesce("found.masked", "row.text")
    return unpack_row(rows, {"spans": F.col("found.spans"), "masked_text": masked})


def _detect_spans(text: str, model: SemiCrf) -> list[tuple[str, int, int, bool]]:
    spans, offset = [], 0
    for line in text.split("\n"):
        if re.search(PII_HINT_PATTERN, line, re.ASCII):
            certain = find_pattern_spans(line)
            for by_pattern, own in (
                (True, certain),
                (False, _predict_additional_spans(line, certain, model)),
            ):
                spans += [
                    (kind, offset + a, offset + b, by_pattern) for kind, a, b in own
                ]
        offset += len(line) + 1
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _predict_additional_spans(
    line: str, certain: list[Span], model: SemiCrf
) -> list[Span]:
    taken = sorted((span.start, span.end) for span in certain)
    reached = list(accumulate((end for _, end in taken), max, initial=0))
    decoded = (
        Span(KINDS[label - 1], stretch.tokens[start][0], stretch.tokens[end - 1][1])
        for stretch in find_candidate_regions(line)
        for start, end, label in model.decode(stretch.candidates())
    )
    return [
        span
        for span in decoded
        if reached[bisect_left(taken, (span.end,))] <= span.start
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    pieces, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])
