"""Detect and remove benchmark passages in training documents."""

import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panewise.llm import arrays
from panewise.llm.automaton import ItemAutomaton
from panewise.llm.frames import cache_per_worker, stored, unpack_row
from panewise.llm.spans import remove_spans
from panewise.llm.words import Words, split_words
from panewise.operators.layout import ensure_parallelism
from panewise.operators.lookup import lookup
from panewise.operators.sets import union_all
from panewise.session import materialize

_SLICE_BYTES = 2 << 20
_SPAN = pa.struct(dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64()))
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(_SPAN),
        "item_ids": pa.list_(pa.string()),
    }
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    span_words: int = 50,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Match each ``text`` against benchmark ``items`` (``item_id``, ``text``) with an automaton.

    A word is a hit if it is part of a match of ``window`` consecutive words from an item, or of an
    entire shorter item. Every row is returned with:

    - ``n_words``, ``n_hit`` and ``longest_match``, the maximum number of consecutive words that a
      hit shares with a single item;
    - ``spans``: the maximal runs of hit words, as end-exclusive word and UTF-8 byte offsets;
    - ``item_ids``: the IDs of the matched items, as sorted strings;
    - ``contaminated``: whether hits cover at least ``coverage_percent`` of the words;
    - ``clean_text``: the text with spans of at least ``span_words`` words removed, or with all
      spans removed if it is contaminated.

    Items are broadcast in shards of about ``automaton_bytes`` of text, and each shard requires one
    pass over the documents. All passes but the last materialize only their hits, and documents are
    shuffled only if those hits are too large to broadcast.

    Null and empty texts have no words and pass through unchanged; long texts are not truncated.
    Rows are evaluated independently, so IDs may be null or duplicated. Items that share an ID count
    as one, and an item with a null ID produces hits but is not listed. Existing columns with the
    names above are overwritten and all others are preserved. Empty ``items`` produces no hits.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = (
        items.select(F.col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *previous_shards, last_shard = (items.where(shard_id == i) for i in range(n_shards))

    df = _with_previous_matches(
        ensure_parallelism(docs).select(F.struct("*").alias("row")),
        previous_shards,
        window,
    )
    df = _scan(df, last_shard, window)

    result, text = F.col("found"), F.col("row.text")
    n_hit = F.aggregate(
        result.spans, F.lit(0).cast("long"), lambda acc, span: acc + _words(span)
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= coverage_percent * result.n_words)
    long_spans = F.filter(result.spans, lambda span: _words(span) >= span_words)
    df = df.withColumn(
        "removed", F.when(contaminated, result.spans).otherwise(long_spans)
    )
    match_columns = {name: result[name] for name in _MATCH_RESULT_TYPE.names}
    clean_text = remove_spans(text.cast("binary"), F.col("removed")).cast("string")
    return unpack_row(
        df,
        match_columns
        | {"n_hit": n_hit, "contaminated": contaminated, "clean_text": clean_text},
    )


def _words(span: Column) -> Column:
    return span.end_word - span.first_word


def _with_previous_matches(
    df: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Add an ``earlier`` column with the results from each item shard that matches the text."""
    unscanned = df.withColumn(
        "earlier", F.lit(None).cast(from_arrow_type(pa.list_(_MATCH_RESULT_TYPE)))
    )
    if not shards:
        return unscanned
    text_hash = F.unhex(F.md5("row.text")).alias("content")
    scans = (
        _scan(unscanned, shard, window).where("size(found.spans) > 0")
        for shard in shards
    )
    hits = union_all(
        [materialize(scan.select(text_hash, "found"), "hits") for scan in scans]
    )
    hits_by_text = (
        hits.distinct().groupBy("content").agg(F.collect_list("found").alias("earlier"))
    )
    return lookup(
        df.select("row", text_hash), stored(hits_by_text, "hits-by-text"), ["content"]
    )


def _scan(df: DataFrame, items: DataFrame, window: int) -> DataFrame:
    get_matcher = cache_per_worker(
        df.sparkSession, partial(_Matcher, items.toArrow(), window)
    )

    @F.arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        slices = arrays.slice_by_bytes(texts, _SLICE_BYTES)
        results = [
            row
            for s in slices
            for row in get_matcher().scan(texts[s], previous_results[s])
        ]
        return pa.array(results, _MATCH_RESULT_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return df.withColumn("found", scan.asNondeterministic()("row.text", "earlier"))


class _Matcher:
    """Matches texts against one shard of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks())
        encoded = words.spellings().dictionary_encode()
        word_ids = encoded.indices.to_numpy().tolist()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].to_pylist()
        self._automaton = ItemAutomaton(
            [word_ids[a:b] for a, b in pairwise(words.offsets)], window
        )

    def scan(self, texts: pa.Array, previous_results: pa.Array) -> list[dict]:
        """Return the match result for each text, merged with the results from previous shards."""
        words = split_words(texts)
        results = [
            {"n_words": count, "longest_match": 0, "spans": [], "item_ids": []}
            for count in words.counts.tolist()
        ]
        word_ids = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )

        # An out-of-vocabulary word resets the automaton to the root, so scan the segments between
        # such words independently and skip those too short for any window.
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(
            np.concatenate([oov_positions + 1, words.offsets[:-1]]), kind="stable"
        )
        ends = np.sort(
            np.concatenate([oov_positions, words.offsets[1:]]), kind="stable"
        )
        long_enough = ends - starts >= self._automaton.shortest
        starts = starts[long_enough]
        ends = ends[long_enough]
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1

        hits: dict[int, list] = {}
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            for match_end, state, length in self._automaton.matches(
                word_ids[start:end].tolist()
            ):
                for window in self._automaton.windows(state, length):
                    hits.setdefault(text_index, []).append(
                        (start + match_end, length, window)
                    )
        for text_index, shard_results in enumerate(previous_results.to_pylist()):
            for shard_result in shard_results or ():
                _merge_match_results(results[text_index], shard_result)
            if shard_results or text_index in hits:
                self._record(
                    results[text_index], hits.get(text_index, []), words, text_index
                )
        return results

    def _record(self, result: dict, hits: list, words: Words, text: int) -> None:
        word_offset = int(words.offsets[text])
        byte_offset = words.text_starts[text]
        intervals = [
            (end - word_offset - size, end - word_offset) for end, _, (_, size) in hits
        ]
        intervals += [
            (span["first_word"], span["end_word"]) for span in result["spans"]
        ]
        result["spans"] = [
            {
                "first_word": start,
                "end_word": end,
                "start": words.starts[word_offset + start] - byte_offset,
                "end": words.ends[word_offset + end - 1] - byte_offset,
            }
            for start, end in _merge_intervals(intervals)
        ]
        windows = {window for _, _, window in hits}
        matched_ids = {
            self._item_ids[i] for key in windows for i in self._automaton.items_of[key]
        }
        result["item_ids"] = sorted(matched_ids.union(result["item_ids"]) - {None})
        result["longest_match"] = max(
            [result["longest_match"], *(length for _, length, _ in hits)]
        )


def _merge_match_results(result: dict, other: dict) -> None:
    result["spans"] += other["spans"]
    result["item_ids"] += other["item_ids"]
    result["longest_match"] = max(result["longest_match"], other["longest_match"])


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
