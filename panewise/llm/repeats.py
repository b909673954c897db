"""Exact substring deduplication: remove every long byte string that repeats in a corpus.

The corpus is sharded by content, so equal substrings end up in the same suffix array regardless of
their document. Each window of ``length`` bytes has an *anchor* (a minimizer): its substring with
the smallest hash, which equal windows share. Adjacent windows with one anchor form a *segment*.

Before the shuffle, segments whose anchor occurs only once are filtered out, and identical segments
are collapsed into one row with a count. An anchor whose segments all have duplicates needs no
further search. The other anchors are partitioned into shards, which are sorted by ``induced_sort``.
A hot anchor, with too many distinct segments for one shard, is split again using longer anchors.

Repeated passages of words are found in the same way. The search runs on symbols of ``width`` bytes,
either the raw bytes of a text or the 64-bit hashes of its words. Lengths and offsets count symbols.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from panewise.llm import arrays
from panewise.llm.disk_queue import disk_array, spill_file
from panewise.llm.frames import (
    build_row_key,
    stored,
    materialize_with_metric,
    task_count,
    unpack_row,
    text_or_empty,
    join_results,
)
from panewise.llm.induced_sort import stream_suffixes
from panewise.llm.spans import remove_spans
from panewise.llm.words import SLICE_BYTES, split_words
from panewise.operators.layout import ensure_parallelism
from panewise.session import materialize

# Long texts are split into overlapping chunks of this many windows.
_PART_WINDOWS = 1 << 20
_SLICE_SYMBOLS = 1 << 16
_WORD_WIDTH = 8
_SEGMENT_FIELDS = ("base", "copies", "start", "end", "anchor", "anchors", "digest")


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    shard_bytes: int = 4 << 20,
    hot_segments: int = 1024,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every repeated substring of ``length`` UTF-8 bytes from ``text``.

    Occurrences may be in the same or different documents and may overlap. All of them are removed.

    Returns every row with ``removed_spans`` (maximal byte ranges, ends exclusive), ``kept`` (the
    remaining bytes) and ``clean_text`` (``kept`` with U+FFFD for truncated characters). Shards hold
    about ``shard_bytes``, and an anchor with more than ``hot_segments`` distinct segments is
    split. Neither setting affects the result.

    A repeated passage of many short words can be too short to be removed. With ``passage_words``,
    rows also get ``repeated_word_spans``: the maximal zero-based word ranges covered by a repeated
    run of that many words. Text is tokenized with ``split_words``. This requires a second search
    and does not change what is removed.

    Null text is treated as empty, and long texts are searched in full. Ids may be null or
    non-unique, and duplicate rows count as repeats. Existing columns with the names above are
    replaced and all others are preserved. Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("A repeat needs at least one byte")
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage needs at least one word")
    texts = documents.select(
        build_row_key().alias("doc"), text_or_empty().cast("binary").alias("data")
    )
    removed_spans = _find_maximal_repeats(texts, 1, length, shard_bytes, hot_segments)

    rows = join_results(documents, build_row_key(), removed_spans, "doc")
    rows = rows.withColumn(
        "kept", remove_spans(text_or_empty("row.text").cast("binary"), F.col("spans"))
    )
    new_columns = {
        "removed_spans": F.coalesce("spans", F.array()),
        "kept": F.col("kept"),
        "clean_text": F.make_valid_utf8(F.col("kept").cast("string")),
    }
    if passage_words:
        schema = _schema(texts).add("data", BinaryType())
        words = ensure_parallelism(texts).mapInArrow(_word_symbols, schema)
        passages = _find_maximal_repeats(
            words, _WORD_WIDTH, passage_words, shard_bytes, hot_segments
        )
        rows = rows.join(
            passages.toDF("doc", "passages").hint("shuffle_hash"), "doc", "left"
        )
        new_columns["repeated_word_spans"] = F.coalesce("passages", F.array())
    return unpack_row(rows, new_columns)


def _find_maximal_repeats(
    texts: DataFrame, width: int, length: int, shard_bytes: int, hot_segments: int
) -> DataFrame:
    """Return each ``doc`` whose ``data`` has repeated windows, with their merged ``spans``."""
    last_window = (F.octet_length("data") / width).cast("int") - length
    chunk_offsets = F.when(
        last_window >= 0, F.sequence(F.lit(0), last_window, F.lit(_PART_WINDOWS))
    )
    data = F.substring(
        "data", F.col("base") * width + 1, (_PART_WINDOWS + length - 1) * width
    )
    chunks = texts.withColumn("base", F.explode(chunk_offsets)).select(
        "doc",
        F.col("base").cast("long"),
        F.lit(1).cast("long").alias("copies"),
        data.alias("data"),
    )
    anchor_lengths = sorted({length * 2 // 5 + 1, length - length // 25, length})
    spans = _find_repeated_spans(
        chunks, width, length, anchor_lengths, shard_bytes, hot_segments
    )
    spans_by_doc = spans.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end")))
    )
    merged = spans_by_doc.toDF("doc", "spans").select(
        "doc", _merge_spans(F.col("spans")).alias("spans")
    )
    return stored(merged, "repeats")


def _find_repeated_spans(
    chunks: DataFrame,
    width: int,
    length: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    hot_segments: int,
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for each run of repeated windows.

    Only chunks with ``copies = 1`` are reported. No window belongs to two different runs.
    """
    split_segments = partial(
        _split_into_segments,
        width=width,
        length=length,
        anchor_length=anchor_lengths[0],
    )
    segments = ensure_parallelism(chunks).mapInArrow(
        split_segments, _schema(chunks, *_SEGMENT_FIELDS)
    )
    segments = materialize(segments, "segments")
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("anchors") * F.col("copies")).alias("uses")
    )
    repeated_anchors = stored(
        anchor_counts.filter("uses > 1").select("anchor"), "anchors"
    )
    candidates = stored(
        segments.join(repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"),
        "shared",
    )

    first_location = F.min(F.struct("doc", "base", "start", "end")).alias("place")
    distinct_segments = candidates.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), first_location
    )
    distinct_segments = stored(
        distinct_segments.select("anchor", "digest", "copies", "place.*"), "kinds"
    )
    duplicate_groups = distinct_segments.filter("copies > 1")
    duplicates = candidates.filter("copies = 1").join(
        duplicate_groups, ["anchor", "digest"], "left_semi"
    )

    is_hot = (F.count("*") > hot_segments) & F.lit(len(anchor_lengths) > 1)
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.min("copies").alias("fewest"), is_hot.alias("hot")
    )
    pending_anchors, n_hot_anchors = materialize_with_metric(
        anchor_stats.filter("fewest = 1"), "open", F.count_if("hot")
    )
    segment_data = _with_bytes(
        distinct_segments.join(pending_anchors, "anchor"), chunks, width
    )
    segment_data, n_bytes = materialize_with_metric(
        segment_data, "shards", F.sum(F.octet_length("data"))
    )
    n_shards = task_count(
        chunks.sparkSession, n_bytes, shard_bytes, max(1, shard_bytes // 16)
    )
    search = partial(_search_shard, width=width, length=length)
    spans = (
        segment_data.filter("NOT hot")
        .repartition(n_shards, "anchor")
        .select(*chunks.columns)
        .mapInArrow(search, _schema(chunks, "start", "end"))
        .unionByName(duplicates.select("doc", "start", "end"))
    )
    if not n_hot_anchors:
        return spans
    hot_chunks = segment_data.filter("hot").select(*chunks.columns)
    hot_spans = _find_repeated_spans(
        hot_chunks, width, length, anchor_lengths[1:], shard_bytes, hot_segments
    )
    return spans.unionByName(hot_spans)


def _schema(df: DataFrame, *long_columns: str) -> StructType:
    return StructType(
        [df.schema["doc"], *(StructField(name, LongType()) for name in long_columns)]
    )


def _with_bytes(segments: DataFrame, chunks: DataFrame, width: int) -> DataFrame:
    segment_list = F.collect_list(
        F.struct("anchor", "hot", "copies", "start", "end")
    ).alias("wanted")
    by_chunk = stored(segments.groupBy("doc", "base").agg(segment_list), "wanted").hint(
        "shuffle_hash"
    )
    start = F.col("start")
    data = F.substring(
        "data", (start - F.col("base")) * width + 1, (F.col("end") - start) * width
    )
    return (
        chunks.join(by_chunk, ["doc", "base"])
        .select("doc", "base", "data", F.inline("wanted"))
        .select(
            "anchor", "hot", "doc", start.alias("base"), "copies", data.alias("data")
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (F.get(spans, i + 1).start > span.end),
    )
    return F.zip_with(
        first_spans, last_spans, lambda a, b: F.struct(a.start, b.end)
    ).cast("array<struct<start: long, end: long>>")


def _word_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = arrays.RollingHash()
    for batch in batches:
        for row_slice in arrays.slice_by_bytes(batch["data"], SLICE_BYTES):
            words = split_words(batch["data"][row_slice])
            data = arrays.binary_array(
                words.hashes(hasher), words.offsets * _WORD_WIDTH
            )
            yield pa.record_batch(
                [batch["doc"][row_slice], data.cast(pa.binary())], ["doc", "data"]
            )


def _flatten_symbols(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    return data.view(f"u{width}"), offsets // width


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], width: int, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    hasher = arrays.RollingHash()
    choices = length - anchor_length + 1
    for batch in batches:
        results = []
        for row_slice in arrays.slice_by_bytes(batch["data"], _SLICE_SYMBOLS * width):
            data, offsets = _flatten_symbols(batch["data"][row_slice], width)
            hashes = hasher(
                data, slice(len(data) + 1 - anchor_length), slice(anchor_length, None)
            )
            # Anchors are chosen by the high bits, which the first byte only affects after mixing.
            hashes = arrays.mix64(hashes)
            chunk, start, end, anchor, counts = _segments(
                hashes, offsets, length, choices
            )
            raw, bounds = data.tobytes(), zip(
                (start * width).tolist(), (end * width).tolist()
            )
            payloads = (raw[first:last] for first, last in bounds)
            digest = np.fromiter(
                map(xxhash.xxh3_64_intdigest, payloads), np.uint64
            ).view(np.int64)
            start = start - offsets[chunk]
            end = end - offsets[chunk]
            results.append(
                np.stack([chunk + row_slice.start, start, end, anchor, counts, digest])
            )
        chunk, start, end, *metadata = np.concatenate(results, axis=1)
        doc, base, copies = batch.select(["doc", "base", "copies"]).take(chunk).columns
        columns = [
            doc,
            base,
            copies,
            start + base.to_numpy(),
            end + base.to_numpy(),
            *metadata,
        ]
        yield pa.record_batch(columns, ["doc", *_SEGMENT_FIELDS])


def _segments(
    hashes: np.ndarray, offsets: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's chunk index, start, end, anchor hash and anchor occurrence count."""
    index_bits, width = len(hashes).bit_length(), 1
    minima = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    while width < choices:
        step = min(width, choices - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    # Find runs of windows with the same anchor position, excluding those that cross a chunk's end.
    stops = offsets[1:] - length + 1
    bounds = np.union1d(
        arrays.run_starts(minima), np.concatenate([offsets[:-1], stops])
    )
    chunk = offsets.searchsorted(bounds[:-1], "right") - 1
    in_chunk = bounds[:-1] < stops[chunk]
    chunk = chunk[in_chunk]
    start = bounds[:-1][in_chunk]
    stop = bounds[1:][in_chunk]
    anchor = hashes[minima[start] & (1 << index_bits) - 1].view(np.int64)

    # Periodic text repeats an anchor at successive positions. Merge such runs up to a bounded size.
    group_starts = np.union1d(arrays.run_starts(anchor), arrays.run_starts(chunk))
    group_offset = np.repeat(
        start[group_starts], np.diff(group_starts, append=len(start))
    )
    first_runs = arrays.run_starts(start - (start - group_offset) % length)
    counts = np.diff(first_runs, append=len(start))
    return (
        chunk[first_runs],
        start[first_runs],
        stop[first_runs + counts - 1] + length - 1,
        anchor[first_runs],
        counts,
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    with spill_file() as text_file, spill_file() as segment_file:
        writer = None
        for batch in batches:
            data, offsets = _flatten_symbols(batch["data"], width)
            segments = batch.drop_columns("data").append_column(
                "size", pa.array(np.diff(offsets))
            )
            writer = writer or pa.ipc.new_stream(segment_file, segments.schema)
            writer.write_batch(segments)
            text_file.write(data)
        if not writer:
            return
        writer.close()
        text_file.flush()

        def read_segments() -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
            """Yield each spilled segment batch, its shard offsets and a mask of window starts."""
            segment_file.seek(0)
            offset = 0
            for segments in pa.ipc.open_stream(segment_file):
                sizes = segments["size"].to_numpy()
                offsets = offset + arrays.lengths_to_offsets(sizes)
                counts = np.stack(
                    [sizes - length + 1, np.full_like(sizes, length - 1)], axis=1
                )
                yield segments, offsets, np.tile([True, False], len(sizes)).repeat(
                    counts.ravel()
                )
                offset = offsets[-1]

        text = np.asarray(np.memmap(text_file, f"u{width}", "r"))
        is_window_start = disk_array(len(text), bool)
        for _, offsets, start_mask in read_segments():
            is_window_start[offsets[0] : offsets[-1]] = start_mask
        is_repeated = _mark_repeated_windows(text, is_window_start, length)
        for segments, offsets, _ in read_segments():
            yield _build_span_batch(
                segments,
                offsets - offsets[0],
                is_repeated[offsets[0] : offsets[-1]],
                length,
            )


def _compact_alphabet(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the shard encoded in an alphabet small enough for sorting, and the alphabet size."""
    if text.itemsize == 1:
        return text, 256
    alphabet, codes = np.unique(text, return_inverse=True)
    return codes.astype(np.int32), len(alphabet)


def _mark_repeated_windows(
    text: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Mark the windows that share an LCP interval (LCP >= ``length``) with another window."""
    is_repeated = disk_array(len(text), bool)
    starts = intervals = np.empty(0, np.int64)
    last_interval = 0
    for suffixes, lcp in stream_suffixes(*_compact_alphabet(text), length):
        interval_ids = last_interval + np.cumsum(lcp < length)
        window_indices = np.flatnonzero(is_window_start.take(suffixes))
        last_interval = interval_ids[-1]
        starts = np.concatenate([starts[-1:], suffixes[window_indices]])
        intervals = np.concatenate([intervals[-1:], interval_ids[window_indices]])
        matches = np.flatnonzero(intervals[1:] == intervals[:-1])
        is_repeated[starts[matches]] = is_repeated[starts[matches + 1]] = True
    return is_repeated


def _build_span_batch(
    segments: pa.RecordBatch, offsets: np.ndarray, is_repeated: np.ndarray, length: int
) -> pa.RecordBatch:
    bounds = np.union1d(arrays.run_starts(is_repeated), offsets)
    segment = offsets.searchsorted(bounds[:-1], "right") - 1
    run_mask = is_repeated[bounds[:-1]] & (segments["copies"].to_numpy()[segment] == 1)
    segment = segment[run_mask]
    shift = segments["base"].to_numpy()[segment] - offsets[segment]
    start = bounds[:-1][run_mask] + shift
    end = bounds[1:][run_mask] + shift + length - 1
    return pa.record_batch(
        [segments["doc"].take(segment), start, end], ["doc", "start", "end"]
    )
