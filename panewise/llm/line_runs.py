"""Deduplicate repeated runs of lines, keeping first occurrences, with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.frames import (
    evaluate_once,
    build_row_key,
    add_row_ids,
    ranked,
    stored,
    materialize_with_metric,
    unpack_row,
    text_or_empty,
    join_results,
)
from panewise.llm.prefix_doubling import common_prefixes, rank_prefixes, suffix_array
from panewise.session import materialize

# Split only at newlines followed by text, so blank lines stay attached to the preceding line.
_LINE_END = r"\n(?![ \t\r]*+(?:\n|\z))"
_PADDING = " \t\r\n"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove every run of lines that also starts earlier in the corpus, by ``doc_id`` and line.

    By default every run qualifies, even a single one-character line. Raising ``min_lines`` exempts
    runs that have both fewer than ``min_lines`` lines and fewer than ``min_chars`` characters.

    Lines are trimmed and compared by a 96-bit fingerprint. Blank lines are kept or removed with
    the preceding line. Every row is returned with ``clean_text``, ``n_lines``, ``removed_lines``
    (zero-based line numbers) and ``repeated_runs`` (the start ``line`` and length in ``lines`` of
    each maximal qualifying run that also starts elsewhere, including first occurrences).

    Null or empty texts have no lines and are unchanged; long texts are not truncated. Null ids sort
    first, and different texts with the same id are ordered deterministically. Rows with the same id
    and text are treated as one document and get identical results. Existing columns with the output
    names are overwritten and all others are preserved. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line")
    symbols, max_length = materialize_with_metric(
        _build_line_sequences(_find_duplicate_lines(documents), min_lines, min_chars),
        "line-ids",
        F.max("size"),
    )
    levels = rank_prefixes(symbols, max_length)
    suffix_pairs = common_prefixes(suffix_array(levels), levels)
    suffix_pairs = suffix_pairs.join(symbols.select("at", "enough"), "at").filter(
        "common >= enough"
    )
    results = _by_document(symbols, stored(suffix_pairs, "common-prefixes"), min_lines)

    rows = join_results(documents, build_row_key(), stored(results, "line-runs"), "doc")
    rows = rows.withColumn("lines", _split_lines(text_or_empty("row.text")))
    clean_text = evaluate_once(F.col("lines"), _join_remaining_lines)
    output_columns = {
        "clean_text": F.when(F.size("removed") > 0, clean_text).otherwise(
            F.col("row.text")
        ),
        "n_lines": F.size("lines"),
        "removed_lines": F.coalesce("removed", F.array()),
        "repeated_runs": F.coalesce("runs", F.array()),
    }
    return unpack_row(rows, output_columns)


def _split_lines(text: Column) -> Column:
    return F.when(text == "", F.array()).otherwise(F.split(text, _LINE_END))


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )


def _find_duplicate_lines(documents: DataFrame) -> DataFrame:
    """Return lines that occur more than once, with an id in ``name``. Only these form repeats."""
    lines = (
        documents.select(build_row_key().alias("doc"), "text")
        .select(
            "doc",
            F.posexplode_outer(_split_lines(F.col("text"))).alias("line", "content"),
        )
        .withColumn("content", F.btrim("content", F.lit(_PADDING)))
        .select(
            "doc",
            "line",
            F.xxhash64("content").alias("hash"),
            F.crc32(F.col("content").cast("binary")).alias("check"),
            F.length("content").alias("chars"),
        )
    )
    lines = materialize(lines, "lines").filter("chars > 0")
    duplicates = (
        lines.groupBy("hash", "check").count().filter("count > 1").drop("count")
    )
    line_ids = stored(
        add_row_ids(duplicates, "name", *duplicates.columns), "line-names"
    )
    return lines.join(line_ids.hint("shuffle_hash"), duplicates.columns).drop(
        *duplicates.columns
    )


def _build_line_sequences(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Build sequences of consecutive duplicate lines, in corpus order, for ``prefix_doubling``.

    ``enough`` is the minimum number of lines a run starting at this position needs to qualify.
    """
    document_window = Window.partitionBy("doc").orderBy("line")
    sequence_window = Window.partitionBy("doc", "stretch")
    qualifying_lengths = [
        F.when(
            F.sum("chars").over(document_window.rowsBetween(0, count - 1)) >= min_chars,
            count,
        )
        for count in range(1, min_lines)
    ]
    return (
        lines.distinct()
        .repartitionByRange("doc")
        .withColumn("stretch", F.col("line") - F.row_number().over(document_window))
        .withColumn("enough", F.coalesce(*qualifying_lengths, F.lit(min_lines)))
        .withColumn("left", F.max("line").over(sequence_window) - F.col("line") + 1)
        .withColumn("size", F.count("*").over(sequence_window))
        .sortWithinPartitions("doc", "line")
        .withColumn("at", F.monotonically_increasing_id())
        .drop("chars", "stretch")
    )


def _find_duplicate_positions(suffix_pairs: DataFrame, min_lines: int) -> DataFrame:
    """Return the positions of the lines to remove.

    Consecutively ranked suffixes with a common prefix of at least ``depth`` lines form an interval
    containing all occurrences of one run. The earliest occurrence is kept. Longer duplicates are
    covered by their sub-runs of ``min_lines`` lines, so deeper intervals are not needed.
    """
    depths = F.explode(F.sequence("enough", F.least("common", F.lit(min_lines)))).alias(
        "depth"
    )
    pairs_by_depth = suffix_pairs.select(
        depths, F.col("rank").alias("place"), "at", "before"
    )
    occurrences = ranked(pairs_by_depth, "depth", "place").select(
        "depth",
        (F.col("place") - F.col("rank")).alias("interval"),
        F.explode(F.array("at", "before")).alias("start"),
    )
    earliest = occurrences.groupBy("depth", "interval").agg(
        F.min("start").alias("earliest")
    )
    return (
        occurrences.join(stored(earliest, "intervals"), ["depth", "interval"])
        .filter("start > earliest")
        .select(
            F.explode(F.sequence("start", F.col("start") + F.col("depth") - 1)).alias(
                "at"
            )
        )
    )


def _by_document(
    symbols: DataFrame, suffix_pairs: DataFrame, min_lines: int
) -> DataFrame:
    repeats = suffix_pairs.select(
        F.explode(F.array("at", "before")).alias("at"), "common"
    )
    duplicates = _find_duplicate_positions(suffix_pairs, min_lines).withColumn(
        "goes", F.lit(True)
    )
    by_line = (
        repeats.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("at")
        .agg(F.max("common").alias("lines"), F.max("goes").alias("goes"))
        .join(symbols.select("at", "doc", "line"), "at")
    )
    run = F.when(F.col("lines").isNotNull(), F.struct("line", "lines"))
    document_results = by_line.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.when(F.col("goes"), F.col("line")))).alias(
            "removed"
        ),
        F.sort_array(F.collect_list(run)).alias("runs"),
    )

    def is_maximal(current: Column, index: Column) -> Column:
        previous = F.get("runs", index - 1)
        return (index == 0) | (
            current.line + current.lines > previous.line + previous.lines
        )

    return document_results.withColumn("runs", F.filter("runs", is_maximal))
