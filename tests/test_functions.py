"""Tests for column functions, literal collections and SQL expression strings."""

import ctypes
import struct

import pytest
from pyspark.sql import functions as F

from panewise.functions.hashing import java_string_hash, partition_for, row_hash
from panewise.functions.text import lines, extract_words
from panewise.functions.time import floor_to_window, is_within, format_utc_date
from panewise.operators.expressions import ExpressionError, evaluate_expressions
from panewise.operators.words import word_statistics
from tests.awkward_tables import TEXTS
from tests.comparing import rows_of


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_words_are_runs_of_ascii_letters_and_apostrophes(frame):
    df = frame(["It's a test.", "", "42 go-go", "naïve", None], "text string")
    assert values(df, extract_words("text")) == [
        ["It's", "a", "test"],
        [],
        ["go", "go"],
        ["na", "ve"],
        None,
    ]


def test_word_pattern_is_configurable(frame):
    df = frame(["naïve naïve été", "", None], "text string")
    assert rows_of(df.transform(word_statistics, "text", r"\p{L}+")) == [(2, 3, 2, 5)]


def test_lines_split_only_on_cr_and_lf(frame):
    df = frame(["a\r\nb\rc\nd\u2028e", "\n", "a\n\n", ""], "text string")
    assert values(df, lines("text")) == [
        ["a", "b", "c", "d\u2028e"],
        [""],
        ["a", ""],
        None,
    ]


def test_java_hash_matches_known_values(frame):
    expected = {
        "": 0,
        "hello": 99162322,
        "polygenelubricants": -(2**31),
        "\U0001f600": 1772899,
    }
    assert values(frame(list(expected), "s string"), java_string_hash("s")) == list(
        expected.values()
    )


def test_java_hash_matches_reference_implementation(frame):
    def reference_hash(text):
        hash_code = 0
        for (code_unit,) in struct.iter_unpack("<H", text.encode("utf-16-le")):
            hash_code = ctypes.c_int32(31 * hash_code + code_unit).value
        return hash_code

    texts = [
        text and text * repeats for text in TEXTS for repeats in (*range(40), 9_000)
    ]
    expected = [None if text is None else reference_hash(text) for text in texts]
    assert values(frame(texts, "s string"), java_string_hash("s")) == expected


def test_row_hash_distinguishes_null_positions(frame):
    df = frame(
        [
            ("a", None, []),
            (None, "a", []),
            (None, None, ["a"]),
            (None, None, [None, "a"]),
        ],
        "x string, y string, z array<string>",
    )
    assert len(set(values(df, row_hash(df.schema)))) == 4


def test_keys_spread_evenly_over_partitions(spark):
    keys_df = spark.range(0, 64_000, 64).select(F.col("id").cast("string").alias("key"))
    partition_sizes = dict(rows_of(keys_df.groupBy(partition_for("key", 64)).count()))
    assert set(partition_sizes) == set(range(64)) and max(partition_sizes.values()) < 40


def test_floor_to_window_handles_negative_timestamps_and_overflow(frame):
    df = frame([0, 4_999, 5_000, -1, -5_000, -(2**63)], "ms bigint")
    assert values(df, floor_to_window("ms", 5_000)) == [
        0,
        0,
        5_000,
        -5_000,
        -5_000,
        None,
    ]


def test_is_within_is_inclusive_and_overflow_safe(frame):
    df = frame(
        [(0, 5), (5, 0), (0, 6), (2**63 - 1, -9), (None, 0)], "a bigint, b bigint"
    )
    assert values(df, is_within("a", "b", 5)) == [True, True, False, False, False]


def test_dates_are_utc(frame):
    df = frame([-1, 86_399_999], "ms bigint")
    assert values(df, format_utc_date("ms")) == ["1969-12-31", "1970-01-01"]


def test_frame_accepts_pairs_as_list_or_dict(frame):
    schema = "key string, value int"
    assert rows_of(frame({"a": 1, "b": None}, schema)) == [("a", 1), ("b", None)]
    assert rows_of(frame([("a", 1), ("a", 1)], schema)) == [("a", 1), ("a", 1)]
    assert rows_of(frame([], schema)) == []


def test_expression_resolves_columns_through_record_alias(frame):
    assert rows_of(evaluate_expressions(frame([7], "a int"), {"x": "tmp.a"})) == [(7,)]


@pytest.mark.parametrize(
    "text", ["tmp.a +", "tmp.b", "sum(tmp.a)", "explode(array(tmp.a))"]
)
def test_rejects_invalid_expression_before_reading_rows(spark, text):
    unreadable_df = spark.range(1).select(F.raise_error("read").cast("int").alias("a"))
    with pytest.raises(ExpressionError, match="for bad"):
        evaluate_expressions(unreadable_df, {"good": "tmp.a", "bad": text})
