"""Tests for tagged unions and reconciliation."""

import pytest

from panewise.operators.sets import (
    ReconciliationError,
    bag_difference,
    require_contains,
    require_same_bag,
    union_tagged,
)
from tests.comparing import rows_of

PAIR_SCHEMA = "key string, value string"


def test_tagged_union_preserves_types_and_null_elements(frame):
    merged = union_tagged([frame([1, None], "n int"), frame([("k", "v")], PAIR_SCHEMA)])
    assert rows_of(merged) == [
        (0, None, None),
        (0, 1, None),
        (1, None, {"key": "k", "value": "v"}),
    ]


def test_swapping_bag_difference_inputs_only_swaps_missing_and_unexpected(frame):
    first = frame([("a", None)] * 3 + [("b", "")], PAIR_SCHEMA)
    second = frame([("a", None), ("b", ""), ("b", None)], PAIR_SCHEMA)
    assert rows_of(bag_difference(first, second)) == [
        ("a", None, "missing", 2),
        ("b", None, "unexpected", 1),
    ]
    assert rows_of(bag_difference(second, first)) == [
        ("a", None, "unexpected", 2),
        ("b", None, "missing", 1),
    ]


def test_bag_equality_checks_duplicate_counts_and_ignores_order(frame):
    require_same_bag(frame([1, 1, 2], "n int"), frame([2, 1, 1], "n int"))
    with pytest.raises(ReconciliationError):
        require_same_bag(frame([1, 1, 2], "n int"), frame([1, 2, 2], "n int"))


def test_containment_allows_extra_rows_but_rejects_altered_or_missing_rows(frame):
    expected = frame([("a", None)], PAIR_SCHEMA)
    require_contains(expected, frame([("a", None), ("b", "x")], PAIR_SCHEMA))
    for actual in ([(None, "a")], []):
        with pytest.raises(ReconciliationError, match="missing"):
            require_contains(expected, frame(actual, PAIR_SCHEMA))
