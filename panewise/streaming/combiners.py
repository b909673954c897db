"""Combiners with mergeable partial aggregates that can be accumulated across panes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PartialAggregate:
    """A mergeable intermediate result. ``of_rows`` aggregates input rows into a partial, and
    ``merge`` aggregates several partials, ignoring nulls. If ``merge`` only collects them,
    ``reduce`` reduces the collection to a single partial.
    """

    of_rows: Column
    merge: Callable[[Column], Column]
    reduce: Callable[[Column], Column] | None = None

    def merged(self, partials: Column, window: WindowSpec | None = None) -> Column:
        merged = (
            self.merge(partials)
            if window is None
            else self.merge(partials).over(window)
        )
        return self.reduce(merged) if self.reduce else merged


@dataclass(frozen=True)
class MergeableCombiner:
    """Named ``results``, computed from named ``partials`` of the ``inputs`` columns."""

    inputs: Sequence[str] = ()
    partials: Mapping[str, PartialAggregate] = field(default_factory=dict)
    results: Mapping[str, Column] = field(default_factory=dict)

    def __add__(self, other: "MergeableCombiner") -> "MergeableCombiner":
        return MergeableCombiner(
            list(dict.fromkeys([*self.inputs, *other.inputs])),
            {**self.partials, **other.partials},
            {**self.results, **other.results},
        )


def total(column: str, name: str) -> MergeableCombiner:
    """Build a sum combiner whose result is zero if there are no non-null values."""
    result = F.coalesce(name, F.lit(0))
    return MergeableCombiner(
        [column], {name: PartialAggregate(F.sum(column), F.sum)}, {name: result}
    )


def maximum(column: str, name: str) -> MergeableCombiner:
    return MergeableCombiner(
        [column], {name: PartialAggregate(F.max(column), F.max)}, {name: F.col(name)}
    )


def mean(column: str, name: str) -> MergeableCombiner:
    partials = {
        f"{name}_sum": PartialAggregate(F.sum(column), F.sum),
        f"{name}_count": PartialAggregate(F.count(column), F.sum),
    }
    return MergeableCombiner([column], partials, {name: F.try_divide(*partials)})


def distinct_count(column: str, name: str) -> MergeableCombiner:
    """Count distinct non-null values exactly. Each group's value set must fit in task memory."""
    distinct_values = PartialAggregate(
        F.collect_set(column),
        F.collect_set,
        lambda sets: F.array_distinct(F.flatten(sets)),
    )
    return MergeableCombiner(
        [column], {name: distinct_values}, {name: F.size(name).cast("bigint")}
    )
