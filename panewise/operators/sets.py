"""DataFrame unions, differences and reconciliation checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.functions.hashing import row_hash


class ReconciliationError(AssertionError):
    """The actual output does not match the expected rows."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_tagged(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union inputs with different schemas: ``tag`` is the input index and ``v<tag>`` the payload.

    The payload of a single-column input is that column; otherwise it is a struct of all columns.
    """
    tagged_dfs = []
    for tag, df in enumerate(dfs):
        payload = df[0] if len(df.columns) == 1 else F.struct("*")
        tagged_dfs.append(df.select(F.lit(tag).alias("tag"), payload.alias(f"v{tag}")))
    return union_all(tagged_dfs)


def bag_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``side`` and the absolute difference as ``copies``.

    ``side`` is ``missing`` if ``expected`` has more, else ``unexpected``. Comparison is null-safe.
    """
    count_diff = F.col("_expected") - F.col("_actual")
    return (
        _count_occurrences(expected, actual)
        .filter(count_diff != 0)
        .select(
            *expected.columns,
            F.when(count_diff > 0, "missing").otherwise("unexpected").alias("side"),
            F.abs(count_diff).alias("copies"),
        )
    )


def missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct expected rows absent from ``actual``. Comparison is null-safe."""
    return (
        _count_occurrences(expected, actual)
        .filter("_actual = 0")
        .select(*expected.columns)
    )


def require_same_bag(expected: DataFrame, actual: DataFrame) -> None:
    """Assert that both DataFrames have the same rows with the same counts, ignoring order."""
    if not _have_same_checksum(expected, actual):
        _require_empty(bag_difference(expected, actual), "The rows differ")


def require_contains(expected: DataFrame, actual: DataFrame) -> None:
    """Assert that ``actual`` contains every expected row."""
    if not _have_same_checksum(expected, actual):
        _require_empty(missing_rows(expected, actual), "Expected rows are missing")


def _have_same_checksum(expected: DataFrame, actual: DataFrame) -> bool:
    """Check whether the sums of the 64-bit row hashes match, without shuffling the rows."""
    hash_col = row_hash(expected.schema).cast("decimal(28,0)")
    signed_hashes = expected.select(hash_col.alias("hash")).union(
        actual.select(-hash_col)
    )
    return not signed_hashes.agg(F.sum("hash")).first()[0]


def _count_occurrences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count each row in both inputs with one pre-aggregated shuffle, to avoid joining duplicates."""
    combined_df = union_all(
        [
            expected.select("*", F.lit(True).alias("_is_expected")),
            actual.select(*expected.columns, F.lit(False).alias("_is_expected")),
        ]
    )
    return combined_df.groupBy(*expected.columns).agg(
        F.count_if("_is_expected").alias("_expected"),
        F.count_if(~F.col("_is_expected")).alias("_actual"),
    )


def _require_empty(differences: DataFrame, message: str) -> None:
    sample_rows = differences.take(3)
    if sample_rows:
        raise ReconciliationError(f"{message}, among them {sample_rows}")
