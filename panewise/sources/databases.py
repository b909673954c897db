"""Read-only database tables, identified by database and table name."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_FETCH_SIZE = 10_000


class Database(Protocol):
    """A source that supports parallel full-table reads."""

    def read(self, spark: SparkSession, table: str, schema: str, key: str) -> DataFrame:
        """Read the ``schema`` columns of a table whose integer primary key is ``key``."""


@dataclass(frozen=True)
class ParquetDatabase:
    """A directory with one ``<table>.parquet`` per table: an export, or a database substitute."""

    folder: str

    def read(self, spark: SparkSession, table: str, schema: str, key: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database that is read in parallel, with one key range per connection.

    With equal-width ranges, a single outlier key would skew nearly all rows onto one connection, so
    the boundaries are based on row counts from the database's key index. The first and last ranges
    are open-ended, so every row falls in exactly one range, even if it is inserted concurrently.
    """

    url: str = field(repr=False)
    name: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str, schema: str, key: str) -> DataFrame:
        qualified_table = f"{self.name}.{table}"
        bounds = [None, *self._cuts(spark, qualified_table, key), None]
        df = spark.read.jdbc(
            self.url,
            qualified_table,
            predicates=[
                _key_range_predicate(key, lower, upper)
                for lower, upper in pairwise(bounds)
            ],
            properties={"fetchsize": str(_FETCH_SIZE), **self.options},
        )
        target_schema = StructType.fromDDL(schema)
        return df.select(
            *[F.col(c.name).cast(c.dataType).alias(c.name) for c in target_schema]
        )

    def _cuts(
        self, spark: SparkSession, qualified_table: str, key: str
    ) -> Iterator[int]:
        """Yield ascending boundaries that keep each partition under twice the target row count."""

        def query_range_stats(lower: int | None, upper: int | None) -> tuple[int, ...]:
            query = (
                f"SELECT COUNT(*) AS n, MIN({key}) AS lowest, MAX({key}) AS highest "
                f"FROM {qualified_table} WHERE {_key_range_predicate(key, lower, upper)}"
            )
            stats_df = spark.read.load(
                format="jdbc", url=self.url, query=query, **self.options
            )
            return tuple(int(value or 0) for value in stats_df.first())

        # Stack of key ranges, lowest on top. Bisect any range that exceeds the target row count.
        ranges = [query_range_stats(None, None)]
        target_rows = max(1, ranges[0][0] / self.connections)
        partition_rows = 0
        while ranges:
            count, min_key, max_key = ranges.pop()
            if count > target_rows and min_key < max_key:
                mid = (min_key + max_key) // 2
                ranges += [
                    query_range_stats(mid, max_key),
                    query_range_stats(min_key - 1, mid),
                ]
            elif (partition_rows := partition_rows + count) >= target_rows and ranges:
                yield max_key
                partition_rows = 0


def _key_range_predicate(key: str, lower: int | None, upper: int | None) -> str:
    bounds = {">": lower, "<=": upper}
    conditions = [
        f"{key} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    return " AND ".join(conditions) or "1 = 1"
