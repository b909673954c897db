"""Helpers for comparing results against DuckDB and plain Python reference implementations."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from panewise.plans import JOBS, sql_definition
from panewise.plans.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to sorted tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    rows = [tuple(_to_utc(value) for value in row) for row in result]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    if hasattr(actual, "schema") and hasattr(expected, "schema"):
        assert actual.schema.names == expected.schema.names
    actual = rows_of(actual)
    expected = rows_of(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    assert_same_rows(result, run_sql(sql_definition(JOBS[job_name]), data_dir))


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value) -> tuple:
    return value is not None, repr(value) if isinstance(value, dict | list) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
