"""Per-record user-defined Python functions. Prefer native column expressions where possible."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from panewise.functions.columns import ColumnOrName

_OUTPUT_BATCH_ROWS = 10_000


def call_function(
    func: Callable[..., Any], return_type: str, *input_cols: ColumnOrName
) -> Column:
    """Apply a scalar Python function to columns as an Arrow UDF. Nulls are passed as None."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def call_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *[column.to_pylist() for column in columns]), arrow_type
        )

    return F.arrow_udf(call_batch, return_type)(*input_cols)


class RecordFunction:
    """Per-record logic that emits zero or more rows.

    Each task uses its own copy. Spark may run a task more than once, so side effects must be
    idempotent.
    """

    def setup(self) -> None:
        """Called before a task's first record."""

    def process(self, record: Mapping[str, Any]) -> Iterable[tuple]:
        """Return the output rows for a record."""
        raise NotImplementedError

    def close(self) -> None:
        """Called after a task's last record, or if processing fails."""


def process_records(
    df: DataFrame, func: RecordFunction, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per tuple ``func`` emits: the ``keep`` columns, then the ``schema`` columns.

    Only columns that the function reads are converted to Python objects. The ``keep`` columns are
    copied within Arrow, so a wide payload passes through cheaply and unchanged.
    """
    keep = list(keep)
    output_schema = StructType.fromDDL(schema)
    output_arrow_schema = to_arrow_schema(output_schema)

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(source_indices)
        columns = {name: batch[name].take(indices) for name in keep}
        for field, values in zip(
            output_arrow_schema, zip(*output_rows, strict=True), strict=True
        ):
            columns[field.name] = pa.array(values, field.type)
        return pa.record_batch(columns)

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns = _ColumnValues(batch)
        source_indices, output_rows = [], []
        for index in range(batch.num_rows):
            for row in func.process(_Record(columns, index)):
                source_indices.append(index)
                output_rows.append(row)
                if len(output_rows) == _OUTPUT_BATCH_ROWS:
                    yield build_output_batch(batch, source_indices, output_rows)
                    source_indices, output_rows = [], []
        if output_rows:
            yield build_output_batch(batch, source_indices, output_rows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func.setup()
        try:
            for batch in batches:
                yield from process_batch(batch)
        finally:
            func.close()

    passthrough_fields = [df.schema[name] for name in keep]
    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *output_schema])
    )


class _ColumnValues(dict):
    """A cache of a batch's columns, each lazily converted to a Python list on first access."""

    def __init__(self, batch: pa.RecordBatch):
        super().__init__()
        self.batch = batch

    def __missing__(self, name: str) -> list:
        values = self[name] = self.batch[name].to_pylist()
        return values


class _Record(Mapping):
    """A read-only view of one row."""

    __slots__ = ("_columns", "_index")

    def __init__(self, columns: _ColumnValues, index: int):
        self._columns = columns
        self._index = index

    def __getitem__(self, name: str) -> Any:
        return self._columns[name][self._index]

    def __iter__(self) -> Iterator[str]:
        return iter(self._columns.batch.column_names)

    def __len__(self) -> int:
        return self._columns.batch.num_columns
