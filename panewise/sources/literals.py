"""DataFrames built from small collections defined inline in a job."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_collection(
    spark: SparkSession,
    elements: Iterable[Any] | Mapping[Any, Any],
    schema: str | StructType,
) -> DataFrame:
    """Create a DataFrame from tuples, a mapping's items or, for a single-column schema, scalars.

    The rows are embedded in the plan, so Spark knows their size and needs no task to read them.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(elements, Mapping):
        elements = elements.items()
    elif len(struct) == 1:
        elements = ((element,) for element in elements)
    records = [dict(zip(struct.names, element, strict=True)) for element in elements]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of ``df``, which may be streaming."""
    return literal_collection(df.sparkSession, [], df.schema)
