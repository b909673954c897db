"""Key-value stores for record lookups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class StoreConfig:
    """A store's location and its key and value columns.

    ``format`` and ``options`` configure a Spark data source, such as ``parquet`` with a ``path``
    or ``jdbc`` with a ``url``. A client may interpret the options differently.
    """

    schema: str
    key: str
    value: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the key and value columns of the entire store."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.format != "jdbc":
            reader = reader.schema(self.schema)
        return reader.load().select(self.key, self.value)


class StoreClient(Protocol):
    """A connection to a store that supports only point lookups.

    If the client also implements ``get_many(keys)``, returning a list of values, each batch is
    fetched in a single call.
    """

    def get(self, key: Any) -> Any:
        """Return the value for ``key``, or None if it is not found."""

    def close(self) -> None:
        """Release the connection."""


class ParquetStoreClient:
    """A ``StoreClient`` for the Parquet table at the ``path`` option.

    Each call runs one scan, using predicate pushdown to skip row groups that cannot match.
    """

    def __init__(self, config: StoreConfig):
        self._key, self._value = config.key, config.value
        self._table = pyarrow.dataset.dataset(config.options["path"])

    def get(self, key: Any) -> Any:
        return self.get_many([key])[0]

    def get_many(self, keys: Sequence[Any]) -> list:
        lookup_keys = pa.array(
            keys, self._table.schema.field(self._key).type
        ).drop_null()
        condition = pyarrow.dataset.field(self._key).isin(lookup_keys)
        matches = self._table.to_table([self._key, self._value], filter=condition)
        values = {}
        for key, value in zip(*(column.to_pylist() for column in matches.columns)):
            if key in values:
                raise ValueError(f"The store has several entries for {key!r}")
            values[key] = value
        return [values.get(key) for key in keys]

    def close(self) -> None:
        """Do nothing, as there is no connection to release."""
