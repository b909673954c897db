"""Enrichment from external systems: key-value stores and request-response services.

Spark may run a task more than once, so reads and requests must be idempotent.
"""

import asyncio
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

from panewise.operators.lookup import lookup, require
from panewise.sources.stores import StoreClient, StoreConfig


def lookup_in_store(
    pairs: DataFrame,
    config: StoreConfig,
    client_factory: Callable[[StoreConfig], StoreClient] | None = None,
) -> DataFrame:
    """Enrich ``(key, value)`` to ``(key, value: (input, stored))``; ``stored`` is null on a miss.

    By default the store is scanned and joined, and a key that matches multiple entries fails the
    job. For a store that only supports point lookups, pass ``client_factory``: each task then opens
    one client and reads each distinct key once per batch.
    """
    if client_factory is None:
        store_df = config.scan(pairs.sparkSession).toDF("key", "stored")
        lookup_df = store_df.groupBy("key").agg(F.first("stored"), F.count("*"))
        enriched_df = lookup(pairs, lookup_df.toDF("key", "stored", "entries"), ["key"])
        is_unique = F.coalesce("entries", F.lit(1)) == 1
        enriched_df = require(
            enriched_df, is_unique, "The store has several entries for", ["key"]
        )
    else:
        enriched_df = _read_by_key(pairs, config, client_factory)
    return enriched_df.select(
        "key", F.struct(F.col("value").alias("input"), "stored").alias("value")
    )


def _read_by_key(
    pairs: DataFrame,
    config: StoreConfig,
    client_factory: Callable[[StoreConfig], StoreClient],
) -> DataFrame:
    stored_type = StructType.fromDDL(config.schema)[config.value].dataType
    arrow_type = to_arrow_type(stored_type)

    def enrich_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client_factory(config)) as client:
            get_many = getattr(client, "get_many", partial(map, client.get))
            for batch in batches:
                keys = batch["key"].dictionary_encode()
                stored_values = pa.array(
                    get_many(keys.dictionary.to_pylist()), arrow_type
                )
                yield batch.append_column("stored", stored_values.take(keys.indices))

    return pairs.mapInArrow(
        enrich_partition,
        StructType([*pairs.schema, StructField("stored", stored_type)]),
    )


class Response(NamedTuple):
    """A service response, which may have an error status."""

    status: int
    body: str | None = None


class ServiceClient(Protocol):
    """An async client that raises ``OSError`` on transport failures."""

    async def open(self) -> None:
        """Open the connection before the first request."""

    async def call(self, request: Any) -> Response:
        """Send one request."""

    async def close(self) -> None:
        """Close the connection. Called even after a failure."""


def call_service(
    df: DataFrame,
    request_col: str,
    client_factory: Callable[[], ServiceClient],
    max_in_flight: int = 64,
    timeout_seconds: float = 30.0,
    record_failures: bool = False,
) -> DataFrame:
    """Send each row's ``request_col`` to a service and add ``status``, ``body`` and ``failure``.

    Each task uses one client with up to ``max_in_flight`` concurrent calls. A transport error or a
    call exceeding ``timeout_seconds`` fails the job. If ``record_failures`` is set, the row instead
    gets a null status and the error in ``failure``.
    """
    if max_in_flight < 1:
        raise ValueError("max_in_flight must be at least 1")
    response_schema = StructType.fromDDL("status int, body string, failure string")
    response_arrow_schema = to_arrow_schema(response_schema)

    def enrich_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        pool = _AsyncCallPool(client, max_in_flight, timeout_seconds, record_failures)
        with asyncio.Runner() as runner:
            try:
                runner.run(client.open())
                for batch in batches:
                    responses = runner.run(pool.make(batch[request_col].to_pylist()))
                    for index, field in enumerate(response_arrow_schema):
                        values = pa.array(
                            [response[index] for response in responses], field.type
                        )
                        batch = batch.append_column(field, values)
                    yield batch
            finally:
                runner.run(client.close())

    return df.mapInArrow(enrich_partition, StructType([*df.schema, *response_schema]))


@dataclass(frozen=True)
class _AsyncCallPool:
    """A pool of concurrent workers that share one client and a request queue."""

    client: ServiceClient
    max_in_flight: int
    timeout_seconds: float
    record_failures: bool

    async def make(self, requests: list) -> list[tuple]:
        """Send the requests and return (status, body, failure) for each, in request order."""
        responses: list[tuple] = [()] * len(requests)
        pending = deque(enumerate(requests))
        async with asyncio.TaskGroup() as workers:
            for _ in range(self.max_in_flight):
                workers.create_task(self._work(pending, responses))
        return responses

    async def _work(
        self, pending: deque[tuple[int, Any]], responses: list[tuple]
    ) -> None:
        # Scheduling a timeout costs more than a fast call, so each worker pads its timeout and
        # reschedules it only when the next call would get less than ``timeout_seconds``.
        now = asyncio.get_running_loop().time
        padded_timeout = self.timeout_seconds * 1.01
        while pending:
            try:
                async with asyncio.timeout(padded_timeout) as timer:
                    while pending and not timer.expired():
                        index, request = pending.popleft()
                        if timer.when() < now() + self.timeout_seconds:
                            timer.reschedule(now() + padded_timeout)
                        responses[index] = (*await self.client.call(request), None)
            except OSError as error:
                if not self.record_failures:
                    error.add_note(f"The request was {request!r}")
                    raise
                responses[index] = (None, None, repr(error))
