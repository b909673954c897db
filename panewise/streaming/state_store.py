"""Shared settings and helpers for operators backed by Spark's state store."""

from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from panewise.functions.time import DAY_MS
from panewise.sinks.keyed_table import KeyedTable
from panewise.sinks.outputs import Output, VersionedTable

PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

JOIN_FORMAT_SETTING = "spark.sql.streaming.join.stateFormatVersion"

# RocksDB state is not limited by heap size, and changelog checkpointing keeps commits small.
STATE_STORE_SETTINGS = {
    PROVIDER_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's watermark starts at the epoch and drops older rows, so timestamps are shifted forward.
CLOCK_OFFSET_MS = 10_000_000 * DAY_MS


class ArrivalOrderError(RuntimeError):
    """Raised when rows arrive after results that should have included them were published."""


def state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings. Existing checkpoints keep their original format."""
    settings = dict(STATE_STORE_SETTINGS)
    if spark.conf.get(PROVIDER_SETTING, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
        # Join format 3 opens one database per partition instead of four, but requires RocksDB.
        settings[JOIN_FORMAT_SETTING] = "3"
    return settings


def with_late_row_check(
    spark: SparkSession,
    write_batch: Callable[[DataFrame, int], None],
    target: KeyedTable | Output | VersionedTable,
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler for a stateful query that writes each batch to ``target`` using
    ``write_batch``.

    If Spark drops rows that are behind the watermark, the handler fails the batch before it commits.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target.has_batch(batch_id):
            # This retried batch is already written, but must still run for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)
        query = spark.streams.get(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        # Query progress also reports this metric, but only after the commit.
        plan = query._jsq.streamingQuery().lastExecution().executedPlan()
        if any(_iter_plan_metrics(plan, "numRowsDroppedByWatermark")):
            raise ArrivalOrderError(
                f"Batch {batch_id} has rows behind the watermark; "
                "reprocess with a larger disorder_ms"
            )

    return process_batch


def _iter_plan_metrics(plan: JavaObject, metric_name: str) -> Iterator[int]:
    if (metric := plan.metrics().get(metric_name)).isDefined():
        yield metric.get().value()
    children = plan.children()
    for index in range(children.size()):
        yield from _iter_plan_metrics(children.apply(index), metric_name)
