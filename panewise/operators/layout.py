"""DataFrame size estimation, partitioning and caching."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from panewise.operators.dedup import first_per_key

# Spark's default minimum input split size, and the smallest partition that justifies its own
# task when every row is processed in Python.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_PARTITION_BYTES = 128 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which errs high when statistics are missing."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def known_row_count(rows: DataFrame) -> int | None:
    """Return the optimizer's row count if available, as it is for literal and cached data."""
    count = rows._jdf.queryExecution().optimizedPlan().stats().rowCount()
    return int(str(count.get())) if count.isDefined() else None


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether bounded rows are under the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return (
        not rows.isStreaming
        and estimated_bytes(rows) <= conf.autoBroadcastJoinThreshold()
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition before expensive processing if the input has too few splits to use all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(rows)
    n_tasks = min(cores, size // _MIN_PARTITION_BYTES)
    return (
        rows.repartition(n_tasks)
        if n_tasks > 2 * max(1, size / _MIN_SPLIT_BYTES)
        else rows
    )


def cluster_for_write(
    rows: DataFrame, *partition_cols: str, distinct_along: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by output partition to write fewer, larger files.

    Splitting skewed partitions requires adaptive query execution (AQE). When it is disabled, as in
    stateful streaming queries, the shuffle is skipped to avoid one task per output partition.

    With ``distinct_along``, the same shuffle also removes duplicate rows. Skewed partitions are
    then range-partitioned on those columns, which should be nearly unique. Spark makes an extra
    pass over the data to sample the range boundaries.
    """
    if distinct_along:
        sort_cols = [*partition_cols, *distinct_along]
        other_cols = [name for name in rows.columns if name not in sort_cols]
        # Reuse the sort that the writer requires; ``distinct`` would add two hash aggregations.
        return first_per_key(
            rows.repartitionByRange(*sort_cols), [*sort_cols, *other_cols], sort_cols
        )
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        return rows
    return rows.hint("rebalance", *partition_cols)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame across several actions. It is recomputed if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame to get accurate size statistics, unless it is already broadcastable.

    The optimizer estimates an aggregate to be as large as its input. Materializing it first lets a
    join broadcast it if it is small, avoiding an unnecessary shuffle of the other side.
    """
    if is_broadcastable(rows):
        yield rows
        return
    with cached(rows):
        rows.count()
        # Yield a new DataFrame, because the original retains the plan with the stale estimate.
        yield rows.select("*")
