"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable
from itertools import accumulate
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panewise.session import materialize, session_settings

T = TypeVar("T")

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33
_FILE_BYTES = 128 << 20

_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Without this, AQE does not split a skewed join if a later step could reuse its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a sortable row key from the id and a content hash.

    Unlike the id alone, it is never null and distinguishes rows that share an id but not content.
    """
    digest = F.xxhash64(*(content_columns or ["text"]))
    return F.struct(F.col(id_column).alias("id"), digest.alias("digest"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without the optimizer inlining ``value`` into a per-element lambda."""
    return F.transform(F.array(value), func)[0]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a shuffled DataFrame, which must be deterministic under recomputation.

    Skewed joins are split and shuffle files are cleaned up immediately. If AQE partition coalescing
    is disabled, a small input is repartitioned to avoid writing one tiny file per shuffle
    partition.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") != "true":
        num_files = task_count(
            spark, _source_bytes(df), _FILE_BYTES, _FILE_BYTES // 1024
        )
        if 4 * num_files < int(spark.conf.get("spark.sql.shuffle.partitions")):
            df = df.repartition(num_files)
    with session_settings(spark, _MATERIALIZE_SETTINGS):
        return materialize(df, purpose)


def _source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def materialize_with_metric(
    df: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, int]:
    """Return the result of ``stored`` and a metric observed during the write (0 if null)."""
    observation = Observation()
    materialized_df = stored(df.observe(observation, metric.alias("figure")), purpose)
    return materialized_df, observation.get["figure"] or 0


def task_count(spark: SparkSession, amount: int, most: int, least: int) -> int:
    """Return the task count for compute-heavy work. Each task gets at most ``most`` units of
    ``amount``, and as many cores are used as possible while giving each ``least`` units.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(1, math.ceil(amount / most), min(cores, amount // least))


def add_row_ids(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Add a unique id to each row. ``order_by`` must uniquely identify rows; sorting by it keeps
    the ids stable when a partition is recomputed."""
    return df.sortWithinPartitions(*order_by).withColumn(
        id_column, F.monotonically_increasing_id()
    )


def add_ordered_row_ids(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Like ``add_row_ids``, but the ids increase with ``order_by`` across all partitions."""
    return add_row_ids(df.repartitionByRange(*order_by), id_column, *order_by)


def ranked(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` by ``order_by``, which must uniquely identify rows.

    Rows are range-partitioned and sorted. Only one count per partition is collected to the driver.
    """
    ids_df = stored(add_ordered_row_ids(df, "rank", *order_by), "ranked")
    part_id = F.shiftright("rank", _ROW_BITS).cast("int")
    sizes = dict(ids_df.groupBy(part_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return ids_df.withColumn(
        "rank", F.lit(list(offsets))[part_id] + F.col("rank") % (1 << _ROW_BITS)
    )


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``build()`` once per Python worker and caches the value.

    ``build`` is broadcast with its closure, so the caller must keep the closure's size bounded.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
            del cache["build"]
        return cache["built"]

    return get


def join_results(
    df: DataFrame, key: Column, results: DataFrame, key_name: str
) -> DataFrame:
    """Pack each row into a ``row`` struct and left join ``results``; unmatched rows get nulls."""
    packed_df = df.select(F.struct("*").alias("row"), key.alias(key_name))
    return packed_df.join(results.hint("shuffle_hash"), key_name, "left")


def unpack_row(joined_df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing columns of the same name."""
    new_struct = F.struct(*(column.alias(name) for name, column in new_columns.items()))
    structs_df = joined_df.select("row", new_struct.alias("added"))
    columns = {
        name.lower(): structs_df[field.name][name].alias(name)
        for field in structs_df.schema
        for name in field.dataType.names
    }
    return structs_df.select(*columns.values())
