"""Detection of hot keys, which have too many rows for a single task.

Operators split or salt these keys and use the cheaper default path for all others. Which keys are
classified as hot affects only a job's load balance, never its result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.layout import known_row_count

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.panewise.hotKeyRows"
_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the threshold; determines the sampling fraction.
_PROBE_HITS = 100

# Keep only the N most frequent keys; any other key accounts for at most 1 / N of the rows.
_MAX_HOT_KEYS = 10_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_HOT_KEY_ROWS)))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on the key columns that matches hot keys, or None if there are none.

    The key columns are sampled once, unless the row count is known to be below the threshold.
    Size in bytes is not a reliable signal, because hot keys compress especially well.

    Null is treated as a regular key. With no key columns, all rows belong to a single hot key.
    """
    if not keys:
        return F.lit(True)
    threshold = get_hot_key_threshold(df.sparkSession)
    if (row_count := known_row_count(df)) is not None and row_count < threshold:
        return None

    fraction = min(1.0, _PROBE_HITS / threshold)
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None
