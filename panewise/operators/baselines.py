"""Per-key baselines of integer readings, computed from prior periods only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.operators.lookup import lookup


def learn_baselines(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Compute statistics for each key and period from the key's 32-bit values in prior periods.

    ``trained_on`` is the count, ``level + level_fraction`` the mean and ``deviation`` the
    population standard deviation. The mean is stored as its nearest integer plus a remainder, and
    squares are summed exactly and centred on that integer. This avoids catastrophic cancellation
    for large values with low variance.
    """
    long_value = F.col(value).cast("bigint")
    period_stats = df.groupBy(key, period).agg(
        F.count(value).alias("n"),
        F.sum(long_value.cast("decimal(14,0)")).alias("total"),
        F.sum((long_value * long_value).cast("decimal(24,0)")).alias("squares"),
    )
    prior_periods = (
        Window.partitionBy(key)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n = F.col("n")
    total = F.col("total")
    squares = F.col("squares")
    rounded_mean = (total / n).cast("decimal(10,0)")
    remainder = total - rounded_mean * n.cast("decimal(13,0)")
    centred_squares = squares - rounded_mean * (total + remainder)
    fraction = remainder.cast("double") / n
    return period_stats.withColumns(
        {name: F.sum(name).over(prior_periods) for name in ("n", "total", "squares")}
    ).select(
        key,
        period,
        F.coalesce(n, F.lit(0)).alias("trained_on"),
        rounded_mean.cast("bigint").alias("level"),
        fraction.alias("level_fraction"),
        F.sqrt(centred_squares.cast("double") / n - fraction * fraction).alias(
            "deviation"
        ),
    )


def score_against_baselines(
    df: DataFrame,
    baselines: DataFrame,
    key: str,
    period: str,
    value: str,
    min_trained_on: int,
) -> DataFrame:
    """Add ``trained_on`` and ``score``, the value's z-score against its baseline.

    The score is null if the baseline has too few samples or zero variance.
    """
    residual = (F.col(value) - F.col("level")) - F.col("level_fraction")
    is_usable = (F.col("trained_on") >= min_trained_on) & (F.col("deviation") > 0)
    return lookup(df, baselines, [key, period]).select(
        *df.columns,
        "trained_on",
        F.when(is_usable, residual / F.col("deviation")).alias("score")
    )
