"""As-of and interval joins. Hot keys are partitioned by time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.functions.time import floor_to_window, is_within, shift_timestamp
from panewise.operators.dedup import last_per_key
from panewise.operators.lookup import lookup
from panewise.operators.running import with_running_aggregates
from panewise.operators.sets import union_all
from panewise.operators.skew import detect_hot_keys


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    visible_from_col: str,
    version_cols: Sequence[str],
    into: str = "version",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the struct ``into`` with the highest version of each row's key visible at ``time_col``.

    A version is visible at and after ``visible_from_col``. Versions are compared by
    ``version_cols``, so list the ordering columns first. The struct is null if the key is null or
    no version is visible. Rows and versions are unioned and sorted to avoid a pairwise join.

    Rows with a null key are read separately to bypass the sort. If the inputs are expensive to
    compute, pass the ``key`` and ``time_col`` columns of their sources as ``probe``. Hot keys are
    then detected there, and rows with a null key are not split out.
    """
    versions = versions.filter(F.col(key).isNotNull()).select(
        key,
        F.col(visible_from_col).alias(time_col),
        F.struct(*version_cols).alias(into),
    )
    null_key_dfs = []
    if probe is None:
        df, null_key_dfs = df.filter(F.col(key).isNotNull()), [
            df.filter(F.col(key).isNull())
        ]
        probe = union_all([df, versions]).select(key, time_col)

    def resolve_versions(left: DataFrame, versions: DataFrame) -> DataFrame:
        timeline = union_all([left.withColumn("_is_row", F.lit(True)), versions])
        tie_breakers = [F.asc_nulls_first("_is_row")]
        joined_df = with_running_aggregates(
            timeline,
            [key],
            time_col,
            F.max,
            {into: into},
            ties=tie_breakers,
            probe=probe,
        )
        return joined_df.filter("_is_row").drop("_is_row")

    is_hot_timestamp = detect_hot_keys(probe, [key, time_col])
    if is_hot_timestamp is None:
        return union_all([resolve_versions(df, versions), *null_key_dfs])

    # Time slicing cannot split rows that share a timestamp (e.g. from a stuck clock). Resolve each
    # of these few hot (key, timestamp) pairs once and broadcast the results to their rows.
    max_versions = (
        versions.filter(is_hot_timestamp)
        .groupBy(key, time_col)
        .agg(F.max(into).alias(into))
    )
    versions = union_all([versions.filter(~is_hot_timestamp), max_versions])
    hot_df = df.filter(is_hot_timestamp)
    lookup_df = F.broadcast(
        resolve_versions(hot_df.select(key, time_col).distinct(), versions)
    )
    hot_joined_df = hot_df.join(lookup_df, [key, time_col], "left")
    return union_all(
        [
            resolve_versions(df.filter(~is_hot_timestamp), versions),
            hot_joined_df,
            *null_key_dfs,
        ]
    )


def validity_intervals(
    changes: DataFrame, key: str, time_col: str, sequence_col: str
) -> DataFrame:
    """Deduplicate changes and add ``valid_to_ms``, the time of the key's next change.

    For changes with the same key and timestamp, only the highest ``sequence_col`` is kept.
    """
    return with_running_aggregates(
        last_per_key(changes, [key, time_col], [sequence_col]),
        [key],
        time_col,
        F.min,
        {"valid_to_ms": time_col},
        include_current=False,
        backwards=True,
        probe=changes,
    )


def join_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    tolerance_ms: int,
    condition: Column | None = None,
) -> DataFrame:
    """Join rows with equal, non-null keys whose timestamps are at most ``tolerance_ms`` apart.

    Time is split into buckets as wide as a row's match interval. Each right row is replicated to
    the one or two buckets it overlaps, so pass the smaller input as ``right``. Only rows in the same
    bucket are compared, and about half of the comparisons match. For batch inputs, adaptive query
    execution splits skewed buckets. Inputs may be streams and must share no column but the key.
    """
    right_bucket = F.explode(overlapping_time_buckets(right_time_col, tolerance_ms))
    left = left.withColumn(
        "_cell", floor_to_window(left_time_col, 2 * tolerance_ms + 1)
    )
    right = right.withColumnRenamed(key, "_key").withColumn("_reached", right_bucket)
    conditions = [
        F.col(key) == F.col("_key"),
        F.col("_cell") == F.col("_reached"),
        is_within(left_time_col, right_time_col, tolerance_ms),
    ]
    if condition is not None:
        conditions.append(condition)
    return left.join(right, conditions).drop("_key", "_cell", "_reached")


def overlapping_time_buckets(time_col: str, tolerance_ms: int) -> Column:
    """Return the start times of the one or two ``join_within`` buckets a right row overlaps."""
    bounds = [shift_timestamp(time_col, sign * tolerance_ms) for sign in (-1, 1)]
    return F.array_distinct(
        F.array(*[floor_to_window(bound, 2 * tolerance_ms + 1) for bound in bounds])
    )


def flag_matches_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tolerance_ms: int,
    into: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the flag ``into``, true if ``right`` has a row with the same key within ``tolerance_ms``.

    Avoids a pairwise join. Buckets are as wide as a match interval, so each right row covers the
    end of one bucket and the start of the next. Two timestamps per key and bucket therefore
    summarize any number of right rows. See ``lookup`` for ``probe``.
    """
    bucket_ms = 2 * tolerance_ms + 1
    bounds = right.filter(F.col(key).isNotNull()).select(
        key,
        F.posexplode(
            F.array(
                shift_timestamp(time_col, -tolerance_ms),
                shift_timestamp(time_col, tolerance_ms),
            )
        ).alias("_side", "_edge"),
    )
    coverage_df = bounds.groupBy(
        key, floor_to_window("_edge", bucket_ms).alias("_cell")
    ).agg(
        F.min(F.when(F.col("_side") == 0, F.col("_edge"))).alias("_covered_from"),
        F.max(F.when(F.col("_side") == 1, F.col("_edge"))).alias("_covered_until"),
    )
    has_match = (F.col(time_col) >= F.col("_covered_from")) | (
        F.col(time_col) <= F.col("_covered_until")
    )
    bucket = floor_to_window(time_col, bucket_ms)
    probe = (probe or left).withColumn("_cell", bucket)
    return (
        lookup(
            left.withColumn("_cell", bucket), coverage_df, [key, "_cell"], probe=probe
        )
        .withColumn(into, has_match.eqNullSafe(True))
        .select(*left.columns, into)
    )
