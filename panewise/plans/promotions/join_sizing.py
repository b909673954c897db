"""Reports for tuning the impression-action join's time bound and estimating its state size.

Both use the same input as the join: records with a join key and a plausible event time,
deduplicated by log position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to_window,
)
from panewise.operators.running import with_running_aggregates
from panewise.operators.sets import union_all, union_labelled
from panewise.operators.time_joins import overlapping_time_buckets
from panewise.plans.promotions.rules import ATTRIBUTION_WINDOW_MS
from panewise.plans.promotions.stream_joins import IMPRESSION_JOIN_SPEC
from panewise.plans.tables import deduplicate_by_offset, read_table
from panewise.session import materialize

_BOUND_CHOICES_MS = (
    10 * SECOND_MS,
    MINUTE_MS,
    5 * MINUTE_MS,
    ATTRIBUTION_WINDOW_MS,
    3 * HOUR_MS,
    DAY_MS,
)
_LOGS = ("impression_log", "action_log")


def join_bound_tradeoff(
    spark: SparkSession, data_dir: str, choices_ms: Sequence[int] = _BOUND_CHOICES_MS
) -> DataFrame:
    """Count the actions that each candidate time bound would match to an impression or exclude.

    Each action is compared with the copy of its impression that is closest in event time.
    ``orphaned`` actions reference an impression missing from the join input, so no bound can
    match them.
    """
    event_time = F.col("event_ms")
    is_action = F.col("log_name") == "action_log"
    with_impression_times = records = _read_joinable_records(spark, data_dir)
    for name, backwards in (("shown_before", False), ("shown_after", True)):
        with_impression_times = with_running_aggregates(
            with_impression_times,
            ["impression_id"],
            "event_ms",
            F.min if backwards else F.max,
            {name: F.when(~is_action, event_time)},
            ties=[is_action],
            backwards=backwards,
            probe=records,
        )
    gap = F.least(event_time - F.col("shown_before"), F.col("shown_after") - event_time)
    counts_by_bound = [
        F.struct(
            F.lit(bound_ms).cast("bigint").alias("bound_ms"),
            F.count_if(gap <= bound_ms).alias("paired"),
            F.count_if(gap > bound_ms).alias("cut_off"),
            F.count_if(gap.isNull()).alias("orphaned"),
        )
        for bound_ms in choices_ms
    ]
    return (
        with_impression_times.filter(is_action)
        .agg(F.array(*counts_by_bound).alias("all"))
        .select(F.inline("all"))
    )


def join_state_forecast(
    spark: SparkSession, data_dir: str, disorder_ms: int = 0
) -> DataFrame:
    """Estimate the state rows added, evicted and retained per join side and hour.

    Counts reflect the state store after a batch that ends on the hour boundary. An action is
    stored once per overlapping time bucket, and rows are evicted by the join's watermark, which
    follows the slower log. Rows replicated by hot-key salting are not counted. Hours with no state
    changes are omitted.
    """
    join_spec = IMPRESSION_JOIN_SPEC
    bucket_count = F.size(overlapping_time_buckets("event_ms", join_spec.within_ms))
    state_rows = _read_joinable_records(spark, data_dir).select(
        "log_name",
        "event_ms",
        floor_to_window("log_ms", HOUR_MS).alias("hour_ms"),
        F.when(F.col("log_name") == "action_log", bucket_count)
        .otherwise(1)
        .alias("rows"),
    )

    # This unpartitioned window only processes one row per hour.
    max_event_times = [F.max(log).over(Window.orderBy("hour_ms")) for log in _LOGS]
    watermark = F.when(
        max_event_times[0].isNotNull() & max_event_times[1].isNotNull(),
        F.least(*max_event_times),
    )
    eviction_cutoff = (
        watermark - join_spec.watermark_delay_ms(disorder_ms) - join_spec.within_ms - 1
    )
    hourly_max_times = (
        state_rows.groupBy("hour_ms").pivot("log_name", list(_LOGS)).max("event_ms")
    )
    evictions = hourly_max_times.select(
        eviction_cutoff.alias("event_ms"), F.col("hour_ms").alias("expiry_ms")
    )
    with_expiry = with_running_aggregates(
        union_all([state_rows, evictions.dropna()]),
        [],
        "event_ms",
        F.min,
        {"expiry_ms": "expiry_ms"},
        ties=[F.asc_nulls_first("log_name")],
        backwards=True,
    )

    zero = F.lit(0)
    cumulative_window = Window.partitionBy("log_name").orderBy("hour_ms")
    changes = F.stack(
        F.lit(2), *("hour_ms", "rows", zero), *("expiry_ms", zero, "rows")
    )
    return (
        with_expiry.select("log_name", changes.alias("hour_ms", "arrived", "expired"))
        .dropna()
        .groupBy("log_name", "hour_ms")
        .agg(F.sum("arrived").alias("arrived"), F.sum("expired").alias("expired"))
        .withColumn(
            "held", F.sum(F.col("arrived") - F.col("expired")).over(cumulative_window)
        )
    )


def _read_joinable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("impression_id", "log_ms", "event_ms")
    is_joinable = IMPRESSION_JOIN_SPEC.can_pair()
    logs = {log: read_table(spark, data_dir, log).filter(is_joinable) for log in _LOGS}
    records = {
        log: deduplicate_by_offset(df, *columns).select(*columns)
        for log, df in logs.items()
    }
    return materialize(union_labelled(records, "log_name"), "joinable-records")
