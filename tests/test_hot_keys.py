"""Test that splitting hot keys reduces partition skew without changing results."""

import pytest
from pyspark.sql import functions as F

from panewise.operators.layout import is_broadcastable, measured
from panewise.operators.lookup import lookup
from panewise.operators.running import with_running_aggregates
from panewise.operators.skew import HOT_KEY_ROWS_SETTING, detect_hot_keys
from panewise.operators.time_joins import join_as_of
from panewise.operators.timers import with_timers
from panewise.plans import JOBS
from panewise.session import session_settings
from tests.comparing import assert_matches_sql, rows_of

JOBS_THAT_SPLIT_KEYS = [
    "action_last_view",
    "campaign_click_rates",
    "closed_window_sums",
    "discarding_key_panes",
    "early_firing_sum",
    "impressions_without_action",
    "join_bound_tradeoff",
    "keyed_window_panes",
    "late_record_side_output",
    "lateness_tradeoff",
    "literal_weights_score",
    "merged_account_roots",
    "metric_baseline_scores",
    "page_view_full_enrichment",
    "page_view_setting_names",
    "page_view_settings_asof",
    "page_view_settings_on_arrival",
    "page_view_settings_strict",
    "repeating_window_panes",
    "running_high_marks",
    "setting_history_intervals",
    "settings_changelog",
    "stale_setting_lookups",
    "store_lookup",
    "timed_window_count",
    "view_chain_origins",
    "view_to_action_funnel",
    "views_by_setting_daily",
]

ROWS = 60_000


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_KEYS)
def test_job_matches_its_sql_with_keys_split(
    spark, as_if_large, awkward_dir, side_by_side, name
):
    side_by_side(
        lambda name: assert_matches_sql(
            JOBS[name](spark, awkward_dir), name, awkward_dir
        )
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with shuffle partitions fixed at 16."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        HOT_KEY_ROWS_SETTING: "5000",
    }
    with session_settings(spark, settings):
        yield spark.range(ROWS, numPartitions=32).selectExpr(
            "if(id % 3 = 0, 0, id % 1000 + 1) AS key", "id * 100 AS ms"
        )


def largest_task_share(df, computed_col: str) -> float:
    partition_ids = df.select(
        F.spark_partition_id().alias("task"), computed_col
    ).toPandas()["task"]
    assert len(partition_ids) == ROWS
    return partition_ids.value_counts(normalize=True).max()


def test_detects_only_the_hot_key(skewed):
    assert rows_of(
        skewed.where(detect_hot_keys(skewed, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert detect_hot_keys(skewed, ["ms"]) is None


def test_hot_key_detection_skips_small_inputs(spark):
    unreadable_df = spark.range(9).select(
        F.raise_error("read").cast("int").alias("key")
    )
    assert detect_hot_keys(unreadable_df, ["key"]) is None


def test_lookup_balances_partitions(spark, skewed):
    lookup_df = spark.range(1001).selectExpr("id AS key", "-id AS value")
    assert largest_task_share(lookup(skewed, lookup_df, ["key"]), "value") < 0.15


def test_running_aggregate_balances_partitions(skewed):
    totals_df = with_running_aggregates(skewed, ["key"], "ms", F.sum, {"total": "ms"})
    assert largest_task_share(totals_df, "total") < 0.15


@pytest.mark.parametrize("backwards", [False, True])
def test_hot_key_burst_is_balanced_and_counted_in_order(skewed, backwards):
    # 90% of the hot key's rows fall within ten seconds; the rest come before and after the burst.
    time_expr = "if(key = 0 AND ms % 1000 > 0, 50000 + ms div 600, ms) AS ms"
    burst_df = skewed.selectExpr("key", "ms AS id", "1 AS n", time_expr)
    counts_df = with_running_aggregates(
        burst_df, ["key"], "ms", F.sum, {"n": "n"}, ties=["id"], backwards=backwards
    )
    assert largest_task_share(counts_df, "n") < 0.15
    hot_key_df = counts_df.where("key = 0").orderBy(
        ["ms", "id"], ascending=[not backwards, True]
    )
    assert [row.n for row in hot_key_df.collect()] == list(range(1, ROWS // 3 + 1))


def test_null_keys_bypass_as_of_join(spark, skewed):
    events_df = skewed.selectExpr("nullif(key, 0) AS key", "ms")
    versions_df = spark.range(1001).selectExpr(
        "id AS key", "0L AS since", "id AS value"
    )
    joined_df = join_as_of(events_df, versions_df, "key", "ms", "since", ["value"])
    tasks_pdf = joined_df.selectExpr(
        "spark_partition_id() AS task", "version IS NULL AS miss"
    ).toPandas()
    assert tasks_pdf["miss"].sum() == ROWS // 3
    assert tasks_pdf.groupby("task")["miss"].nunique().max() == 1


def test_timers_balance_partitions(skewed):
    timers_df = with_timers(
        skewed, ["key"], "ms", 1_000, detect_hot_keys(skewed, ["key"])
    )
    assert largest_task_share(timers_df, "timer_ms") < 0.15


def test_as_of_join_balances_partitions_when_hot_key_timestamps_are_identical(
    spark, skewed
):
    events_df = skewed.selectExpr("key", "if(key = 0, 7, ms) AS ms")
    versions_df = spark.range(1001).selectExpr(
        "id AS key", "7L AS since", "id AS value"
    )
    joined_df = join_as_of(events_df, versions_df, "key", "ms", "since", ["value"])
    assert largest_task_share(joined_df.where("version.value = key"), "version") < 0.15


def test_small_aggregate_is_broadcastable_once_measured(spark):
    counts_df = spark.range(3_000_000).groupBy(F.col("id") % 3).count()
    assert not is_broadcastable(counts_df)
    with measured(counts_df) as measured_df:
        assert is_broadcastable(measured_df)


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(2_000_000).selectExpr("7 AS key").write.parquet(f"{tmp_path}/keys")
    assert detect_hot_keys(spark.read.parquet(f"{tmp_path}/keys"), ["key"]) is not None
