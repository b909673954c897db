"""Test that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panewise.functions.time import DAY_MS, HOUR_MS
from panewise.operators.sketches import (
    distinct_summaries,
    estimate_distinct,
    find_heavy_hitters,
    integer_quantiles,
)
from panewise.plans.audits import approx_arrival_lag_quantiles, approx_hot_keys
from panewise.plans.page_views import approx_load_percentiles, approx_unique_members
from panewise.plans.tables import KEY_COLUMNS
from tests.comparing import records, rows_of


def assert_is_quantile(
    estimate: int, values: list[int], quantile: float, rank_error: float
) -> None:
    values = sorted(values)
    count_below = bisect_left(values, estimate)
    count_at_or_below = bisect_right(values, estimate)
    assert count_below < count_at_or_below
    assert count_below <= (quantile + rank_error) * len(values) + 1
    assert count_at_or_below >= (quantile - rank_error) * len(values) - 1


def test_arrival_lag_quantiles(spark, data_dir):
    logs = (
        "page_view_log",
        "impression_log",
        "action_log",
        "message_log",
        "metric_log",
    )
    lags = {
        log: [r["log_ms"] - r["event_ms"] for r in records(data_dir, log)]
        for log in logs
    }
    result = rows_of(approx_arrival_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (log, per_mille, len(lags[log]))
        for log in logs
        for per_mille in (500, 900, 990, 999)
        if lags[log]
    )
    for log, per_mille, _, lag in result:
        assert_is_quantile(lag, lags[log], per_mille / 1000, 0.0005)


def test_quantiles_keep_64_bit_precision_beyond_sketch_capacity(spark):
    count, base = 1_000_000, 2**60
    df = spark.range(count).select(
        F.lit("k").alias("key"), (F.col("id") * 2 + base).alias("n")
    )
    for _, _, per_mille, value in rows_of(
        integer_quantiles(df, ["key"], "n", [500, 999])
    ):
        assert value % 2 == 0
        assert abs((value - base) / 2 / count - per_mille / 1000) <= 0.0005


def test_hot_keys(spark, data_dir):
    expected = []
    for log, column in KEY_COLUMNS.items():
        counts = Counter(
            row[column] for row in records(data_dir, log) if row[column] is not None
        )
        total = counts.total()
        expected += [(log, key, n) for key, n in counts.items() if n * 500 >= total]
    assert rows_of(approx_hot_keys(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("is_heavy", ["id < 200", "id >= 99800", "id % 500 = 0"])
def test_heavy_hitter_at_threshold_is_found_regardless_of_row_order(spark, is_heavy):
    keys_df = spark.range(100_000, numPartitions=7).selectExpr(
        f"if({is_heavy}, -1, id) AS key"
    )
    assert rows_of(find_heavy_hitters(keys_df, "key", 0.002)) == [(-1, 200)]


def test_empty_input_has_no_heavy_hitters(spark):
    assert rows_of(find_heavy_hitters(spark.range(9).filter("id < 0"), "id", 0.1)) == []


def test_load_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for view in records(data_dir, "page_view_log"):
        if view["load_ms"] is not None and view["load_ms"] >= 0:
            platform = (view["device"] or {}).get("platform")
            groups[view["log_ms"] // HOUR_MS * HOUR_MS, platform].append(
                view["load_ms"]
            )
    result = rows_of(approx_load_percentiles(spark, data_dir))
    assert [row[:3] for row in result] == rows_of(
        (*k, len(v)) for k, v in groups.items()
    )
    for hour_ms, platform, _, p50, p95 in result:
        assert_is_quantile(p50, groups[hour_ms, platform], 0.5, 0.01)
        assert_is_quantile(p95, groups[hour_ms, platform], 0.95, 0.01)


def test_unique_members(spark, data_dir):
    members = defaultdict(set)
    for view in records(data_dir, "page_view_log"):
        if view["member_id"] is not None and view["page_id"] is not None:
            for day_ms in (view["log_ms"] // DAY_MS * DAY_MS, None):
                members[view["page_id"], day_ms].add(view["member_id"])
    result = rows_of(approx_unique_members(spark, data_dir))
    assert [row[:2] for row in result] == rows_of(list(members))
    for page_id, day_ms, estimate in result:
        assert estimate == pytest.approx(len(members[page_id, day_ms]), rel=0.05)


def test_distinct_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    visits_df = spark.range(600_000).selectExpr(
        "id DIV 200000 AS day", "id % 250000 AS member"
    )
    sketches_df = distinct_summaries(visits_df, ["day"], "member")
    assert sketches_df.agg(F.max(F.length("summary"))).first()[0] < 17_000
    assert estimate_distinct(sketches_df, [], "n").first().n == pytest.approx(
        250_000, rel=0.03
    )
