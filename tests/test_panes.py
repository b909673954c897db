"""Tests for timers, triggers and panes."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from panewise.functions.time import HOUR_MS, MINUTE_MS
from panewise.operators.timers import with_timers
from panewise.operators.watermarks import TumblingWindows
from panewise.plans.metrics import early_firing_sum
from panewise.plans.page_views import load_time_combiner_panes
from panewise.plans.tables import stream_table
from panewise.streaming.combiners import maximum, mean
from panewise.streaming.panes import AfterDelay, AfterWatermark, PaneSpec, write_panes
from panewise.streaming.runs import Mode, Run
from tests.comparing import assert_same_rows, records, rows_of
from tests.landing import append_readings

# (arrival time, event time, value): two readings arrive together, and a third 12 minutes later.
THREE_READINGS = [(0, 1_000, 1), (0, 2_000, 2), (12 * MINUTE_MS, 3_000, 3)]


def fire(spark, base_dir, panes: PaneSpec, mode: Mode = Mode.BACKFILL):
    run = Run(spark, str(base_dir / "job"), mode)
    return write_panes(run, stream_table(run, str(base_dir), "metric_log"), panes)


def test_early_panes_accumulate_and_do_not_fire_while_idle(spark, tmp_path):
    append_readings(tmp_path, THREE_READINGS)
    early_panes = [(0, "EARLY", 5 * MINUTE_MS, 3), (1, "EARLY", 17 * MINUTE_MS, 6)]
    assert (
        rows_of(early_firing_sum(spark, str(tmp_path), early_only=True)) == early_panes
    )
    assert rows_of(early_firing_sum(spark, str(tmp_path))) == [
        *early_panes,
        (2, "ON_TIME", None, 6),
    ]


@pytest.mark.parametrize(
    ("repeat", "counts"), [(True, [(0, 2), (1, 1)]), (False, [(0, 2)])]
)
def test_discarding_panes_contain_only_rows_since_last_firing(
    spark, tmp_path, repeat, counts
):
    append_readings(tmp_path, THREE_READINGS)
    panes_df = fire(spark, tmp_path, PaneSpec(AfterDelay(5 * MINUTE_MS, repeat)))
    assert rows_of(panes_df.select("pane_index", "records")) == counts


def test_window_fires_early_on_time_and_late_then_drops_expired_rows(spark, tmp_path):
    readings = [(1, 1, 1), (9, 9, 2), (10, 10, 0), (12, 3, 4), (15, 15, 0), (16, 3, 8)]
    append_readings(tmp_path, readings)
    panes = PaneSpec(
        AfterWatermark(3), TumblingWindows(10, 5), value="reading", accumulating=True
    )
    first_window_df = fire(spark, tmp_path, panes).filter("window_start_ms = 0")
    assert rows_of(
        first_window_df.select("pane_index", "timing", "fired_ms", "total")
    ) == [
        (0, "EARLY", 4, 1),
        (1, "ON_TIME", 10, 3),
        (2, "LATE", 12, 7),
    ]


def test_future_event_time_does_not_close_windows(spark, tmp_path):
    append_readings(tmp_path, [(1, 1, 1), (2, 500, 1), (3, 3, 1)])
    panes_df = fire(spark, tmp_path, PaneSpec(AfterWatermark(), TumblingWindows(10)))
    assert rows_of(panes_df.select("window_start_ms", "fired_ms", "records")) == [
        (0, None, 2),
        (500, None, 1),
    ]


def test_closed_windows_are_emitted_and_evicted_before_end_of_input(spark, tmp_path):
    append_readings(tmp_path, [(ms, ms, 1) for ms in (1, 11, 21, 22)])
    panes_df = fire(
        spark, tmp_path, PaneSpec(AfterWatermark(), TumblingWindows(10)), Mode.CATCH_UP
    )
    assert rows_of(panes_df.select("window_start_ms")) == [(0,), (10,)]
    state_df = spark.read.parquet(str(tmp_path / "job/state/panes"))
    assert rows_of(state_df.select("window_start_ms")) == [(20,)]


@pytest.mark.parametrize("delays_per_span", [1, 2, 7])
def test_timers_with_hot_key_splitting_match_python_reference(frame, delays_per_span):
    rng, delay_ms = random.Random(delays_per_span), 10
    expected = []
    for key, count in {"dense": 1_500, "sparse": 150, "rare": 15, None: 400}.items():
        timer_ms = None
        for ms in sorted(rng.sample(range(-1_000, 1_000), count)):
            if timer_ms is None or ms >= timer_ms:
                timer_ms = ms + delay_ms
            expected.append((key, ms, timer_ms))

    arrivals_df = frame([row[:2] for row in expected], "key string, ms bigint")
    is_hot = F.col("key").isNotNull()
    timers_df = with_timers(
        arrivals_df, ["key"], "ms", delay_ms, is_hot, delays_per_span
    )
    assert rows_of(timers_df) == rows_of(expected)


def test_combiner_computes_max_and_mean_for_discarding_panes(spark, tmp_path):
    append_readings(tmp_path, THREE_READINGS)
    combiner = maximum("reading", "high") + mean("reading", "average")
    panes_df = fire(
        spark, tmp_path, PaneSpec(AfterDelay(5 * MINUTE_MS), combiner=combiner)
    )
    assert rows_of(panes_df.select("high", "average")) == [(2, 1.5), (3, 3.0)]


def test_combiner_panes_match_python_reference(spark, data_dir):
    arrivals = defaultdict(list)
    groups = defaultdict(list)
    timers = {}
    pane_counts = Counter()
    for view in records(data_dir, "page_view_log"):
        if view["load_ms"] is not None and view["load_ms"] >= 0:
            arrivals[view["log_ms"]].append(view)
    expected, watermark, end_of_input = [], float("-inf"), float("inf")

    def emit_pane(group: tuple, timing: str, fired_ms: int | None) -> None:
        load_times = [view["load_ms"] for view in groups[group]]
        page_ids = {view["page_id"] for view in groups[group]} - {None}
        aggregates = max(load_times), fmean(load_times), len(page_ids)
        expected.append((*group, pane_counts[group], timing, fired_ms, *aggregates))
        pane_counts[group] += 1
        timers.pop(group, None)

    for now in [*sorted(arrivals), end_of_input]:
        for group in [group for group, timer_ms in timers.items() if timer_ms <= now]:
            emit_pane(group, "EARLY", timers[group])
        for view in arrivals[now]:
            group = (view["device"] or {}).get("platform"), view[
                "event_ms"
            ] // HOUR_MS * HOUR_MS
            if group[1] + HOUR_MS > watermark:
                groups[group].append(view)
                timers.setdefault(group, now + 5 * MINUTE_MS)
        watermark = max(
            [watermark, *(min(now, view["event_ms"]) for view in arrivals[now])]
        )
        for group in [
            group
            for group in groups
            if now == end_of_input or group[1] + HOUR_MS <= watermark
        ]:
            emit_pane(group, "ON_TIME", None if now == end_of_input else now)
            del groups[group]
    assert_same_rows(load_time_combiner_panes(spark, data_dir), expected)
