"""Tests for live runs, shutdown, out-of-order input and state eviction."""

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from panewise.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from panewise.plans import JOBS
from panewise.plans.messages import wall_clock_panes
from panewise.plans.metrics import (
    custom_combiner_windows,
    early_firing_sum,
    global_running_totals,
    silent_key_alerts,
)
from panewise.plans.page_views import approx_load_percentiles
from panewise.plans.promotions import impression_action_join, impressions_without_action
from panewise.plans.settings import (
    page_view_setting_names,
    page_view_settings_on_arrival,
)
from panewise.plans.settings.table import open_settings_table
from panewise.plans.tables import stream_table
from panewise.plans.text.inbox import ingest_lines
from panewise.session import session_settings
from panewise.sinks.outputs import KeyedOutput, VersionedTable
from panewise.sources.files import MAX_FILE_AGE_SETTING
from panewise.streaming.monitor import QueryMonitor
from panewise.streaming.runs import RunInterruptedError, Mode, Run
from panewise.streaming.state_store import JOIN_FORMAT_SETTING, PROVIDER_SETTING
from tests.comparing import records, rows_of
from tests.landing import append_file, append_events, append_readings

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a factory for runs that share the same job directory."""
    return lambda mode, **settings: Run(spark, str(tmp_path / "job"), mode, **settings)


@contextmanager
def going(live: Run, job: Callable[[], object]):
    """Run a live job in the background until the block exits, yielding a polling helper."""

    def wait_until(condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not future.done(), str(future.exception())
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        try:
            yield wait_until
        finally:
            live.stop.set()
        future.result()


def test_live_totals_are_published_as_data_arrives(spark, tmp_path, run):
    live_run = run(Mode.LIVE, interval_seconds=0.2)
    totals = VersionedTable(spark, live_run.path("totals"))
    append_readings(tmp_path, [(0, 0, 5)])
    with going(
        live_run, lambda: global_running_totals(spark, str(tmp_path), live_run)
    ) as wait_until:
        wait_until(totals.batch_ids)
        assert rows_of(totals.read()) == [(1, 1, 5, 5)]
        append_readings(tmp_path, [(1, 1, 7), (1, 1, None)])
        wait_until(lambda: rows_of(totals.read()) == [(3, 2, 12, 7)])


def test_time_limit_lets_current_batch_commit(spark, tmp_path, run):
    append_readings(tmp_path, [(0, 0, 1)])
    time_limited_run = run(Mode.LIVE, seconds=2)
    readings = stream_table(time_limited_run, str(tmp_path), "metric_log")
    assert not time_limited_run.each_batch(
        readings, lambda batch, batch_id: time.sleep(4)
    )
    assert (tmp_path / "job/checkpoints/main/commits/0").exists()


def test_live_join_picks_up_lookup_table_updates(spark, tmp_path, run):
    def append_change(change_seq: int, name: str) -> None:
        change = {"member_id": 1, "is_delete": False, "setting_name": name}
        ordering_fields = dict.fromkeys(
            ["change_seq", "log_ms", "last_modified"], change_seq
        )
        append_file(tmp_path, "setting_changes", [change | ordering_fields])

    live_run = run(Mode.LIVE)
    output = live_run.output("setting-names")
    table = open_settings_table(spark, live_run.folder)
    append_change(1, "old")
    append_events(tmp_path, "page_view_log", [1], view_id=1, msg_key="1")
    with going(
        live_run, lambda: page_view_setting_names(spark, str(tmp_path), live_run)
    ) as wait_until:
        wait_until(output.batch_ids)
        append_change(2, "new")
        wait_until(lambda: len(table.batch_ids()) == 2)
        append_events(tmp_path, "page_view_log", [3], view_id=2, msg_key="1")
        wait_until(lambda: len(output.batch_ids()) == 2)
    assert rows_of(output.read().select("view_id", "setting_name")) == [
        (1, "old"),
        (2, "new"),
    ]


def test_live_job_consumes_initially_empty_upstream_output(spark, frame, tmp_path, run):
    upstream = KeyedOutput(spark, f"{tmp_path}/metric_log.parquet", 2, key="reading")
    upstream.folder.make_folder()
    live_run = run(Mode.LIVE)
    totals = VersionedTable(spark, live_run.path("totals"))
    with going(
        live_run, lambda: global_running_totals(spark, str(tmp_path), live_run)
    ) as wait_until:
        wait_until(lambda: any(query.lastProgress for query in spark.streams.active))
        upstream.append(frame([3, 4], "reading int"), 0)
        wait_until(totals.batch_ids)
    assert rows_of(totals.read()) == [(2, 2, 7, 4)]


def test_file_source_reads_each_file_once_regardless_of_arrival_or_age(tmp_path, run):
    inbox = tmp_path / "inbox"
    commits = tmp_path / "job/checkpoints/lines/commits"
    inbox.mkdir()

    def add_input_file(name: str) -> None:
        (tmp_path / name).write_text("same")
        (tmp_path / name).rename(inbox / name)

    live_run = run(Mode.LIVE)
    with going(live_run, lambda: ingest_lines(live_run, str(inbox))) as wait_until:
        for batch_id, name in enumerate("ab"):
            add_input_file(name)
            wait_until((commits / str(batch_id)).exists)
    add_input_file("c")
    os.utime(inbox / "c", (1, 1))
    assert rows_of(ingest_lines(run(Mode.CATCH_UP), str(inbox))) == [
        (n, 1, "same") for n in "abc"
    ]


def test_file_source_skips_only_files_older_than_max_file_age(spark, tmp_path, run):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    with session_settings(spark, {MAX_FILE_AGE_SETTING: "2h"}):
        for age_hours_by_file in ({"a": 0}, {"b": 1, "c": 3}):
            for name, age_hours in age_hours_by_file.items():
                (inbox / name).write_text("same")
                os.utime(inbox / name, (time.time() - 3600 * age_hours,) * 2)
            lines = ingest_lines(run(Mode.CATCH_UP), str(inbox))
    assert rows_of(lines) == [(name, 1, "same") for name in "ab"]


def test_wall_clock_timers_fire_without_new_data_and_count_every_message(
    spark, awkward_dir
):
    messages = records(awkward_dir, "message_log")
    window_starts = [
        message["event_ms"] // MINUTE_MS * MINUTE_MS for message in messages
    ]
    panes = wall_clock_panes(spark, awkward_dir, delay_ms=500).filter(
        "firing != 'on_time'"
    )
    assert rows_of(panes.select("firing", "window_start_ms", "messages")) == [
        *[
            ("delayed", start, window_starts.count(start))
            for start in sorted(set(window_starts))
        ],
        ("early", None, len(messages)),
    ]
    assert panes.filter("fired_ms < opened_ms + 500").isEmpty()


def test_wall_clock_panes_discard_or_accumulate_across_restart(spark, tmp_path, run):
    for timestamps in ([1, 2], [3]):
        append_events(tmp_path, "message_log", timestamps)
        panes = wall_clock_panes(spark, str(tmp_path), run(Mode.CATCH_UP), delay_ms=200)
    assert rows_of(panes.select("firing", "pane_index", "messages")) == [
        ("delayed", 0, 2),
        ("delayed", 1, 1),
        ("early", 0, 2),
        ("early", 1, 3),
    ]


def test_wall_clock_windows_close_and_expire_while_global_total_accumulates(
    spark, tmp_path, run
):
    for now_ms, events in [
        (MINUTE_MS, [1, MINUTE_MS]),
        (DAY_MS, [2, DAY_MS]),
        (DAY_MS, [3]),
    ]:
        append_file(
            tmp_path,
            "message_log",
            [{"log_ms": now_ms, "event_ms": ms} for ms in events],
        )
        panes = wall_clock_panes(spark, str(tmp_path), run(Mode.CATCH_UP), delay_ms=200)
    first_window = panes.filter("window_start_ms = 0")
    assert rows_of(
        first_window.select("pane_index", "timing", "messages", "messages_so_far")
    ) == [
        (None, "DROPPED", 1, None),
        (0, "EARLY", 1, 1),
        (1, "ON_TIME", 0, 1),
        (2, "LATE", 1, 2),
    ]
    totals = panes.filter("firing = 'early'").select("pane_index", "messages")
    assert rows_of(totals) == [(0, 2), (1, 4), (2, 5)]
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/job/checkpoints/panes")
        .count()
        == 2
    )


def test_wall_clock_panes_job_terminates_on_empty_input(spark, empty_dir):
    assert wall_clock_panes(spark, empty_dir, delay_ms=200).isEmpty()


def test_inactivity_alert_is_emitted_before_end_of_input(spark, tmp_path, run):
    append_events(tmp_path, "metric_log", [0], metric_key="gone")
    append_events(tmp_path, "metric_log", [30 * MINUTE_MS])
    alerts = silent_key_alerts(
        spark, str(tmp_path), run(Mode.CATCH_UP, files_per_batch=1)
    )
    assert rows_of(alerts) == [("gone", 0, 30 * MINUTE_MS)]


def test_out_of_order_rows_fail_job_unless_within_tolerance(spark, tmp_path, run):
    append_readings(tmp_path, [(0, 0, 1), (10 * MINUTE_MS, 0, 2)])
    append_readings(tmp_path, [(MINUTE_MS, 0, 4)])
    with pytest.raises(StreamingQueryException, match="540000 ms behind the clock"):
        early_firing_sum(spark, str(tmp_path), run(Mode.FINISH, files_per_batch=1))

    tolerant_run = Run(
        spark, str(tmp_path / "again"), Mode.FINISH, 1, disorder_ms=9 * MINUTE_MS
    )
    panes = early_firing_sum(spark, str(tmp_path), tolerant_run)
    assert rows_of(panes.select("pane_index", "total")) == [(0, 5), (1, 7), (2, 7)]


@pytest.mark.parametrize("mode", [Mode.BACKFILL, Mode.FINISH])
def test_finished_job_reruns_idempotently_but_rejects_new_rows(
    spark, tmp_path, run, mode
):
    append_readings(tmp_path, [(0, 0, 1)])
    first, second = (
        rows_of(early_firing_sum(spark, str(tmp_path), run(mode))) for _ in range(2)
    )
    assert first == second
    append_readings(tmp_path, [(1, 1, 1)])
    with pytest.raises(StreamingQueryException, match="has ended"):
        early_firing_sum(spark, str(tmp_path), run(mode))


def test_catch_up_run_resumes_backfilled_join(spark, tmp_path, run):
    append_events(tmp_path, "impression_log", [0], impression_id=1)
    for pair_count, mode in enumerate([Mode.BACKFILL, Mode.CATCH_UP], 1):
        append_events(tmp_path, "action_log", [pair_count], impression_id=1)
        assert (
            impression_action_join(spark, str(tmp_path), run(mode)).count()
            == pair_count
        )


@pytest.mark.parametrize(
    ("first_settings", "stores"),
    [
        ({}, 1),
        ({JOIN_FORMAT_SETTING: "2"}, 4),
        ({PROVIDER_SETTING: HDFS_STATE_STORE_PROVIDER}, 4),
    ],
)
def test_join_uses_one_state_store_per_partition_unless_overridden_on_first_run(
    spark, tmp_path, run, first_settings, stores
):
    append_events(tmp_path, "impression_log", [0], impression_id=1)
    for pair_count, settings in enumerate([first_settings, {}], 1):
        append_events(tmp_path, "action_log", [pair_count], impression_id=1)
        with session_settings(spark, settings):
            assert (
                impression_action_join(spark, str(tmp_path), run(Mode.CATCH_UP)).count()
                == pair_count
            )
    metadata = spark.read.format("state-metadata").load(
        f"{tmp_path}/job/checkpoints/pairs"
    )
    assert metadata.filter("operatorName = 'symmetricHashJoin'").count() == stores


def test_interrupted_finish_run_raises_and_can_be_resumed(spark, tmp_path, run):
    append_readings(tmp_path, [(0, 0, 1)])
    stopped_run = run(Mode.FINISH)
    stopped_run.stop.set()
    with pytest.raises(RunInterruptedError):
        early_firing_sum(spark, str(tmp_path), stopped_run)
    assert early_firing_sum(spark, str(tmp_path), run(Mode.FINISH)).count() == 2


@pytest.mark.parametrize(
    ("name", "logs"),
    [
        ("timed_window_count", ["message_log"]),
        ("hash_repartition_relay", ["message_log"]),
        ("typed_log_ingest", ["wire_log"]),
        ("impression_action_join", ["impression_log", "action_log"]),
        ("page_view_settings_on_arrival", ["page_view_log", "setting_changes"]),
    ],
)
def test_each_input_row_is_read_once(spark, awkward_dir, monkeypatch, name, logs):
    input_row_counts = []
    original_stop = QueryMonitor.stop

    def stop_and_count(monitor: QueryMonitor) -> None:
        original_stop(monitor)
        input_row_counts.extend(
            progress.numInputRows for progress in monitor.query.recentProgress
        )

    monkeypatch.setattr(QueryMonitor, "stop", stop_and_count)
    JOBS[name](spark, awkward_dir)
    assert sum(input_row_counts) == sum(len(records(awkward_dir, log)) for log in logs)


def test_run_restores_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    global_running_totals(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_expired_windows_are_evicted_from_state_but_remain_in_table(
    spark, tmp_path, run
):
    for day in (0, 3, 3):
        append_readings(tmp_path, [(day * DAY_MS, day * DAY_MS, 1)])
    table = custom_combiner_windows(
        spark, str(tmp_path), run(Mode.CATCH_UP, files_per_batch=1)
    )
    assert rows_of(table.select("window_start_ms", "readings")) == [
        (0, 1),
        (3 * DAY_MS, 2),
    ]
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/job/checkpoints/main").count()
        == 1
    )

    append_readings(tmp_path, [(0, 0, 1)])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="Batch 3 has rows behind the watermark"
        ):
            custom_combiner_windows(spark, str(tmp_path), run(Mode.CATCH_UP))


def test_out_of_order_files_produce_complete_percentiles_or_fail(spark, tmp_path, run):
    for _ in range(3):
        append_events(tmp_path, "page_view_log", [0, 5 * HOUR_MS], load_ms=1)
    with pytest.raises(StreamingQueryException, match="behind the watermark"):
        approx_load_percentiles(
            spark, str(tmp_path), run(Mode.FINISH, files_per_batch=1)
        )
    tolerant_run = Run(
        spark, str(tmp_path / "again"), Mode.FINISH, 1, disorder_ms=5 * HOUR_MS
    )
    load_counts = approx_load_percentiles(spark, str(tmp_path), tolerant_run).select(
        "loads"
    )
    assert rows_of(load_counts) == [(3,), (3,)]


def test_pre_epoch_windows_are_not_treated_as_late(spark, tmp_path):
    pre_epoch_ms = -2_000 * 365 * DAY_MS
    append_readings(tmp_path, [(pre_epoch_ms, pre_epoch_ms, 3)])
    assert rows_of(custom_combiner_windows(spark, str(tmp_path))) == [
        (pre_epoch_ms, 1, 0, 3.0)
    ]


def test_join_retains_state_until_match_deadline_then_evicts_it(spark, tmp_path, run):
    deadline_ms = DAY_MS + 30 * MINUTE_MS
    for log, first_id in (("impression_log", 1), ("action_log", 2)):
        append_events(tmp_path, log, [0], impression_id=first_id)
        append_events(
            tmp_path, log, [deadline_ms], impression_id=3, event_ms=deadline_ms + DAY_MS
        )
        append_events(tmp_path, log, [deadline_ms], impression_id=None)
    append_events(
        tmp_path, "action_log", [deadline_ms], impression_id=1, event_ms=30 * MINUTE_MS
    )
    pairs = impression_action_join(
        spark, str(tmp_path), run(Mode.CATCH_UP, files_per_batch=1)
    )
    assert rows_of(pairs.select("impression_id", "gap_ms")) == [
        (1, 30 * MINUTE_MS),
        (3, 0),
    ]

    for log in ("impression_log", "action_log"):
        for impression_id in (4, 5):
            append_events(tmp_path, log, [9 * DAY_MS], impression_id=impression_id)
    impression_action_join(spark, str(tmp_path), run(Mode.CATCH_UP, files_per_batch=1))
    reader = spark.read.format("statestore").option("joinSide", "left")
    left_state = reader.load(f"{tmp_path}/job/checkpoints/pairs")
    assert rows_of(left_state.select("value.impression_id")) == [(4,), (5,)]


def test_join_distributes_hot_key_state_across_partitions(spark, tmp_path, run):
    append_events(tmp_path, "impression_log", list(range(200)), impression_id=1)
    append_events(tmp_path, "action_log", [0], impression_id=1)
    assert (
        impression_action_join(spark, str(tmp_path), run(Mode.CATCH_UP)).count() == 200
    )
    reader = spark.read.format("statestore").option("joinSide", "left")
    row_counts = (
        reader.load(f"{tmp_path}/job/checkpoints/pairs").groupBy("partition_id").count()
    )
    assert max(count for _, count in rows_of(row_counts)) < 160


def test_key_that_becomes_hot_is_salted_without_losing_matches(spark, tmp_path, run):
    append_events(tmp_path, "action_log", [0], impression_id=1)
    append_events(tmp_path, "impression_log", [0], impression_id=1)
    impression_action_join(spark, str(tmp_path), run(Mode.CATCH_UP))

    max_gap_ms = 30 * MINUTE_MS
    append_events(tmp_path, "action_log", [max_gap_ms], impression_id=1)
    append_events(
        tmp_path,
        "impression_log",
        list(range(max_gap_ms, max_gap_ms + 200)),
        impression_id=1,
    )
    assert (
        impression_action_join(spark, str(tmp_path), run(Mode.CATCH_UP)).count() == 203
    )
    reader = spark.read.format("statestore").option("joinSide", "left")
    row_counts = (
        reader.load(f"{tmp_path}/job/checkpoints/pairs")
        .groupBy("value.left_salt")
        .count()
    )
    assert max(count for _, count in rows_of(row_counts)) < 60


def test_idle_stream_does_not_block_output_and_buffered_rows_are_stored_once(
    spark, tmp_path, run
):
    def run_and_count_output() -> int:
        catch_up_run = run(Mode.CATCH_UP, files_per_batch=1, disorder_ms=150)
        return page_view_settings_on_arrival(spark, str(tmp_path), catch_up_run).count()

    change = dict.fromkeys(["change_seq", "log_ms", "member_id", "last_modified"], 1)
    append_file(tmp_path, "setting_changes", [change])
    for start_ms in (100, 200, 300):
        append_events(
            tmp_path,
            "page_view_log",
            list(range(start_ms, start_ms + 100)),
            member_id=1,
        )
    assert run_and_count_output() == 149
    assert spark.read.parquet(f"{tmp_path}/job/state/waiting").count() == 301

    append_file(tmp_path, "setting_changes", [change | {"log_ms": 240}])
    with pytest.raises(StreamingQueryException, match="9 ms behind the clock"):
        run_and_count_output()


def test_unmatched_impressions_are_emitted_when_action_stream_is_idle(
    spark, tmp_path, run
):
    append_file(tmp_path, "action_log", [])
    append_events(tmp_path, "impression_log", [0, 2 * DAY_MS], impression_id=1)
    unmatched = impressions_without_action(spark, str(tmp_path), run(Mode.CATCH_UP))
    assert rows_of(unmatched.select("event_ms")) == [(0,)]


def test_unmatched_impression_is_emitted_only_after_match_deadline(
    spark, tmp_path, run
):
    def advance_and_get_unmatched(*timestamps: int) -> list[tuple]:
        for timestamp in timestamps:
            for log in ("impression_log", "action_log"):
                append_events(tmp_path, log, [timestamp], impression_id=timestamp)
        catch_up_run = run(Mode.CATCH_UP, files_per_batch=1)
        unmatched = impressions_without_action(spark, str(tmp_path), catch_up_run)
        return rows_of(unmatched.select("impression_id"))

    append_events(tmp_path, "impression_log", [0], impression_id=1)
    append_events(tmp_path, "action_log", [0], impression_id=2)
    assert advance_and_get_unmatched(DAY_MS + 30 * MINUTE_MS) == []
    assert advance_and_get_unmatched(DAY_MS + HOUR_MS, 5 * DAY_MS, 6 * DAY_MS) == [(1,)]
    assert not (tmp_path / f"job/state/candidates/batch={DAY_MS + HOUR_MS}").exists()
    assert (tmp_path / f"job/state/candidates/batch={6 * DAY_MS}").exists()
