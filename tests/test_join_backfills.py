"""A backfilled join keeps only rows that can still match in state, without losing any matches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from panewise.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from panewise.plans.promotions import shared_input_two_joins
from panewise.streaming.runs import RunInterruptedError, Mode, Run
from tests.comparing import assert_matches_sql, rows_of
from tests.landing import append_file
from tests.test_restarts import delete_last_commits

ID_COLUMNS = {
    "page_view_log": "view_id",
    "impression_log": "impression_id",
    "action_log": "action_id",
}

NOW_MS = 5 * DAY_MS
OLDEST_JOINABLE_MS = NOW_MS - DAY_MS - MINUTE_MS


def append_to_each_log(
    data_dir: Path, events: list[tuple[int | None, int, int]]
) -> None:
    """Append a file of (member_id, log_ms, event_ms) rows to each log; equal tuples are duplicates."""
    for log, id_column in ID_COLUMNS.items():
        base_offset = 100 * len(list(data_dir.glob(f"{log}.parquet/*")))
        rows = [
            dict(zip(["member_id", "log_ms", "event_ms"], event), log_partition=0)
            | dict.fromkeys(
                [id_column, "log_offset"], base_offset + events.index(event)
            )
            for event in events
        ]
        append_file(data_dir, log, rows)


@pytest.fixture
def check_run(spark, tmp_path):
    """``check_run(mode)`` starts or resumes the job and checks its full output against the SQL."""

    def check(mode: Mode, **run_options) -> None:
        run = Run(spark, str(tmp_path / "job"), mode, **run_options)
        joined_df = shared_input_two_joins(spark, str(tmp_path), run)
        assert_matches_sql(joined_df, "shared_input_two_joins", str(tmp_path))

    return check


def test_backfill_keeps_only_joinable_rows_in_state(spark, tmp_path, check_run):
    boundary_ms = [
        OLDEST_JOINABLE_MS + sign * MINUTE_MS + ms
        for sign in (-1, 0, 1)
        for ms in (-1, 0, 1)
    ]
    events = [
        (member, ms, ms)
        for member in (1, None)
        for ms in [0, 0, *boundary_ms, *boundary_ms, NOW_MS]
    ]
    append_to_each_log(tmp_path, [*events, (1, NOW_MS, 0), (1, 0, -(2**63))])
    check_run(Mode.BACKFILL)
    for side in ("left", "right"):
        state_reader = spark.read.format("statestore").option("joinSide", side)
        state_df = state_reader.load(f"{tmp_path}/job/checkpoints/views")
        assert rows_of(state_df.selectExpr(f"min(value.{side}.event_ms)")) == [
            (OLDEST_JOINABLE_MS,)
        ]

    delete_last_commits(tmp_path / "job")
    append_to_each_log(
        tmp_path, [(1, NOW_MS, NOW_MS - DAY_MS), (1, NOW_MS, 0), (1, NOW_MS, NOW_MS)]
    )
    check_run(Mode.CATCH_UP)


def test_out_of_order_row_after_backfill_fails_unless_within_disorder_ms(
    tmp_path, check_run
):
    out_of_order_ms = NOW_MS - HOUR_MS
    append_to_each_log(
        tmp_path, [(1, ms, ms) for ms in (OLDEST_JOINABLE_MS - HOUR_MS, NOW_MS)]
    )
    check_run(Mode.BACKFILL, disorder_ms=HOUR_MS)
    append_to_each_log(tmp_path, [(1, out_of_order_ms, out_of_order_ms - DAY_MS)])
    check_run(Mode.CATCH_UP, disorder_ms=HOUR_MS)
    append_to_each_log(
        tmp_path, [(1, out_of_order_ms - 1, out_of_order_ms - 1 - DAY_MS)]
    )
    with pytest.raises(StreamingQueryException, match="behind the backfill"):
        check_run(Mode.CATCH_UP, disorder_ms=HOUR_MS)


def test_backfill_of_already_started_join_emits_no_duplicates(tmp_path, check_run):
    append_to_each_log(tmp_path, [(1, 0, 0)])
    check_run(Mode.CATCH_UP)
    append_to_each_log(tmp_path, [(1, 1, 1), (1, NOW_MS, NOW_MS)])
    check_run(Mode.BACKFILL)


def test_backfill_interrupted_at_start_can_resume_incrementally(
    spark, tmp_path, check_run
):
    append_to_each_log(tmp_path, [(1, 0, 0)])
    append_to_each_log(tmp_path, [(1, 1, 1), (1, NOW_MS, NOW_MS)])
    stopped_run = Run(spark, str(tmp_path / "job"), Mode.BACKFILL)
    stopped_run.stop.set()
    with pytest.raises(RunInterruptedError):
        shared_input_two_joins(spark, str(tmp_path), stopped_run)
    check_run(Mode.CATCH_UP, files_per_batch=1)
