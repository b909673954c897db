"""Restarts, crashes and micro-batch boundaries do not change a streaming job's output."""

import inspect
from pathlib import Path

import pytest

from panewise.plans import JOBS, sql_definition
from panewise.streaming.runs import Mode, Run
from tests.awkward_tables import generate_edge_case_tables
from tests.comparing import assert_same_rows, run_sql
from tests.landing import split_in_arrival_order, append_file

# Exclude wall_clock_panes: output that depends on wall-clock time is not reproducible.
STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if "run" in inspect.signature(job).parameters and name != "wall_clock_panes"
]

# These jobs read the current settings table, so they are deterministic only once it is complete.
JOBS_REQUIRING_ALL_SETTINGS = {
    "impression_frequency_cap",
    "topic_to_daily_report",
    "page_view_setting_names",
    "page_view_settings_strict",
    "page_view_full_enrichment",
}

CHUNK_COUNT = 3


def delete_last_commits(job_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing and committing."""
    for commits_dir in job_dir.glob("**/checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally(
    spark, base_dir: Path, name: str, tables: dict, chunk_count: int = CHUNK_COUNT
):
    """Append the logs in chunks and run the job after each, forcing one batch to be replayed."""
    data_dir = base_dir / "data"
    job_dir = base_dir / "job"
    chunks_by_table = {
        table: (
            split_in_arrival_order(rows, chunk_count) if "log_ms" in rows[0] else [rows]
        )
        for table, rows in tables.items()
    }
    if name in JOBS_REQUIRING_ALL_SETTINGS:
        chunks_by_table["setting_changes"] = [tables["setting_changes"]]

    for chunk_index in range(chunk_count):
        for table, chunks in chunks_by_table.items():
            if chunk_index < len(chunks):
                append_file(data_dir, table, chunks[chunk_index])
        mode = Mode.FINISH if chunk_index == chunk_count - 1 else Mode.CATCH_UP
        result = JOBS[name](spark, str(data_dir), Run(spark, str(job_dir), mode))
        if chunk_index == 1:
            delete_last_commits(job_dir)
    return result


@pytest.fixture
def check_in_pieces(spark, awkward_dir, tmp_path):
    def check(name: str) -> None:
        result = run_incrementally(
            spark, tmp_path / name, name, generate_edge_case_tables()
        )

        sql = sql_definition(JOBS[name])
        expected = run_sql(sql, awkward_dir) if sql else JOBS[name](spark, awkward_dir)
        if "out_partition" in result.columns:
            # Rows with a null key may be assigned to any partition.
            result, expected = (
                df.selectExpr(
                    "* EXCEPT (out_partition)", "nvl2(out_key, out_partition, -1)"
                )
                for df in (result, expected)
            )
        assert_same_rows(result, expected)

    return check


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_incremental_run_matches_full_run(side_by_side, check_in_pieces, name):
    side_by_side(check_in_pieces)


@pytest.mark.parametrize(
    "name",
    [
        "dedup_page_views",
        "discarding_key_panes",
        "running_high_marks",
        "setting_member_counts",
    ],
)
def test_large_state_with_hot_keys_matches_full_run(
    as_if_large, side_by_side, check_in_pieces, name
):
    side_by_side(check_in_pieces)
