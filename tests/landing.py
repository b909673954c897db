"""Helpers for writing incremental input files for streaming jobs."""

import os
import time
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from tests.awkward_tables import as_arrow


def append_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.glob("*.parquet")))
    temp_path = table_dir / ".draft"
    pq.write_table(as_arrow(table_name, rows), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index}.parquet")


def split_in_arrival_order(rows: list[dict], num_batches: int) -> list[list[dict]]:
    """Split a log into batches, preferring boundaries between rows with the same arrival time."""
    rows = sorted(rows, key=lambda row: row["log_ms"])
    ties = [
        i for i in range(1, len(rows)) if rows[i - 1]["log_ms"] == rows[i]["log_ms"]
    ]
    targets = [len(rows) * batch // num_batches for batch in range(1, num_batches)]
    boundaries = [
        next((tie for tie in ties if tie >= target), len(rows)) for target in targets
    ]
    return [rows[start:end] for start, end in pairwise([0, *boundaries, len(rows)])]


def append_readings(data_dir: Path, readings: list[tuple[int, int, int]]) -> None:
    """Append a file of (arrival time, event time, value) readings to the metric log."""
    rows = [
        {
            "log_partition": 0,
            "log_offset": i,
            "log_ms": log_ms,
            "event_ms": event_ms,
            "reading": value,
        }
        for i, (log_ms, event_ms, value) in enumerate(readings)
    ]
    append_file(data_dir, "metric_log", rows)


def append_events(
    data_dir: Path, table_name: str, arrival_times: list[int], **fields
) -> None:
    """Append a file to a log, with one row of the given fields per arrival time."""
    rows = [
        dict.fromkeys(["log_offset", "log_ms", "event_ms"], log_ms)
        for log_ms in arrival_times
    ]
    append_file(
        data_dir, table_name, [{"log_partition": 0, **row, **fields} for row in rows]
    )
