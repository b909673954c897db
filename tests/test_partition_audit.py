"""Tests for the log partition audit with edge-case offsets."""

from panewise.plans.audits import log_partition_audit
from tests.comparing import assert_matches_sql, rows_of
from tests.landing import append_file

LOGS = ("page_view_log", "impression_log", "action_log", "message_log")


def append_offsets(data_dir, offsets: dict) -> None:
    rows = [
        {"log_partition": p, "log_offset": offset}
        for p in offsets
        for offset in offsets[p]
    ]
    for log in LOGS:
        append_file(data_dir, log, rows)


def test_audit_is_exact_for_dense_sparse_and_extreme_offsets(spark, tmp_path):
    offsets = {
        partition: [partition - 64, 10**13 + partition] for partition in range(64)
    }
    offsets |= {
        64: range(5, 200),
        65: [-(2**63), 2**63 - 1],
        66: [7, None],
        None: [63, 64],
    }
    append_offsets(tmp_path, offsets)
    append_offsets(tmp_path, {64: [5, 5, 199], None: [64]})
    audit_df = log_partition_audit(spark, str(tmp_path))
    assert_matches_sql(audit_df, "log_partition_audit", str(tmp_path))


def test_partition_with_only_null_offsets_has_null_metrics(spark, tmp_path):
    append_offsets(tmp_path, {3: [None, None]})
    audit_df = log_partition_audit(spark, str(tmp_path))
    assert rows_of(audit_df) == [(log, 3, *[None] * 5) for log in sorted(LOGS)]
