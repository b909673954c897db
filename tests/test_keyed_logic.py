"""Validate user-defined keyed state logic against a plain Python reference implementation."""

from collections import defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from panewise.functions.time import DAY_MS
from panewise.operators.skew import HOT_KEY_ROWS_SETTING
from panewise.plans.promotions import impression_frequency_cap
from panewise.session import session_settings
from panewise.sources.logs import ARRIVAL_ORDER
from panewise.streaming.keyed_logic import SideTable
from tests.comparing import assert_same_rows, records, rows_of
from tests.landing import append_file, append_events


def test_frequency_cap_matches_python_reference(spark, data_dir):
    changes = records(data_dir, "setting_changes")
    changes.sort(key=lambda change: (change["last_modified"], change["change_seq"]))
    setting_names = {
        c["member_id"]: not c["is_delete"] and c["setting_name"] for c in changes
    }
    impressions = {
        tuple(map(r.get, ARRIVAL_ORDER)): r for r in records(data_dir, "impression_log")
    }
    admitted_times, expected = defaultdict(list), []
    for (log_ms, *position), row in sorted(impressions.items()):
        key = row["member_id"], row["campaign"]
        recent_count = sum(
            log_ms - admitted_ms < DAY_MS for admitted_ms in admitted_times[key]
        )
        admitted = recent_count < (
            1 if (setting_names.get(key[0]) or "").startswith("quiet_") else 3
        )
        if admitted and key[0] is not None:
            admitted_times[key].append(log_ms)
        expected.append((*position, row["impression_id"], *key, recent_count, admitted))
    assert_same_rows(impression_frequency_cap(spark, data_dir), expected)


@pytest.mark.parametrize(("count", "pause_ms"), [(300, 130), (45, 1)])
def test_hot_key_is_split_across_tasks_and_preserves_order(
    spark, frame, tmp_path, count, pause_ms
):
    class Throttle:
        emits = "passed_ms bigint, task bigint"

        def key(self):
            return F.col("member_id")

        def process(self, record, state):
            if record["log_ms"] - state.read(-999) >= record["pauses"]["pause_ms"]:
                state.write(record["log_ms"])
            yield state.read(), TaskContext.get().taskAttemptId()

    append_file(tmp_path, "setting_changes", [])
    append_events(tmp_path, "impression_log", list(range(count)), member_id=1)
    pauses = SideTable(
        frame({1: pause_ms}, "member_id bigint, pause_ms int"), ["member_id"]
    )
    settings = {
        HOT_KEY_ROWS_SETTING: "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        result_df = impression_frequency_cap(
            spark, str(tmp_path), None, Throttle(), {"pauses": pauses}
        )
    expected = [(ms, ms - ms % pause_ms) for ms in range(count)]
    assert rows_of(result_df.select("log_offset", "passed_ms")) == expected
    assert (
        max(row_count for _, row_count in rows_of(result_df.groupBy("task").count()))
        < count / 2
    )
