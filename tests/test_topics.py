"""Tests for jobs that read topics. Parquet files with Kafka source columns simulate a broker."""

import json
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from panewise.functions.time import DAY_MS
from panewise.plans import JOBS
from panewise.plans.page_views import topic_field_census, topic_to_daily_report
from panewise.plans.tables import read_table, stream_table
from panewise.sources.topics import as_topic_records
from panewise.streaming.runs import Run
from tests.comparing import assert_same_rows, records
from tests.test_decoding import expected_parse_result

LOGS_BY_JOB = {
    "keyed_log_decode": "wire_log",
    "typed_log_ingest": "wire_log",
    "timed_window_count": "message_log",
    "dedup_page_views": "page_view_log",
}


def to_kafka_records(log):
    return log.selectExpr(
        *(
            "binary(msg_key) AS key",
            "binary(msg_value) AS value",
            "log_partition AS partition",
        ),
        *("log_offset AS offset", "timestamp_millis(log_ms) AS timestamp"),
    )


@pytest.mark.parametrize("name", LOGS_BY_JOB)
def test_topic_source_matches_file_source(
    spark, awkward_dir, tmp_path, side_by_side, name
):
    def assert_sources_match(name: str) -> None:
        input_dir = f"{tmp_path}/{name}"
        log = read_table(spark, awkward_dir, LOGS_BY_JOB[name])
        if "msg_value" in log.columns:
            log, topic_records = log.withColumn(
                "event_ms", log.log_ms
            ), to_kafka_records(log)
        else:
            topic_records = as_topic_records(log)
        log.write.parquet(f"{input_dir}/{LOGS_BY_JOB[name]}.parquet")
        topic_records.write.parquet(f"{input_dir}/topic")
        run = replace(
            Run.backfill(spark), topics={LOGS_BY_JOB[name]: f"{input_dir}/topic"}
        )
        assert_same_rows(
            JOBS[name](spark, "nowhere", run), JOBS[name](spark, input_dir)
        )

    side_by_side(assert_sources_match)


def test_record_with_mismatched_schema_fails_job(spark, awkward_dir, tmp_path):
    to_kafka_records(read_table(spark, awkward_dir, "wire_log")).write.parquet(
        f"{tmp_path}/topic"
    )
    run = replace(Run.backfill(spark), topics={"metric_log": f"{tmp_path}/topic"})
    with pytest.raises(StreamingQueryException, match="Unreadable record .*log_offset"):
        run.to_files(stream_table(run, "nowhere", "metric_log"), "copy")


def test_daily_report_counts_valid_records_and_quarantines_invalid_records(
    spark, data_dir
):
    segments = {
        row["member_id"]: row["segment"] for row in records(data_dir, "member_profiles")
    }
    history_by_member = defaultdict(dict)
    groups = defaultdict(list)
    invalid_records = []
    for change in records(data_dir, "setting_changes"):
        name = None if change["is_delete"] else change["setting_name"]
        history_by_member[change["member_id"]][
            change["last_modified"], change["change_seq"]
        ] = name
    for row in records(data_dir, "wire_log"):
        status, view_id, event_ms, member_id, *_ = expected_parse_result(
            row["msg_value"]
        )
        if status != "ok" or abs(event_ms - row["log_ms"]) > DAY_MS:
            invalid_records.append(
                (row["log_partition"], row["log_offset"], row["msg_value"])
            )
            continue
        history = history_by_member[member_id]
        name = history.get(
            max(
                (version for version in history if version[0] <= event_ms), default=None
            )
        )
        key = event_ms // DAY_MS * DAY_MS, segments.get(member_id), name
        groups[key].append((view_id, member_id))

    run = Run.backfill(spark)
    assert_same_rows(
        topic_to_daily_report(spark, data_dir, run),
        [
            (*key, *(len(set(ids) - {None}) for ids in zip(*views)))
            for key, views in groups.items()
        ],
    )
    quarantine = run.output("quarantine").read()
    assert_same_rows(
        quarantine.select("log_partition", "log_offset", "msg_value"), invalid_records
    )


def test_field_profile_reports_every_json_path_and_type(spark, data_dir):
    def visit(path: str, value) -> set[tuple[str, str]]:
        if isinstance(value, dict):
            return {(path, "object")}.union(
                *(visit(f"{path}.{k}", v) for k, v in value.items())
            )
        if isinstance(value, list):
            return {(path, "array")}.union(
                *(visit(f"{path}[]", element) for element in value)
            )
        if type(value) is int and value in range(-(2**63), 2**63):
            return {(path, "integer")}
        type_names = {str: "string", bool: "boolean", int: "number", float: "number"}
        return {(path, type_names.get(type(value), "null"))}

    times_by_field = defaultdict(dict)
    for row in records(data_dir, "wire_log"):
        payload = row["msg_value"]
        is_unreadable = expected_parse_result(payload)[0] in (
            "empty",
            "bad_encoding",
            "bad_json",
        )
        for field in (
            [("$", "unreadable")] if is_unreadable else visit("$", json.loads(payload))
        ):
            times_by_field[field][row["log_partition"], row["log_offset"]] = row[
                "log_ms"
            ]
    assert_same_rows(
        topic_field_census(spark, data_dir),
        [
            (*field, len(times), min(times.values()), max(times.values()))
            for field, times in times_by_field.items()
        ],
    )
