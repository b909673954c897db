"""Tests for the outputs that jobs write in addition to their returned results."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from panewise.functions.time import DAY_MS
from panewise.plans import sql_definition
from panewise.plans.members import remote_table_snapshot
from panewise.plans.messages import (
    hash_repartition_relay,
    late_record_side_output,
    log_compaction,
    mirror_bag_diff,
    prefix_messages,
    relays,
)
from panewise.plans.messages.relays import RelayConfig, mark_messages, run_relay
from panewise.plans.metrics import keyed_max_and_mean
from panewise.plans.page_views import (
    async_rest_enrich,
    dedup_page_views,
    hourly_counts_daily_merge,
    ingest,
    page_view_archive,
    page_view_forward_task,
)
from panewise.plans.page_views.hourly_counts import HourlyCounts
from panewise.plans.promotions import (
    envelope_router,
    literal_weights_score,
    rekey_copartition,
    shared_input_two_joins,
)
from panewise.plans.promotions.routing import ROUTE_PARTITIONS
from panewise.plans.settings import (
    page_view_settings_strict,
    settings_bootstrap_merge,
    settings_table_upsert,
)
from panewise.plans.settings.table import open_settings_table
from panewise.plans.tables import read_table, stream_table, table_path
from panewise.sinks.kafka import KafkaOutput
from panewise.sinks.outputs import Snapshot
from panewise.streaming.runs import Mode, Run
from tests.comparing import assert_same_rows, records, rows_of, run_sql
from tests.landing import append_file, append_events


@pytest.fixture
def run(spark):
    return Run.backfill(spark)


def get_used_partitions(run: Run, output_name: str) -> list[int]:
    partitions_df = run.output(output_name).read().select("out_partition").distinct()
    return [partition for (partition,) in rows_of(partitions_df)]


def test_max_and_mean_are_written_to_separate_outputs(spark, tmp_path):
    pairs = [("a", 1), ("a", 1), ("a", 4), ("b", 1), ("b", 13)]
    append_file(
        tmp_path, "metric_log", [{"metric_key": key, "reading": n} for key, n in pairs]
    )
    keyed_max_and_mean(spark, str(tmp_path), str(tmp_path))
    max_df, mean_df = (
        Snapshot(spark, f"{tmp_path}/{name}").read() for name in ("max", "mean")
    )
    assert rows_of(max_df) == [(13,)]
    assert rows_of(mean_df.select("metric_key", "mean_reading")) == [
        ("a", 2.0),
        ("b", 7.0),
    ]


def test_mark_messages_matches_in_batch_and_streaming(spark, awkward_dir):
    batch_df = mark_messages(read_table(spark, awkward_dir, "message_log"))
    assert_same_rows(prefix_messages(spark, awkward_dir), batch_df)


def test_relay_routes_null_values_to_rejected_output(spark, awkward_dir, run):
    hash_repartition_relay(spark, awkward_dir, run)
    messages_df = read_table(spark, awkward_dir, "message_log")
    assert_same_rows(
        run.output("rejected").read(), messages_df.filter("msg_value IS NULL")
    )


def test_live_relay_timeout_defaults_to_ten_minutes(
    spark, awkward_dir, run, monkeypatch
):
    hash_repartition_relay(spark, awkward_dir, run)
    timeouts = []
    monkeypatch.setattr(
        Run, "execute", lambda self, writers: timeouts.append(self.seconds)
    )
    for mode, seconds in [(Mode.LIVE, None), (Mode.LIVE, 5), (Mode.FINISH, None)]:
        hash_repartition_relay(
            spark, awkward_dir, replace(run, mode=mode, seconds=seconds)
        )
    assert timeouts == [600, 5, None]


def test_relay_rejects_output_owned_by_another_job(spark, awkward_dir, run):
    config = RelayConfig(
        "copy", "1", table_path(awkward_dir, "message_log"), run.path("out")
    )
    run_relay(run, config)
    with pytest.raises(ValueError, match="another job"):
        run_relay(run, replace(config, job_id="2"))


def test_kafka_relay_keys_messages_by_value_hash(spark, tmp_path, run, monkeypatch):
    # No broker is available, so stub the source with a raw byte log and the sink with a list.
    append_events(tmp_path, "wire_log", [1], msg_value=b"hello")
    sent = []
    monkeypatch.setattr(
        relays, "stream_kafka", lambda *_: stream_table(run, tmp_path, "wire_log")
    )
    monkeypatch.setattr(
        KafkaOutput,
        "append",
        lambda self, df, _: sent.extend(rows_of(self.records(df))),
    )
    run_relay(
        run, RelayConfig("copy", "1", "kafka://a.invalid/in", "kafka://a.invalid/out")
    )
    assert sent == [(b"2", b"hello")]


def test_main_and_side_outputs_together_preserve_all_messages(spark, awkward_dir, run):
    late_record_side_output(spark, awkward_dir, run)
    messages_df = read_table(spark, awkward_dir, "message_log")
    combined_df = run.output("accepted").read().union(run.output("too-late").read())
    assert_same_rows(combined_df.select(messages_df.columns), messages_df)


@pytest.mark.parametrize(
    ("copied", "verdict"), [([1, 2], (True, 0, 0)), ([1], (False, 1, 0))]
)
def test_mirror_diff_writes_reconciliation_result(spark, tmp_path, copied, verdict):
    append_events(tmp_path, "message_log", [1, 2])
    append_events(tmp_path, "mirror_log", copied)
    mirror_bag_diff(spark, str(tmp_path), str(tmp_path))
    assert rows_of(Snapshot(spark, f"{tmp_path}/verdict").read()) == [verdict]


def test_archive_preserves_full_records(spark, awkward_dir, run):
    page_view_archive(spark, awkward_dir, run)
    views_df = read_table(spark, awkward_dir, "page_view_log")
    archived_df = spark.read.parquet(run.path("archive"))
    assert_same_rows(archived_df.select(views_df.columns), views_df.distinct())


def test_archive_drops_only_exact_duplicates(spark, tmp_path):
    view = {
        "view_id": 1,
        "log_partition": 0,
        "log_offset": 0,
        "log_ms": 5,
        "event_ms": 5,
    }
    views = [
        view,
        view | {"log_offset": 1},
        view | {"experiments": []},
        view | {"experiments": [None]},
        view | {"log_partition": None, "log_offset": None, "view_id": 2},
        view | {"log_partition": None, "log_offset": None, "view_id": None},
        view | {"event_ms": None, "view_id": None},
    ]
    for _ in range(2):
        append_file(tmp_path, "page_view_log", views)
    assert rows_of(page_view_archive(spark, str(tmp_path))) == [
        ("1970-01-01", 6, 2, 5, 5),
        ("quarantine", 1, 0, None, None),
    ]


@pytest.mark.parametrize("mode", [Mode.BACKFILL, Mode.FINISH])
def test_deduplication_is_idempotent(spark, awkward_dir, tmp_path, mode):
    first_run, second_run = (
        Run(spark, f"{tmp_path}/{name}", mode) for name in ("first", "second")
    )
    dedup_page_views(spark, awkward_dir, first_run)
    (tmp_path / "page_view_log.parquet").symlink_to(first_run.path("first-copies"))
    dedup_page_views(spark, str(tmp_path), second_run)
    assert_same_rows(
        second_run.output("first-copies").read(),
        first_run.output("first-copies").read(),
    )


def test_log_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    compacted_df = log_compaction(
        spark, awkward_dir, table_path(str(tmp_path), "message_log")
    )
    assert_same_rows(log_compaction(spark, str(tmp_path)), compacted_df)


def test_key_deleted_between_compactions_stays_deleted(spark, tmp_path):
    append_events(tmp_path, "message_log", [0], msg_key="kept", msg_value="x")
    for timestamp_ms, value in enumerate(["y", None], 1):
        append_events(
            tmp_path, "message_log", [timestamp_ms], msg_key="deleted", msg_value=value
        )
        log_compaction(
            spark, str(tmp_path), table_path(f"{tmp_path}/next", "message_log")
        )
    assert rows_of(log_compaction(spark, f"{tmp_path}/next").select("msg_key")) == [
        ("kept",)
    ]
    assert prefix_messages(spark, f"{tmp_path}/next").count() == 1


def test_profile_snapshot_overwrites_previous_snapshot(spark, awkward_dir, tmp_path):
    for _ in range(2):
        remote_table_snapshot(spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == len(
        records(awkward_dir, "member_profiles")
    )


def test_partitioned_log_can_be_streamed(spark, awkward_dir, tmp_path):
    compacted_df = log_compaction(
        spark, awkward_dir, table_path(str(tmp_path), "message_log")
    )
    assert_same_rows(prefix_messages(spark, str(tmp_path)), mark_messages(compacted_df))


def test_forwarding_fails_if_a_record_is_dropped(spark, awkward_dir, monkeypatch):
    class LossyForward(ingest.Forward):
        def process(self, record):
            return super().process(record) if record["msg_key"] else ()

    monkeypatch.setattr(ingest, "Forward", LossyForward)
    with pytest.raises(StreamingQueryException, match="Expected rows are missing"):
        page_view_forward_task(spark, awkward_dir)


def test_failed_request_raises_unless_failures_are_recorded(spark, awkward_dir, run):
    with pytest.raises(StreamingQueryException, match="gives no answer"):
        async_rest_enrich(spark, awkward_dir, run, record_failures=False)
    failed_df = async_rest_enrich(spark, awkward_dir, run).filter("outcome = 'failed'")
    assert run.output("failed").read().count() == failed_df.count() > 0


def test_lookup_miss_raises_with_its_key_when_quarantine_is_disabled(spark, tmp_path):
    append_file(tmp_path, "setting_changes", [])
    append_events(tmp_path, "page_view_log", [0], view_id=1, msg_key="77")
    with pytest.raises(
        StreamingQueryException, match='"msg_key":"77","outcome":"unknown"'
    ):
        page_view_settings_strict(spark, str(tmp_path), quarantine=False)


def test_bootstrap_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        settings_bootstrap_merge(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert_same_rows(
        open_settings_table(spark, str(tmp_path))
        .read()
        .select("member_id", "setting_name"),
        first_df.filter("effect NOT IN ('deleted', 'absent')").select(
            "member_id", "setting_name"
        ),
    )


def test_bootstrapped_table_accepts_streaming_upserts(spark, tmp_path):
    def make_change(member_id: int) -> dict:
        return {
            "member_id": member_id,
            "last_modified": 1,
            "change_seq": 1,
            "is_delete": False,
        }

    append_file(tmp_path, "settings_dump", [make_change(1)])
    append_file(tmp_path, "setting_changes", [make_change(2)])
    settings_bootstrap_merge(spark, str(tmp_path), f"{tmp_path}/job")
    append_file(tmp_path, "setting_changes", [make_change(3)])
    settings_df = settings_table_upsert(
        spark, str(tmp_path), Run(spark, f"{tmp_path}/job")
    )
    assert rows_of(settings_df.select("member_key")) == [("1",), ("2",), ("3",)]


def test_partially_merged_day_is_completed_on_next_run(spark, tmp_path):
    for timestamps in ([-1, 0], [1, DAY_MS]):
        append_events(tmp_path, "page_view_log", timestamps, event_ms=0)
        counts_df = hourly_counts_daily_merge(
            spark, str(tmp_path), f"{tmp_path}/counts"
        )
    assert rows_of(counts_df) == [(0, None, 4, 3)]


def test_repeated_daily_runs_do_not_double_count(spark, awkward_dir, tmp_path):
    views_df = read_table(spark, awkward_dir, "page_view_log")
    for day in (-3, -2, -2):
        HourlyCounts(spark, str(tmp_path)).merge_day(views_df, day * DAY_MS)
    assert_same_rows(
        hourly_counts_daily_merge(spark, awkward_dir, str(tmp_path)),
        run_sql(sql_definition(hourly_counts_daily_merge), awkward_dir),
    )


def test_empty_weights_produce_no_scores(spark, awkward_dir):
    assert literal_weights_score(spark, awkward_dir, []).isEmpty()


def test_each_join_uses_its_own_partition_count(spark, sample_dir, run):
    shared_input_two_joins(spark, sample_dir, run)
    assert get_used_partitions(run, "views") == list(range(8))
    assert get_used_partitions(run, "actions") == list(range(16))


def test_each_route_uses_its_own_partition_count(spark, sample_dir, run):
    envelope_router(spark, sample_dir, run)
    for output_name, num_partitions in ROUTE_PARTITIONS.items():
        assert get_used_partitions(run, output_name) == list(range(num_partitions))


def test_rekeyed_streams_are_complete_and_copartitioned(spark, data_dir):
    actual = rows_of(rekey_copartition(spark, data_dir))
    expected = [
        (
            f"{kind}s",
            row[f"{kind}_id"],
            None if row["member_id"] is None else str(row["member_id"]),
        )
        for kind in ("impression", "action")
        for row in records(data_dir, f"{kind}_log")
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    key_partitions = {
        (key, partition) for _, _, key, partition in actual if key is not None
    }
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for *_, partition in actual} <= set(range(64))
