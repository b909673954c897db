"""Outputs and tables remain consistent when batches are retried or interrupted."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panewise.paths import SharedPath
from panewise.session import WorkTables, materialize, session_settings
from panewise.sinks.kafka import KafkaOutput
from panewise.sinks.keyed_table import SumMerge, MaxByMerge, KeyedTable
from panewise.sinks.outputs import (
    PartitionedOutput,
    KeyedOutput,
    Output,
    Snapshot,
    VersionedTable,
    fan_out,
)
from panewise.sinks.text_files import write_text_files
from panewise.sources.kafka import KafkaTopic, from_kafka_columns
from tests.comparing import rows_of


def test_append_is_idempotent_per_batch_id(spark, frame, tmp_path):
    output = Output(spark, str(tmp_path))
    for batch_id, value in [(0, 1), (0, 2), (1, 3)]:
        output.append(frame([value], "n int"), batch_id)
    assert rows_of(output.read()) == [(1,), (3,)]
    assert rows_of(spark.read.parquet(str(tmp_path))) == [(1, 0), (3, 1)]


def test_failed_batch_is_not_visible_to_readers(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.append(spark.range(1), 0)
    with pytest.raises(PySparkException):
        output.append(spark.range(8).filter("id < 7 OR raise_error('failed')"), 1)
    assert rows_of(output.read()) == [(0,)]


def test_key_partitioning_is_consistent_across_batches_and_outputs(
    spark, frame, tmp_path
):
    keys_df = frame([str(number) for number in range(40)], "out_key string")
    first, second = (KeyedOutput(spark, str(tmp_path / name), 4) for name in "ab")
    first.append(keys_df, 0)
    first.append(keys_df.repartition(3), 1)
    second.append(keys_df.limit(0), 0)
    second.append(keys_df, 1)
    assignments = set(rows_of(first.read().union(second.read())))
    assert len(assignments) == 40 and {partition for _, partition in assignments} == {
        0,
        1,
        2,
        3,
    }


def test_output_rejects_schema_or_partition_count_mismatch(spark, frame, tmp_path):
    keys_df = frame(["a"], "out_key string")
    KeyedOutput(spark, str(tmp_path), 4).append(keys_df, 0)
    with pytest.raises(ValueError, match="has 4 partitions"):
        KeyedOutput(spark, str(tmp_path), 5).append(keys_df, 1)
    with pytest.raises(ValueError, match="extra"):
        KeyedOutput(spark, str(tmp_path), 4).append(
            keys_df.withColumn("extra", F.lit(1)), 1
        )


def test_fan_out_retry_completes_partial_commit_from_first_attempt(
    spark, frame, tmp_path, monkeypatch
):
    odd, even, unused = (
        Output(spark, str(tmp_path / name)) for name in ("odd", "even", "unused")
    )
    routes = {odd: F.col("n") % 2 == 1, even: F.col("n") % 2 == 0, unused: F.lit(False)}
    original_rename = SharedPath.rename

    def fail_on_even_commit(path, target):
        if str(target).endswith("even/batch=0"):
            raise OSError("stopped")
        original_rename(path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedPath, "rename", fail_on_even_commit)
        fan_out(frame([1, 2], "n int"), 0, routes)
    fan_out(frame([7, 8], "n int"), 0, routes)
    assert [rows_of(output.read()) for output in routes] == [[(1,)], [(2,)], []]


def test_fan_out_fails_when_row_matches_no_route(spark, frame, tmp_path):
    with pytest.raises(PySparkException, match="fits no output"):
        fan_out(
            frame([1, None], "n int"), 0, {Output(spark, str(tmp_path)): F.col("n") > 0}
        )


def test_partitioned_output_retry_writes_only_missing_partitions(
    spark, frame, tmp_path
):
    output = PartitionedOutput(spark, str(tmp_path), "day")
    df = frame([(1, "2024-03-04"), (2, "2024-03-05")], "n int, day string")
    output.append(df.limit(1), 0)
    output.append(df, 0)
    assert rows_of(output.read()) == rows_of(df)


def test_partitioned_output_balances_files_despite_skewed_duplicates(
    spark, tmp_path, as_if_large
):
    output = PartitionedOutput(spark, str(tmp_path), "day")
    df = spark.range(6000).selectExpr(
        "if(id < 2000, id % 1000, 0) AS n", "'2024-03-04' AS day"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        output.append(df, 0, distinct_along=["n"])
    assert rows_of(output.read()) == rows_of(df.distinct())
    rows_per_file_df = output.read().groupBy(F.input_file_name()).count()
    assert max(count for _, count in rows_of(rows_per_file_df)) < 700


def test_writer_prunes_only_its_own_old_versions(spark, frame, tmp_path):
    VersionedTable(spark, str(tmp_path)).add(frame([0], "n int"), 0)
    table = VersionedTable(spark, str(tmp_path), keep=2)
    for batch_id in range(1, 5):
        table.add(frame([batch_id], "n int"), batch_id)
    assert table.batch_ids() == [0, 3, 4] and rows_of(table.read()) == [(4,)]


def test_cleanup_removes_only_work_tables_created_in_scope(spark, work_left):
    materialize(spark.range(1), "before")
    with WorkTables() as work_tables:
        df = materialize(spark.range(2), "inside")
    result_df = materialize(df, "after")
    work_tables.remove()
    assert work_left() == ["after", "before"]
    assert rows_of(result_df) == [(0,), (1,)]


def test_snapshot_readers_see_a_single_version(spark, frame, tmp_path):
    Snapshot(spark, str(tmp_path)).replace(frame([1], "n int"))
    for _ in range(2):
        snapshot = Snapshot(spark, str(tmp_path))
        snapshot.replace(snapshot.read().selectExpr("2 * n AS n"))
    assert rows_of(spark.read.parquet(str(tmp_path))) == [(4, 2)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/_superseded/batch=1")) == [(2,)]


def test_compacting_small_batches_does_not_rewrite_large_layer(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SumMerge(["key"], ["n"]), rewrite_every=4)
    table.upsert(
        spark.range(200_000).selectExpr("id AS key", "1L AS n"), is_merged=True
    )
    for key in range(43):
        table.upsert(frame({key: 1}, "key bigint, n bigint"), is_merged=True)
    layers = Output(spark, f"{tmp_path}/full")
    assert [i for i in layers.batch_ids() if layers.size(i) > 100_000] == [3]
    assert len(layers.batch_ids()) <= 5
    assert rows_of(table.read().groupBy("n").count()) == [(1, 199_957), (2, 43)]


def test_tombstone_survives_compaction_and_stale_updates(
    spark, frame, tmp_path, any_size
):
    merge = MaxByMerge(["key"], ["version"])
    table = KeyedTable(
        spark, str(tmp_path), merge, F.col("name").isNotNull(), rewrite_every=2
    )
    changes = [
        ("a", 1, "x"),
        ("a", 3, None),
        (None, 1, "y"),
        ("a", 2, "z"),
        (None, 2, "w"),
    ]
    for change in changes:
        table.upsert(frame([change], "key string, version int, name string"))
    assert rows_of(table.read()) == [(None, 2, "w")]
    assert rows_of(table.stored(before=3)) == [(None, 1, "y"), ("a", 3, None)]
    assert rows_of(table.stored(only=frame([None], "key string"))) == [(None, 2, "w")]


def test_sum_upsert_is_idempotent_and_drops_zero_totals(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SumMerge(["key"], ["n"]), rewrite_every=2)
    batches = [{"a": 1, "b": 1}, {"a": -1, "b": 1}, {"b": 5}]
    for batch_id in (0, 1, 0, 2, 2, 1):
        table.upsert(frame(batches[batch_id], "key string, n bigint"), batch_id)
    assert rows_of(table.read()) == [("b", 7)]


def test_keyed_table_feed_prunes_old_batches(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SumMerge(["key"], ["n"]), rewrite_every=2)
    for batch_id in range(11):
        table.feed(frame({"a": 1}, "key string, n bigint"), batch_id)
    assert rows_of(table.read()) == [("a", 11)]
    assert rows_of(table.stored(before=10)) == [("a", 10)]
    assert table.batch_ids() == list(range(3, 11))
    with pytest.raises(ValueError, match="older"):
        table.feed(frame({"a": 1}, "key string, n bigint"), 0)


def test_write_text_files_rejects_path_traversal(frame, tmp_path):
    files_df = frame({"../outside": "text"}, "name string, body string")
    with pytest.raises(PySparkException, match="Not a plain file name"):
        write_text_files(files_df, str(tmp_path / "inbox"), "name", "body")


def test_kafka_url_is_parsed_into_connector_options():
    # The broker hostnames are placeholders.
    topic = KafkaTopic.parse(
        "kafka://a.invalid:9092,b.invalid:9092/views?maxOffsetsPerTrigger=9"
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "subscribe": "views",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.writer_options()["topic"] == "views"
    assert KafkaTopic.parse("hdfs://cluster/views") is None
    with pytest.raises(ValueError):
        KafkaTopic.parse("kafka://a.invalid:9092")


def test_kafka_columns_map_to_and_from_log_envelope(spark):
    kafka_df = spark.sql(
        "SELECT X'6b' AS key, X'76' AS value, 'views' AS topic, 3 AS partition, 8L AS offset, "
        "timestamp_millis(5) AS timestamp"
    )
    log_df = from_kafka_columns(kafka_df)
    assert rows_of(log_df) == [(8, 3, 5, b"k", b"v")]
    output = KafkaOutput(KafkaTopic("", ""), "msg_value")
    assert rows_of(output.records(log_df.withColumn("out_key", F.lit("-9")))) == [
        (b"-9", b"v")
    ]
