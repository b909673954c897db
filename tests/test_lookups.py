"""Tests for table, key-value store and database lookups, and for link traversal."""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panewise.operators.chains import follow_links
from panewise.operators.lookup import lookup, lookup_in_each
from panewise.operators.remote import lookup_in_store
from panewise.operators.time_joins import join_as_of
from panewise.plans.members import remote_table_snapshot
from panewise.plans.page_views import store_lookup
from panewise.plans.tables import SCHEMAS, stream_table, table_path
from panewise.sources.databases import JdbcDatabase
from panewise.sources.stores import ParquetStoreClient, StoreConfig
from panewise.streaming.runs import Run
from tests.comparing import assert_same_rows, records, rows_of


@pytest.fixture
def look_up(frame, any_size):
    df = frame([1] * 5 + [2, None], "key int")
    lookup_df = frame({1: "x", 3: "y", None: "z"}, "key int, name string")
    return partial(lookup, df, lookup_df, ["key"])


def test_missing_key_returns_null(look_up):
    assert rows_of(look_up()) == [(None, None), *[(1, "x")] * 5, (2, None)]


def test_on_missing_drop_removes_unmatched_rows(look_up):
    assert rows_of(look_up(on_missing="drop")) == [(1, "x")] * 5


def test_on_missing_error_reports_missing_key(look_up):
    with pytest.raises(PySparkException, match='No entry for {"key":(2|null)}'):
        look_up(on_missing="error").collect()


def test_small_input_prefilters_large_lookup_tables_by_key(spark, frame):
    odd_df = spark.range(1, 4_000_000, 2)
    low_df = spark.range(2_000_000)
    tables = [
        odd_df.withColumn("odd", F.lit(True)),
        low_df.withColumn("low", F.lit(True)),
    ]
    result_df = lookup_in_each(
        frame([1, 2, 3_000_001, None], "id bigint"), tables, ["id"]
    )
    assert rows_of(result_df) == [
        (None, None, None),
        (1, True, True),
        (2, None, True),
        (3_000_001, True, None),
    ]


def test_as_of_join_returns_version_effective_at_row_timestamp(frame, any_size):
    views_df = frame(
        [(1, 500), (1, 2000), (1, 3000), (2, 2000)], "member int, ms bigint"
    )
    changes_df = frame(
        [(1, 1000, "old"), (1, 3000, "new")], "member int, since bigint, name string"
    )
    joined_df = join_as_of(
        views_df, changes_df, "member", "ms", "since", ["since", "name"]
    )
    assert rows_of(joined_df.select("member", "ms", "version.name")) == [
        (1, 500, None),
        (1, 2000, "old"),
        (1, 3000, "new"),
        (2, 2000, None),
    ]


def test_store_client_is_created_once_and_queried_once_per_key(frame, tmp_path):
    class RecordingClient:
        def __init__(self, config):
            self.journal = Path(config.options["journal"]).open("a")
            self.journal.write("open ")

        def get(self, key):
            self.journal.write(f"{key} ")
            return {1: "x"}.get(key)

        def close(self):
            self.journal.write("close")
            self.journal.close()

    journal_path = tmp_path / "journal"
    config = StoreConfig(
        "k int, v string", "k", "v", options={"journal": str(journal_path)}
    )
    pairs_df = frame(
        [(1, "a"), (2, "b"), (1, "c"), (None, "d")], "key int, value string"
    )
    assert rows_of(lookup_in_store(pairs_df.coalesce(1), config, RecordingClient)) == [
        (None, {"input": "d", "stored": None}),
        (1, {"input": "a", "stored": "x"}),
        (1, {"input": "c", "stored": "x"}),
        (2, {"input": "b", "stored": None}),
    ]
    assert journal_path.read_text() == "open 1 2 close"


def test_point_lookup_matches_join(spark, data_dir):
    point_lookup_df = store_lookup(spark, data_dir, connect=ParquetStoreClient)
    assert_same_rows(point_lookup_df, store_lookup(spark, data_dir))


@pytest.mark.parametrize("connect", [None, ParquetStoreClient])
def test_store_lookup_accepts_streaming_input(spark, awkward_dir, any_size, connect):
    run = Run.backfill(spark)
    options = {"path": table_path(awkward_dir, "member_profiles")}
    config = StoreConfig(
        SCHEMAS["member_profiles"], "member_id", "display_name", options=options
    )
    views_df = stream_table(run, awkward_dir, "page_view_log")
    pairs_df = views_df.selectExpr("member_id AS key", "view_id AS value")
    result_df = run.to_files(lookup_in_store(pairs_df, config, connect), "found")
    assert rows_of(result_df.select("key", "value.*")) == rows_of(
        store_lookup(spark, awkward_dir)
    )


def test_store_client_supports_single_and_batch_gets(awkward_dir):
    options = {"path": table_path(awkward_dir, "page_catalog")}
    client = ParquetStoreClient(StoreConfig("", "page_id", "title", options=options))
    titles = {
        page["page_id"]: page["title"] for page in records(awkward_dir, "page_catalog")
    }
    keys = [*titles, 999, None]
    assert (
        client.get_many(keys)
        == list(map(client.get, keys))
        == list(map(titles.get, keys))
    )


@pytest.mark.parametrize("connect", [None, ParquetStoreClient])
def test_store_lookup_fails_and_reports_duplicate_key(frame, tmp_path, connect):
    schema = "id int, name string"
    path = f"{tmp_path}/store"
    frame([(77, "a"), (77, "b")], schema).write.parquet(path)
    config = StoreConfig(schema, "id", "name", options={"path": path})
    with pytest.raises(PySparkException, match="several entries for .*77"):
        lookup_in_store(
            frame([(77, 1)], "key int, value int"), config, connect
        ).collect()


def test_jdbc_snapshot_copies_each_row_once_and_overwrites_on_rerun(
    spark, frame, tmp_path
):
    # Derby ships with Spark and runs embedded in its JVM.
    url = "jdbc:derby:memory:profiles;create=true"
    schema = "MEMBER_ID bigint, DISPLAY_NAME string, SEGMENT string, ABOUT string, JOINED_AT timestamp"
    joined_at = datetime(1970, 1, 2, tzinfo=UTC)

    def insert_and_snapshot(ids):
        profiles_df = frame([(i, "é", None, "", joined_at) for i in ids], schema)
        profiles_df.coalesce(1).write.jdbc(url, "site.profiles", "append")
        database = JdbcDatabase(url, "site", connections=4)
        return rows_of(
            remote_table_snapshot(spark, "", str(tmp_path), database, "profiles")
        )

    def build_expected_rows(ids):
        return rows_of((str(i), "é", None, "", 86_400_000) for i in ids)

    skewed_ids = [-5, 1, 2, 3, 2**60]
    assert insert_and_snapshot(skewed_ids) == build_expected_rows(skewed_ids)
    assert insert_and_snapshot([9]) == build_expected_rows([*skewed_ids, 9])


def test_jdbc_read_balances_skewed_keys_across_connections(spark, frame):
    url = "jdbc:derby:memory:uneven;create=true"
    ids = [-(2**50), *range(500), *range(10**9, 10**9 + 298), 2**62]
    frame(ids, "ID bigint").coalesce(1).write.jdbc(url, "site.ids")
    df = JdbcDatabase(url, "site", connections=8).read(
        spark, "ids", "id bigint", key="id"
    )
    assert rows_of(df) == [(i,) for i in ids]
    partition_sizes = [
        size for _, size in rows_of(df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) <= 8 and max(partition_sizes) < 200


def test_follow_links_resolves_long_chains_and_returns_null_for_cycles(frame):
    links = {node: node - 1 for node in range(1, 300)} | {0: None, 400: 999}
    links |= {500: 500, 600: 601, 601: 602, 602: 600, 603: 600}
    resolved_df = follow_links(frame(links, "id int, link int"), "id", "link")
    assert rows_of(resolved_df.selectExpr("id", "end.id AS end", "hops")) == [
        *[(node, 0, node) for node in range(300)],
        (400, 400, 0),
        *[(node, None, None) for node in (500, 600, 601, 602, 603)],
    ]
