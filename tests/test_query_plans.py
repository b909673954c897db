"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from panewise.operators.dedup import first_per_key, last_per_key
from panewise.plans import JOBS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def shuffled_columns(plan: str) -> list[list[str]]:
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE)
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "event_time_assignment": 0,
        "experiment_exposures": 0,
        "profile_pref_entries": 0,
        "record_expressions": 0,
        "tagged_union": 0,
        "mirror_missing_pairs": 1,
        "page_view_settings_asof": 1,
        # Only the store is shuffled, to count entries per key.
        "store_lookup": 1,
        "word_frequencies": 1,
        "member_cogroup": 2,
        "mirror_copy_delay": 2,
        "action_last_view": 3,
    }.items(),
)
def test_job_stays_in_jvm_with_expected_shuffle_count(
    spark, sample_dir, plan_of, name, expected
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert shuffles(plan) == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "dedup_page_views": 1,
        "hash_repartition_relay": 1,
        "page_view_archive": 1,
        "page_view_settings_on_arrival": 1,
        "running_high_marks": 1,
        "settings_table_upsert": 1,
    }.items(),
)
def test_micro_batch_stays_in_jvm_with_expected_shuffle_count(
    spark, awkward_dir, plan_of, monkeypatch, name, expected
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    JOBS[name](spark, awkward_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", "".join(plans)
    )
    assert sum(map(shuffles, plans)) == expected


def test_partition_audit_shuffles_offsets_as_bitmaps(
    spark, awkward_dir, plan_of, monkeypatch
):
    df_class = type(spark.range(0))
    plans, original_collect = [], df_class.collect

    def explain_and_collect(df):
        plans.append(plan_of(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", explain_and_collect)
    JOBS["log_partition_audit"](spark, awkward_dir).collect()
    # Expected columns: log, partition, bitmap word index, and the word's row count and bits.
    assert len(shuffled_columns(plans[0])[0]) == 5


def test_unused_columns_and_nested_fields_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(
        JOBS["record_expressions"](spark, sample_dir, {"p": "tmp.device.platform"})
    )
    assert "ReadSchema: struct<device:struct<platform:string>>" in plan


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(kind,click)" in plan_of(
        JOBS["campaign_click_rates"](spark, sample_dir)
    )


def test_large_table_is_not_broadcast(spark, sample_dir, plan_of, as_if_large):
    assert "Broadcast" not in plan_of(JOBS["store_lookup"](spark, sample_dir))


@pytest.mark.parametrize("pick", [first_per_key, last_per_key])
def test_rows_are_partially_deduplicated_before_shuffle(spark, plan_of, pick):
    plan = plan_of(
        pick(spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"])
    )
    assert "row_number(), 1, Partial" in plan
