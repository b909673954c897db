"""Test materialization and ranking of intermediate DataFrames."""

import pytest
from pyspark.sql import functions as F

from panewise.llm.frames import ranked, stored, materialize_with_metric
from panewise.session import session_settings
from tests.comparing import rows_of


@pytest.fixture(autouse=True)
def many_partitions(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, settings):
        yield


def test_ranks_are_dense_across_partitions_and_small_table_writes_one_file(spark):
    df = stored(spark.range(100).selectExpr("-3 * id AS value").distinct(), "values")
    assert len(df.inputFiles()) == 1
    assert rows_of(ranked(df, "value")) == [
        (3 * rank - 297, rank) for rank in range(100)
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_materialize_with_metric_counts_rows_including_empty_input(spark, count):
    df = (
        spark.range(9)
        .groupBy(F.col("id") % 5)
        .min("id")
        .filter(F.col("min(id)") < count)
    )
    assert materialize_with_metric(df, "groups", F.count("*"))[1] == count
