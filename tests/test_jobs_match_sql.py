"""Test that every deterministic job returns the same result as its SQL definition."""

import pytest

from panewise.plans import JOBS, sql_definition
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_definition(job)]
)
def test_job_matches_its_sql(spark, data_dir, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)
    )
