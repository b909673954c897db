"""The README lists every job, and its Python snippets run as written."""

import re
from pathlib import Path

import pytest

from panewise.plans import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
SNIPPETS = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


@pytest.mark.parametrize("snippet", SNIPPETS, ids=range(len(SNIPPETS)))
def test_snippet_runs(spark, awkward_dir, tmp_path, snippet):
    exec(snippet, {"spark": spark, "data_dir": awkward_dir, "work": tmp_path})


def test_every_job_is_listed():
    listed_jobs = re.findall(
        r"^\| `(\w+)`", README.partition("## The jobs")[2], re.MULTILINE
    )
    assert sorted(listed_jobs) == sorted(JOBS)
