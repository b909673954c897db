"""Ready-made jobs over the logs and tables of a membership site, grouped by subject.

Each job takes a session and the folder with the tables, and returns its result. A streaming job
also takes a ``Run``; without one it backfills, in a new part of the shared folder. Beside most
jobs lies a ``.sql`` file that states the same result in DuckDB's dialect, for the tests.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from panewise.plans import (
    audits,
    members,
    messages,
    metrics,
    page_views,
    promotions,
    settings,
    text,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(subject, name)
    for subject in (
        audits,
        members,
        messages,
        metrics,
        page_views,
        promotions,
        settings,
        text,
    )
    for name in subject.__all__
}


def sql_definition(job: Job) -> str | None:
    """The SQL that states a job's result, or None if the result is not fixed exactly."""
    subject = job.__module__.rpartition(".")[0]
    file = files(subject) / f"{job.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
