"""Helpers for Spark sessions, temporary config overrides and the shared working directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panewise.paths import OwnPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths written by ``materialize``, tracked for this thread's innermost ``WorkTables`` context.
_WRITTEN_PATHS: ContextVar[list[OwnPath]] = ContextVar("written")


def build_session(
    name: str = "panewise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``session_settings``, but apply only the settings not already set on the session."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, defaults)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory when none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panewise-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. The files persist unless removed through ``WorkTables``.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, prefix)
    df.write.parquet(path)
    _WRITTEN_PATHS.get([]).append(OwnPath(spark, path))
    return spark.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tracks only the tables that ``materialize`` writes inside this object's ``with`` block."""

    def __init__(self):
        self._paths: list[OwnPath] = []

    def __enter__(self) -> "WorkTables":
        self._token = _WRITTEN_PATHS.set(self._paths)
        return self

    def __exit__(self, *_: object) -> None:
        _WRITTEN_PATHS.reset(self._token)

    def remove(self) -> None:
        """Delete the tracked tables. Any results derived from them must already be written."""
        while self._paths:
            self._paths.pop().remove()
