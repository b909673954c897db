"""Storage layout and query lifecycle for streaming jobs."""

import json
import math
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panewise.paths import SharedPath
from panewise.session import default_settings, is_single_machine, new_work_folder
from panewise.sinks.outputs import Output
from panewise.streaming.monitor import QueryMonitor
from panewise.streaming.state_store import state_store_settings

StopCondition = Callable[[StreamingQuery], bool]

_POLL_SECONDS = 0.1

# A query copies the session config on startup and must not pick up another query's settings.
_QUERY_START_LOCK = threading.Lock()


class InputEndedError(RuntimeError):
    """Raised when new rows arrive after a job has finalized its results."""

    def __init__(self, folder: str):
        super().__init__(f"The input of {folder} has ended, but more rows came")


class RunInterruptedError(RuntimeError):
    """Raised when a ``BACKFILL`` or ``FINISH`` run stops early. Rerun it to complete the result."""

    def __init__(self, folder: str):
        super().__init__(f"The run in {folder} was stopped before the end of its input")


class Mode(Enum):
    """Execution mode of a run.

    * ``BACKFILL``: read the complete input as one batch, so its files may be in any order.
    * ``CATCH_UP``: process the available input and stop, leaving windows open for more data.
    * ``FINISH``: process the available input, then finalize all state. No more data is expected.
    * ``LIVE``: keep processing new input until stopped.
    """

    BACKFILL = "backfill"
    CATCH_UP = "catch-up"
    FINISH = "finish"
    LIVE = "live"


@dataclass(frozen=True)
class Run:
    """One run of a streaming job. A later run in the same ``folder`` resumes from its checkpoints.

    ``files_per_batch`` limits the size of micro-batches. ``disorder_ms`` is how far a row may lag
    the latest ``log_ms`` when it is read; see ``run_in_steps``. ``interval_seconds`` is the trigger
    interval of a live run. In any mode, setting ``stop`` ends the run immediately. ``seconds`` is a
    soft timeout: the current batch finishes first, so even a short run makes progress.

    ``topics`` maps log names to the addresses of topics to read instead of the logs' files.
    """

    spark: SparkSession
    folder: str
    mode: Mode = Mode.CATCH_UP
    files_per_batch: int | None = None
    disorder_ms: int = 0
    interval_seconds: float = 0
    seconds: float | None = None
    stop: threading.Event = field(default_factory=threading.Event)
    topics: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.mode is Mode.BACKFILL and self.files_per_batch:
            raise ValueError("A backfill reads its input as one batch")

    @classmethod
    def backfill(cls, spark: SparkSession) -> "Run":
        """Create a backfill run in a new subdirectory of the shared folder."""
        return cls(spark, new_work_folder(spark, "run"), Mode.BACKFILL)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, query_name: str) -> str:
        return self.path(f"checkpoints/{query_name}")

    def output(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def decide_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a value the job's state depends on, computed and saved as JSON on first use."""
        state_dir = SharedPath(self.spark, self.path("state"))
        file_name = f"{name}.json"
        if not (state_dir / file_name).exists():
            state_dir.record(file_name, json.dumps(compute_value()))
        return json.loads((state_dir / file_name).read_text())

    def claim(self, output: Output) -> Output:
        """Register this job as the only writer of an output outside the run's folder.

        Batch IDs are scoped to one checkpoint. A second job's IDs would collide with the existing
        ones, and its batches would be skipped as already written.
        """
        writer_id = self.decide_once("writer", lambda: uuid.uuid4().hex)
        if output.folder.record("_writer.txt", writer_id) != writer_id:
            raise ValueError(f"{output.folder} is written by another job")
        return output

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        name: str = "main",
        output_mode: str = "append",
    ) -> bool:
        """Call ``handler`` with each micro-batch and its ID, and return the result of ``execute``.

        After a failure, the last batch is replayed with the same rows and ID.
        """
        return self.execute(
            {name: stream.writeStream.outputMode(output_mode).foreachBatch(handler)}
        )

    def lead_with(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None], name: str
    ) -> dict[str, DataStreamWriter] | None:
        """Process the backlog of a stream that the job depends on.

        Returns the writers to run alongside the job: this stream's writer for a live run, otherwise
        an empty dict. Returns None if the run was stopped while catching up.
        """
        if self.mode is not Mode.LIVE:
            return {} if self.each_batch(stream, handler, name) else None
        if replace(self, mode=Mode.CATCH_UP).each_batch(stream, handler, name):
            return {name: stream.writeStream.foreachBatch(handler)}
        return None

    def to_files(
        self, stream: DataFrame, name: str, until: StopCondition | None = None
    ) -> DataFrame:
        """Append a stream to the named folder as Parquet exactly once, and read the folder back."""
        writer = stream.writeStream.format("parquet").option("path", self.path(name))
        self.execute({name: writer}, until)
        return self.spark.read.schema(stream.schema).parquet(self.path(name))

    def execute(
        self,
        writers: Mapping[str, DataStreamWriter],
        until: StopCondition | None = None,
    ) -> bool:
        """Run queries concurrently, each with a checkpoint named after it.

        Returns True if all queries reach the end of their input or satisfy ``until``, if given.
        On a stop request or timeout, returns False, or raises ``RunInterruptedError`` in
        ``BACKFILL`` and ``FINISH`` modes, which require a complete result. If one query fails, the
        others are stopped and its exception propagates.
        """
        deadline = time.monotonic() + (
            math.inf if self.seconds is None else self.seconds
        )
        # By default, listing a batch's files launches one task per file.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self._cores()
        }
        with default_settings(self.spark, listing_conf), ExitStack() as cleanup:
            monitors = []
            for name, writer in writers.items():
                query = self._start(
                    writer, name, self.mode is Mode.LIVE or until is not None
                )
                monitors.append(QueryMonitor(name, query))
                cleanup.callback(monitors[-1].stop)
            queries = [monitor.query for monitor in monitors]
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                for monitor in monitors:
                    monitor.log_if_due()
                if until and all(map(until, queries)):
                    return True
                timed_out = time.monotonic() >= deadline
                if (
                    self.stop.is_set()
                    or timed_out
                    and all([m.has_ended_batch() for m in monitors])
                ):
                    if self.mode in (Mode.BACKFILL, Mode.FINISH):
                        raise RunInterruptedError(self.folder)
                    return False
        return True

    def _start(
        self, writer: DataStreamWriter, name: str, keep_running: bool
    ) -> StreamingQuery:
        settings = state_store_settings(self.spark)
        if is_single_machine(self.spark):
            # Each shuffle partition has its own state store, so AQE cannot coalesce them.
            settings["spark.sql.shuffle.partitions"] = self._cores()
        if keep_running:
            writer = writer.trigger(
                processingTime=f"{self.interval_seconds:.3f} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
            # Skip no-data micro-batches: the next batch with data also evicts expired state.
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        with _QUERY_START_LOCK, default_settings(self.spark, settings):
            return writer.option("checkpointLocation", self.checkpoint(name)).start()

    def _cores(self) -> str:
        return str(self.spark.sparkContext.defaultParallelism)
