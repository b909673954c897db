"""Parquet outputs with exactly-once batch writes.

Spark's file sink is exactly-once for one output per streaming query. A job that writes several
outputs from ``foreachBatch`` must make each write idempotent itself. Here each batch is staged in
a hidden directory and then renamed to ``batch=<id>``, so readers never see a partial batch, and
committed batches are skipped. Like Spark's checkpoints, this requires an atomic rename.

The result is standard partitioned Parquet that ``spark.read.parquet`` can read directly.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise.functions.hashing import partition_for
from panewise.operators.layout import cluster_for_write
from panewise.operators.skew import detect_hot_keys
from panewise.paths import OwnPath, SharedPath

_BATCH_PREFIX = "batch="
_SCHEMA_FILE = "_schema.json"
_PARTITIONING_FILE = "_partitioning.txt"
_METADATA_FILE = "_note.json"
_SUPERSEDED_FOLDER = "_superseded"


class NoBatchesError(FileNotFoundError):
    """Raised when an output or table is read before its first batch is committed."""


class _BatchFolders:
    """Base class for datasets stored as write-once subdirectories named by batch ID."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self._partition_by = partition_by
        self._own_batches: dict[int, OwnPath] = {}

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches, oldest first."""
        names = (name for name in self.folder.names() if name.startswith(_BATCH_PREFIX))
        ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def has_batch(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writes that do not get one from a stream."""
        return max(self.batch_ids(), default=-1) + 1

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        if not batch_ids:
            raise NoBatchesError(f"Nothing has been written to {self.folder} yet")
        return self._read(
            [f"{self.folder}/{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids]
        )

    def size(self, batch_id: int) -> int:
        """Return the size of a batch in bytes."""
        return self._batch(batch_id).size()

    def note(self, batch_id: int) -> Any:
        """Return the metadata stored with a batch."""
        return json.loads((self._batch(batch_id) / _METADATA_FILE).read_text())

    def discard_own(self, before: int, spared: Collection[int] = ()) -> None:
        """Delete older batches not in ``spared``, but only those written by this instance."""
        for batch_id in [
            i for i in self._own_batches if i < before and i not in spared
        ]:
            self._own_batches.pop(batch_id).remove()

    def _batch(self, batch_id: int) -> SharedPath:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = _parse_schema((self.folder / _SCHEMA_FILE).read_text())
        reader = self.spark.read.schema(schema).option("basePath", str(self.folder))
        return reader.parquet(*paths).drop("batch")

    def _record_layout(self, df: DataFrame) -> None:
        """Save the schema, which cannot be inferred from empty batches, and enforce it later."""
        expected = _parse_schema(self.folder.record(_SCHEMA_FILE, df.schema.json()))
        if _schema_signature(expected) != _schema_signature(df.schema):
            raise ValueError(
                f"{self.folder} holds {_schema_signature(expected)}, not {_schema_signature(df.schema)}"
            )

    def _stage(self, df: DataFrame, distinct_along: Sequence[str] = ()) -> OwnPath:
        self._record_layout(df)
        temp_dir = self.folder.new_draft()
        if self._partition_by:
            df = cluster_for_write(
                df, self._partition_by, distinct_along=distinct_along
            )
        df.write.parquet(str(temp_dir), partitionBy=self._partition_by)
        return temp_dir

    def _publish(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        target = self._batch(batch_id)
        if not target.exists():
            temp_dir = self._stage(df)
            if note is not None:
                temp_dir.write_new(_METADATA_FILE, json.dumps(note))
            self._own_batches[batch_id] = temp_dir.publish(target)


class Output(_BatchFolders):
    """An append-only output stream."""

    def append(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Append a batch, with ``note`` as optional JSON metadata. Idempotent per batch ID."""
        self._publish(df, batch_id, note)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batch_ids())


class KeyedOutput(Output):
    """An output stream that is hash-partitioned by key into a fixed number of partitions.

    A partition is an ``out_partition`` subdirectory, not a Spark task, so a hot key is still
    written by many tasks in parallel.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_partitions: int, key: str = "out_key"
    ):
        super().__init__(spark, path, partition_by="out_partition")
        self.partition = partition_for(key, num_partitions)
        self._partitioning = f"{num_partitions} partitions by {key}"

    def append(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        super().append(df.withColumn("out_partition", self.partition), batch_id, note)

    def _record_layout(self, df: DataFrame) -> None:
        expected = self.folder.record(_PARTITIONING_FILE, self._partitioning)
        if expected != self._partitioning:
            raise ValueError(f"{self.folder} has {expected}, not {self._partitioning}")
        super()._record_layout(df)


class PartitionedOutput(_BatchFolders):
    """An append-only output partitioned at the top level by a column, such as a date."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path, partition_by=partition_column)

    def append(
        self, df: DataFrame, batch_id: int, distinct_along: Sequence[str] = ()
    ) -> None:
        """Append a batch. A retry commits only the partitions that earlier attempts missed.

        With ``distinct_along``, identical rows are deduplicated; see ``cluster_for_write``.
        """
        if (
            distinct_along
            and (is_hot := detect_hot_keys(df, distinct_along)) is not None
        ):
            # Deduplicate hot keys map-side, as they have too many duplicates for a single task.
            df = df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())
        temp_dir = self._stage(df, distinct_along)
        for name in temp_dir.names():
            target = self.folder / f"{name}/{_BATCH_PREFIX}{batch_id}"
            if name.startswith(f"{self._partition_by}=") and not target.exists():
                (self.folder / name).make_folder()
                (temp_dir / name).rename(target)
        temp_dir.remove()

    def read(self) -> DataFrame:
        """Read the committed rows of all partitions."""
        return self._read([str(self.folder)])


class Snapshot(_BatchFolders):
    """A table that is overwritten in full. Any Parquet reader of the directory sees one version.

    The previous version moves to ``_superseded``, which readers ignore, and is kept for rollback.
    The table is briefly missing between that rename and the next, and stays missing if the job
    fails in between.
    """

    def replace(self, df: DataFrame) -> None:
        """Commit a new version. ``df`` may be derived from the current one."""
        temp_dir = self._stage(df)
        current_versions = self.batch_ids()
        superseded = _BatchFolders(self.spark, f"{self.folder}/{_SUPERSEDED_FOLDER}")
        for version in current_versions:
            superseded.folder.make_folder()
            self._batch(version).rename(superseded._batch(version))
        temp_dir.publish(self._batch(superseded.next_batch_id()))

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.read_batches(self.batch_ids()[-1:])


class VersionedTable(_BatchFolders):
    """A table with one snapshot per micro-batch, identified by ``batch`` in a plain Parquet read.

    Older versions are retained for retries and in-flight readers. ``keep`` limits how many of the
    versions written by this instance are retained.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        super().__init__(spark, path)
        self._keep = keep

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a new version. Idempotent per batch ID."""
        self._publish(df, batch_id)
        if len(self._own_batches) > self._keep:
            self.discard_own(before=sorted(self._own_batches)[-self._keep])

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.read_batches(self.batch_ids()[-1:])

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Read the version preceding a batch, even on a retry. Return None if there is none."""
        previous_ids = self.batch_ids(before=batch_id)
        return self.read_batches(previous_ids[-1:]) if previous_ids else None


def fan_out(
    df: DataFrame,
    batch_id: int,
    routes: Mapping[Output, Column],
    columns: Mapping[Output, Sequence[str]] | None = None,
) -> None:
    """Route each row of a batch to the first output whose condition matches; fail if none does.

    The batch is staged in a single pass, then each route's partition is moved into its output. A
    retry completes the moves without recomputing the rows, so the outputs stay consistent even if
    the rows come from non-deterministic remote calls.

    All outputs must be on the same file system. An output listed in ``columns`` exposes only those
    columns; the others are null in its files.
    """
    outputs = list(routes)
    if all(output.has_batch(batch_id) for output in outputs):
        return
    output_cols = [(columns or {}).get(output, df.columns) for output in outputs]
    is_keyed = [isinstance(output, KeyedOutput) for output in outputs]

    def mask_by_route(name: str) -> Column:
        route_ids = [
            route_id for route_id, names in enumerate(output_cols) if name in names
        ]
        return F.when(F.col("_route").isin(route_ids), F.col(name))

    route_exprs = [F.when(condition, i) for i, condition in enumerate(routes.values())]
    masked_cols = [
        name for name in df.columns if not all(name in names for names in output_cols)
    ]
    df = df.withColumn(
        "_route", F.coalesce(*route_exprs, F.raise_error("A row fits no output"))
    )
    df = df.withColumns({name: mask_by_route(name) for name in masked_cols})
    partition_cols = ["_route"]
    if any(is_keyed):
        partition_cols.append("out_partition")
        partitions = [
            out.partition if keyed else F.lit(0)
            for out, keyed in zip(outputs, is_keyed)
        ]
        df = df.withColumn("out_partition", F.get(F.array(*partitions), "_route"))
        df = cluster_for_write(df, *partition_cols)
    for output, names, keyed in zip(outputs, output_cols, is_keyed):
        output._record_layout(df.select(*names, *partition_cols[1:] if keyed else ()))

    staging_dir = outputs[0].folder / f"_staged-{batch_id}"
    created_dir = None
    if not staging_dir.exists():
        temp_dir = outputs[0].folder.new_draft()
        df.write.parquet(str(temp_dir), partitionBy=partition_cols)
        created_dir = temp_dir.publish(staging_dir)
    for route_id, output in enumerate(outputs):
        if not output.has_batch(batch_id):
            route_dir = staging_dir / f"_route={route_id}"
            if any(is_keyed) and not is_keyed[route_id]:
                route_dir = route_dir / "out_partition=0"
            route_dir.make_folder()
            route_dir.rename(output._batch(batch_id))
    if created_dir:
        created_dir.remove()


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def _schema_signature(schema: StructType) -> list[str]:
    return sorted(column.simpleString() for column in schema)
