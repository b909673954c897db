"""Upserts into a keyed table stored as plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.dedup import last_per_key
from panewise.operators.lookup import filter_by_keys
from panewise.operators.sets import union_all
from panewise.sinks.outputs import Output

# Number of compacted table versions that a long-running writer retains, along with the upserts
# between them, for in-flight readers.
_RETAINED_COMPACTIONS = 4

# A layer is compacted once its size is at most this multiple of all newer data.
_LAYER_RATIO = 2


@dataclass(frozen=True)
class MaxByMerge:
    """Merge strategy that keeps the row with the greatest ``order`` values for each key."""

    keys: Sequence[str]
    order: Sequence[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, self.order)


@dataclass(frozen=True)
class SumMerge:
    """Merge strategy that sums ``amounts`` by key and drops keys whose sums are all zero."""

    keys: Sequence[str]
    amounts: Sequence[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        sums = df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.amounts]
        )
        return sums.filter(" OR ".join(f"`{name}` != 0" for name in self.amounts))


class KeyedTable:
    """A merge-on-read table with one row per key, updated in batches.

    An upsert writes only the affected keys, so its cost scales with the batch, not the table.
    Every ``rewrite_every`` upserts are compacted into a layer sorted by key. Compaction includes an
    older layer only if it is not much larger, which keeps the layer count low without rewriting a
    large table for small batches. Reads apply ``merge`` to the layers and any later upserts.

    ``visible`` is a read filter that hides internal rows, such as tombstones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MaxByMerge | SumMerge,
        visible: Column | None = None,
        rewrite_every: int = 16,
    ):
        self._merge = merge
        self._visible = visible
        self._rewrite_every = rewrite_every
        self._upserts = Output(spark, f"{path}/upserts")
        self._layers = Output(spark, f"{path}/full")

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of the applied batches, oldest first."""
        return self._upserts.batch_ids(before)

    def has_batch(self, batch_id: int) -> bool:
        return self._upserts.has_batch(batch_id)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, is_merged: bool = False
    ) -> None:
        """Upsert a batch atomically. Idempotent per batch ID.

        Set ``is_merged`` to skip a shuffle when ``df`` already has one row per key.
        """
        if batch_id is None:
            batch_id = self._upserts.next_batch_id()
        if self.has_batch(batch_id):
            return
        layers, upserts = self._parts()
        if layers and batch_id < layers[-1]:
            raise ValueError(
                f"Batch {batch_id} is older than the table's version {layers[-1]}"
            )
        self._upserts.append(df if is_merged else self._merge(df), batch_id)
        if len(upserts) + 1 >= self._rewrite_every:
            self._fold(layers, sorted([*upserts, batch_id]))

    def feed(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a streaming micro-batch, even if the table previously had other writers.

        The stream's batch IDs could collide with existing ones, so they are used only when the
        merge is not idempotent. Otherwise the table assigns the next ID itself.
        """
        self.upsert(df, None if isinstance(self._merge, MaxByMerge) else batch_id)

    def read(self) -> DataFrame:
        """Return the table's visible rows."""
        df = self.stored()
        return df if self._visible is None else df.filter(self._visible)

    def stored(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored rows, including hidden ones.

        ``before`` reads the table as it was before that batch, which makes retries deterministic.
        ``only`` is a DataFrame of keys to filter by before merging.
        """
        layers, upserts = self._parts(before)
        df = self._read(layers, upserts)
        if only is not None:
            df = filter_by_keys(df, only, self._merge.keys)
        return df if len(layers) + len(upserts) == 1 else self._merge(df)

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the active layers and of the uncompacted upserts, oldest first.

        A layer's ID is that of the last upsert it contains.
        """
        latest = self._layers.batch_ids(before)[-1:]
        layers = [*self._layers.note(latest[0]), *latest] if latest else []
        return layers, [
            i for i in self.batch_ids(before) if not layers or i > layers[-1]
        ]

    def _read(self, layers: list[int], upserts: list[int]) -> DataFrame:
        dfs = [self._layers.read_batches(layers)] if layers else []
        if upserts or not layers:
            dfs.append(self._upserts.read_batches(upserts))
        return union_all(dfs)

    def _fold(self, layers: list[int], upserts: list[int]) -> None:
        size = sum(map(self._upserts.size, upserts))
        layers_to_compact = []
        while (
            layers
            and (layer_size := self._layers.size(layers[-1])) <= _LAYER_RATIO * size
        ):
            layers_to_compact.append(layers.pop())
            size += layer_size
        keys = self._merge.keys
        compacted_df = self._merge(
            self._read(layers_to_compact, upserts).repartitionByRange(*keys)
        )
        self._layers.append(
            compacted_df.sortWithinPartitions(*keys), upserts[-1], note=layers
        )

        compaction_ids = self._layers.batch_ids()
        if len(compaction_ids) >= _RETAINED_COMPACTIONS:
            cutoff_id = compaction_ids[-_RETAINED_COMPACTIONS]
            self._layers.discard_own(
                before=cutoff_id, spared=self._layers.note(cutoff_id)
            )
            self._upserts.discard_own(before=cutoff_id)
