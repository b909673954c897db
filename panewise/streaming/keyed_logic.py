"""User-defined per-record processing with table lookups and per-key state.

Each key's records are processed in arrival order. A hot key's records are split into slices of
bounded size, and several slices run speculatively in parallel from the same state. Results are
accepted up to and including the first slice that updates the state; later slices are retried. This
distributes read-heavy hot keys across the cluster and bounds task size even for write-heavy ones.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise.operators.lookup import lookup
from panewise.operators.running import with_running_aggregates
from panewise.operators.sets import union_all
from panewise.operators.skew import detect_hot_keys, get_hot_key_threshold
from panewise.operators.user_code import RecordFunction, process_records
from panewise.session import materialize
from panewise.sinks.keyed_table import MaxByMerge
from panewise.sources.literals import literal_collection
from panewise.sources.logs import ARRIVAL_ORDER, ENVELOPE_SCHEMA, POSITION_COLUMNS
from panewise.streaming.steps import Step

_LAST_WRITE_WINS = MaxByMerge(["_key"], ARRIVAL_ORDER)
_WRITE_SCHEMA = f"_key string, _state string, {ENVELOPE_SCHEMA}"


class State:
    """The state for the current record's key. Holds any JSON-serializable value."""

    def __init__(self, text: str | None):
        self.text = text

    def read(self, default: Any = None) -> Any:
        return default if self.text is None else json.loads(self.text)

    def write(self, value: Any) -> None:
        self.text = json.dumps(value)


class KeyedLogic(Protocol):
    """Logic that may be rerun, so output and state updates must depend only on its arguments."""

    # DDL schema of the emitted tuples.
    emits: str

    def key(self) -> Column:
        """Return the state key. Equal keys share state; each null-key record gets its own."""

    def process(self, record: Mapping[str, Any], state: State) -> Iterable[tuple]:
        """Return the rows to emit. ``record`` maps each side table's name to its match or None."""


@dataclass(frozen=True)
class SideTable:
    """A lookup table that is unique on ``keys``, which must also be columns of the records."""

    rows: DataFrame
    keys: Sequence[str]


def process_keyed(
    step: Step,
    records_df: DataFrame,
    logic: KeyedLogic,
    side_tables: Mapping[str, SideTable],
) -> DataFrame:
    """Run ``logic`` for one step and return each emitted tuple prefixed by its record's columns."""
    keyed_state = step.keyed_state("logic", _LAST_WRITE_WINS)
    state_key = F.when(logic.key().isNotNull(), F.to_json(F.array(logic.key())))
    enriched_df = keyed_df = step.cache(records_df.withColumn("_key", state_key))
    for name, table in side_tables.items():
        lookup_df = table.rows.select(*table.keys, F.struct("*").alias(name))
        enriched_df = lookup(enriched_df, lookup_df, table.keys, probe=keyed_df)
    empty_updates_df = literal_collection(records_df.sparkSession, [], _WRITE_SCHEMA)
    state_df = keyed_state.with_recalled(empty_updates_df, keys_of=keyed_df)

    def get_state_updates(results_df: DataFrame) -> DataFrame:
        return results_df.filter("_state IS NOT NULL").select(empty_updates_df.columns)

    is_hot = detect_hot_keys(keyed_df.filter("_key IS NOT NULL"), ["_key"])
    non_hot_df = enriched_df if is_hot is None else enriched_df.filter(~is_hot)
    result_dfs = [
        step.cache(
            _apply_keyed_logic(
                non_hot_df.withColumn("_slice", F.lit(0)), state_df, logic
            )
        )
    ]
    if is_hot is not None:
        sliced_df = step.cache(_assign_slices(enriched_df.filter(is_hot)))
        state_df = state_df.filter(is_hot)
        start_slice = 0
        num_slices = 1
        last_slice = sliced_df.agg(F.max("_slice")).first()[0]
        while start_slice <= last_slice:
            selected_df = sliced_df.filter(
                F.col("_slice").between(start_slice, start_slice + num_slices - 1)
            )
            speculative_df = materialize(
                _apply_keyed_logic(selected_df, state_df, logic), "tried-slices"
            )
            first_update_slice = (
                speculative_df.filter("_state IS NOT NULL")
                .agg(F.min("_slice"))
                .first()[0]
            )
            num_accepted = (
                num_slices
                if first_update_slice is None
                else first_update_slice - start_slice + 1
            )
            result_dfs.append(
                speculative_df.filter(F.col("_slice") < start_slice + num_accepted)
            )
            if first_update_slice is not None:
                state_df = materialize(
                    _LAST_WRITE_WINS(
                        union_all([state_df, get_state_updates(result_dfs[-1])])
                    ),
                    "states",
                )
            start_slice = start_slice + num_accepted
            num_slices = 4 * num_accepted

    results_df = union_all(result_dfs)
    keyed_state.remember(get_state_updates(results_df))
    emitted_columns = StructType.fromDDL(logic.emits).names
    return results_df.filter("_state IS NULL").select(
        *records_df.columns, *emitted_columns
    )


def _assign_slices(df: DataFrame) -> DataFrame:
    numbered_df = with_running_aggregates(
        df, ["_key"], "log_ms", F.sum, {"_number": F.lit(1)}, ties=POSITION_COLUMNS
    )
    slice_size = get_hot_key_threshold(df.sparkSession)
    return numbered_df.withColumn(
        "_slice", F.expr(f"(_number - 1) div {slice_size}")
    ).drop("_number")


def _apply_keyed_logic(
    df: DataFrame, state_df: DataFrame, logic: KeyedLogic
) -> DataFrame:
    """Return the emitted rows, plus a row with ``_state`` set for each record that changed it."""
    group_key = F.concat_ws(
        " ", "_slice", F.coalesce("_key", F.concat_ws(" ", *POSITION_COLUMNS))
    )
    sorted_df = (
        lookup(df, state_df.selectExpr("_key", "_state AS _start"), ["_key"])
        .withColumn("_group", group_key)
        .repartition("_group")
        .sortWithinPartitions("_group", *ARRIVAL_ORDER)
    )
    processor = _OrderedProcessor(logic, len(StructType.fromDDL(logic.emits)))
    return process_records(
        sorted_df, processor, f"{logic.emits}, _state string", keep=df.columns
    )


class _OrderedProcessor(RecordFunction):
    def __init__(self, logic: KeyedLogic, width: int):
        self._logic = logic
        self._nothing = (None,) * width
        self._group, self._state = None, State(None)

    def process(self, record: Mapping[str, Any]) -> Iterator[tuple]:
        if record["_group"] != self._group or record["_key"] is None:
            self._group, self._state = record["_group"], State(record["_start"])
        previous_state = self._state.text
        for row in self._logic.process(record, self._state):
            yield *row, None
        if self._state.text != previous_state and record["_key"] is not None:
            yield *self._nothing, self._state.text
