"""Per-message tasks: a user-defined handler routes full message envelopes to named outputs."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.operators.layout import ensure_parallelism
from panewise.operators.lookup import require
from panewise.operators.user_code import RecordFunction, process_records
from panewise.sinks.outputs import KeyedOutput, fan_out
from panewise.streaming.runs import Run


class Send(NamedTuple):
    """A request to send the current envelope to an output, with a key and an optional value."""

    output_name: str
    out_key: str | None
    out_value: str | None = None


_SEND_SCHEMA = "output_name string, out_key string, out_value string"


def run_task(
    run: Run,
    envelopes: DataFrame,
    task: RecordFunction,
    outputs: Mapping[str, KeyedOutput],
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Pass each envelope in a stream to a task whose ``process`` method yields ``Send`` tuples.

    Sending to a name missing from ``outputs`` fails the job. ``after_batch`` is called with each
    input batch once all its outputs are written; if it raises, the batch is not committed.
    """
    output_col = F.col("output_name")
    routes = {
        output: output_col == output_name for output_name, output in outputs.items()
    }

    def process_batch(df: DataFrame, batch_id: int) -> None:
        routed_df = process_records(
            ensure_parallelism(df), task, _SEND_SCHEMA, keep=df.columns
        )
        valid_df = require(
            routed_df,
            output_col.isin(*outputs),
            "No output is bound for",
            ["output_name"],
        )
        fan_out(valid_df, batch_id, routes)
        if after_batch:
            after_batch(df, batch_id)

    run.each_batch(envelopes, process_batch)
