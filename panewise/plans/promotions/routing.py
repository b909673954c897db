"""Route impressions and actions to keyed outputs."""

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.sets import union_all, union_labelled
from panewise.operators.user_code import RecordFunction
from panewise.plans.tables import stream_table
from panewise.sinks.outputs import KeyedOutput
from panewise.sources.logs import POSITION_COLUMNS
from panewise.streaming.runs import Run
from panewise.streaming.tasks import Send, run_task

# Destination outputs for each action kind, and the partition count of each output.
ROUTES = {
    "click": ("engagement", "billing"),
    "like": ("engagement",),
    "share": ("engagement",),
    "hide": ("moderation",),
    "report": ("moderation",),
    "ping": (),
}
ROUTE_PARTITIONS = {"engagement": 8, "billing": 4, "moderation": 2, "unrouted": 1}


class RouteByKind(RecordFunction):
    """Routes actions by kind, keyed by member ID. Unknown kinds go to ``unrouted``."""

    def process(self, record: Mapping[str, Any]) -> Iterator[Send]:
        member_id = record["member_id"]
        for output_name in ROUTES.get(record["kind"], ("unrouted",)):
            yield Send(output_name, None if member_id is None else str(member_id))


def envelope_router(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    handler: RecordFunction | None = None,
    partitions: Mapping[str, int] = ROUTE_PARTITIONS,
) -> DataFrame:
    """Route the action stream through a handler and return the messages from all outputs."""
    run = run or Run.backfill(spark)
    outputs = {
        name: KeyedOutput(spark, run.path(name), n) for name, n in partitions.items()
    }
    run_task(
        run,
        stream_table(run, data_dir, "action_log"),
        handler or RouteByKind(),
        outputs,
    )
    messages = union_all(output.read() for output in outputs.values())
    return messages.select(
        "output_name", "out_key", "action_id", "kind", *POSITION_COLUMNS
    )


def rekey_copartition(
    spark: SparkSession, data_dir: str, run: Run | None = None, partitions: int = 64
) -> DataFrame:
    """Re-key impressions and actions by member ID and return each record's output partition.

    The two outputs are co-partitioned by member, so they can be joined partition by partition.
    """
    run = run or Run.backfill(spark)
    sources = {"impressions": "impression_log", "actions": "action_log"}
    outputs = {name: KeyedOutput(spark, run.path(name), partitions) for name in sources}
    writers = {
        name: stream_table(run, data_dir, table)
        .withColumn("out_key", F.col("member_id").cast("string"))
        .writeStream.foreachBatch(outputs[name].append)
        for name, table in sources.items()
    }
    run.execute(writers)
    output_df = union_labelled(
        {name: output.read() for name, output in outputs.items()}, "stream_name"
    )
    record_id = F.coalesce("action_id", "impression_id").alias("record_id")
    return output_df.select("stream_name", record_id, "out_key", "out_partition")
