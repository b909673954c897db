"""Page view ingestion: decoding, parsing, deduplication, archiving and forwarding."""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise.functions.time import format_utc_date
from panewise.operators.sets import require_contains, union_all
from panewise.operators.user_code import RecordFunction
from panewise.plans.tables import has_plausible_time, stream_table
from panewise.sinks.outputs import PartitionedOutput, KeyedOutput
from panewise.sources.logs import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    decode_text_pairs,
    drop_envelope,
)
from panewise.streaming.ingest import ingest_records
from panewise.streaming.keyed import first_copies
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, append_steps, run_in_steps
from panewise.streaming.tasks import Send, run_task

WIRE_RECORD_SCHEMA = (
    "view_id bigint NOT NULL, event_ms bigint NOT NULL, member_id bigint, page_id bigint, "
    "search string"
)


def keyed_log_decode(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Decode raw log keys and values as text, replacing and flagging invalid bytes."""
    run = run or Run.backfill(spark)
    return run.to_files(
        decode_text_pairs(stream_table(run, data_dir, "wire_log")), "decoded"
    )


def typed_log_ingest(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Parse the raw log into a typed table, quarantining invalid records with a failure reason.

    Quarantined records retain their original bytes, so they can be repaired and replayed.
    """
    run = run or Run.backfill(spark)
    typed_output = run.output("page-views")
    quarantine = run.output("quarantine")
    schema = StructType.fromDDL(WIRE_RECORD_SCHEMA)
    ingest = partial(
        ingest_records, schema=schema, typed=typed_output, quarantine=quarantine
    )
    run_in_steps(run, [stream_table(run, data_dir, "wire_log")], ingest)
    return union_all([typed_output.read(), quarantine.read()]).select(
        *POSITION_COLUMNS, "status", *schema.names
    )


def dedup_page_views(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Deduplicate by ``view_id``, keeping the first record however late its duplicates arrive."""
    run = run or Run.backfill(spark)
    views = stream_table(run, data_dir, "page_view_log")
    deduplicated = append_steps(
        run, "first-copies", [views], partial(first_copies, key="view_id")
    )
    return deduplicated.select(
        "view_id", *POSITION_COLUMNS, "event_ms", "member_id", "load_ms"
    )


def page_view_archive(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Archive each record once, partitioned by event date, and return per-partition statistics.

    Records with implausible event times go to ``quarantine`` to avoid spurious date partitions.
    """
    run = run or Run.backfill(spark)
    archive = PartitionedOutput(spark, run.path("archive"), "folder")
    partition = F.when(has_plausible_time(), format_utc_date("event_ms")).otherwise(
        "quarantine"
    )

    def archive_batch(step: Step, views: DataFrame) -> None:
        views_with_partition = views.withColumn("folder", partition)
        archive.append(views_with_partition, step.number, distinct_along=ARRIVAL_ORDER)

    run_in_steps(run, [stream_table(run, data_dir, "page_view_log")], archive_batch)
    return (
        archive.read()
        .groupBy("folder")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("view_id").alias("views"),
            F.min("event_ms").alias("first_event_ms"),
            F.max("event_ms").alias("last_event_ms"),
        )
    )


class Forward(RecordFunction):
    """A task that forwards every message to a single output, preserving its key."""

    def __init__(self, output_name: str):
        self._output_name = output_name

    def process(self, record: Mapping[str, Any]) -> Iterator[Send]:
        yield Send(self._output_name, record["msg_key"])


def page_view_forward_task(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    input_name: str = "page_view_log",
    output_name: str = "forwarded-views",
    partitions: int = 8,
) -> DataFrame:
    """Forward page views with a per-message task.

    A batch fails if any of its key-value pairs are missing from the output.
    """
    run = run or Run.backfill(spark)
    output = KeyedOutput(spark, run.path(output_name), partitions)

    def with_message_key(output_df: DataFrame) -> DataFrame:
        return output_df.withColumn("msg_key", F.col("out_key"))

    def validate(messages: DataFrame, batch_id: int) -> None:
        require_contains(
            drop_envelope(messages), with_message_key(output.read_batches([batch_id]))
        )

    views = stream_table(run, data_dir, input_name, like="page_view_log")
    run_task(
        run, views, Forward(output_name), {output_name: output}, after_batch=validate
    )
    return with_message_key(output.read()).select(
        "msg_key",
        "view_id",
        "event_ms",
        "member_id",
        "page_id",
        "query_string",
        "device.platform",
        F.array_size("experiments").alias("experiment_count"),
    )
