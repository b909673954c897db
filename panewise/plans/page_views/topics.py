"""Publishing, consuming and profiling page view topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from panewise.functions.text import decode_utf8
from panewise.functions.time import DAY_MS, floor_to_window
from panewise.operators.layout import cached
from panewise.operators.lookup import lookup
from panewise.operators.sets import union_all
from panewise.operators.time_joins import join_as_of
from panewise.plans.page_views.ingest import WIRE_RECORD_SCHEMA
from panewise.plans.settings.table import VERSION_COLUMNS, field_unless_deleted
from panewise.plans.tables import (
    deduplicate_by_offset,
    has_plausible_time,
    read_table,
    stream_table,
)
from panewise.sinks.keyed_table import SumMerge, MaxByMerge, KeyedTable
from panewise.sinks.outputs import Output, fan_out
from panewise.sources.json_records import OK, json_field_types, parse_json_record
from panewise.sources.logs import POSITION_COLUMNS
from panewise.sources.topics import as_topic_records, stream_topic
from panewise.streaming.ingest import ingest_records
from panewise.streaming.runs import Run
from panewise.streaming.steps import run_in_steps

_REPORT_KEYS = ["day_ms", "segment", "setting_name"]


def nested_view_schema() -> StructType:
    """Return the full page view schema, with non-nullable device platform and experiment items."""
    return StructType.fromDDL(
        "view_id bigint, event_ms bigint, member_id bigint, page_id bigint, prev_view_id bigint, "
        "query_string string, load_ms int, "
        "device struct<platform: string NOT NULL, app_version: int>"
    ).add("experiments", ArrayType(StringType(), containsNull=False))


def nested_topic_round_trip(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    topic: str = "",
    schema: StructType | None = None,
) -> DataFrame:
    """Publish page views as JSON, then consume them as typed records.

    Invalid records are quarantined with their error. ``topic`` is the directory for published
    messages and defaults to one owned by the job.
    """
    run = run or Run.backfill(spark)
    topic_output = run.claim(Output(spark, topic or run.path("topic")))
    typed_output = run.output("page-views")
    quarantine = run.output("quarantine")
    ingest = partial(
        ingest_records,
        schema=schema or nested_view_schema(),
        typed=typed_output,
        quarantine=quarantine,
    )
    views = as_topic_records(stream_table(run, data_dir, "page_view_log"))
    if (producer := run.lead_with(views, topic_output.append, "publish")) is not None:
        run_in_steps(
            run,
            [stream_topic(spark, str(topic_output.folder))],
            ingest,
            beside=producer,
        )
    return union_all([typed_output.read(), quarantine.read()]).select(
        *POSITION_COLUMNS,
        decode_utf8("msg_key").alias("msg_key"),
        *(
            "fault",
            "view_id",
            "event_ms",
            "query_string",
            "device.platform",
            "device.app_version",
        ),
        F.array_size("experiments").alias("experiment_count"),
        F.array_join("experiments", ",").alias("experiment_list"),
    )


def topic_to_daily_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Incrementally count distinct views and members per day, segment and setting.

    Raw records that fail to parse or have an implausible event time are quarantined with their
    original bytes. Each batch counts only IDs not yet seen in their group, so duplicate and
    out-of-order records are safe.
    """
    run = run or Run.backfill(spark)
    valid_output = run.output("page-views")
    quarantine = run.output("quarantine")
    dedup_keys = ["id", "is_member", *_REPORT_KEYS]
    seen_ids = KeyedTable(
        spark, run.path("state/counted"), MaxByMerge(dedup_keys, ["id"])
    )
    report = KeyedTable(
        spark, run.path("report"), SumMerge(_REPORT_KEYS, ["views", "members"])
    )

    def update_report(records: DataFrame, batch_id: int) -> None:
        _validate_and_route(records, batch_id, valid_output, quarantine)
        entries = _report_entries(
            spark, data_dir, valid_output.read_batches([batch_id])
        )
        with cached(entries.select(dedup_keys).distinct()) as new_ids:
            if seen_ids.batch_ids(before=batch_id):
                new_ids = new_ids.subtract(
                    seen_ids.stored(batch_id, only=new_ids).select(dedup_keys)
                )
            is_member = F.col("is_member").cast("bigint")
            report.upsert(
                new_ids.withColumns({"views": 1 - is_member, "members": is_member}),
                batch_id,
            )
            seen_ids.upsert(new_ids, batch_id, is_merged=True)

    run.each_batch(stream_table(run, data_dir, "wire_log"), update_report)
    return report.read()


def _validate_and_route(
    records: DataFrame, batch_id: int, valid_output: Output, quarantine: Output
) -> None:
    schema = StructType.fromDDL(WIRE_RECORD_SCHEMA)
    status = F.col("status")
    final_status = F.when(
        (status == OK) & ~has_plausible_time(), "implausible_time"
    ).otherwise(status)
    validated = (
        records.withColumn("record", parse_json_record("msg_value", schema))
        .select(*records.columns, "record.*")
        .withColumn("status", final_status)
    )
    columns = {
        valid_output: [*POSITION_COLUMNS, *schema.names],
        quarantine: [*records.columns, "status", "fault"],
    }
    fan_out(
        validated,
        batch_id,
        {valid_output: status == OK, quarantine: status != OK},
        columns,
    )


def _report_entries(spark: SparkSession, data_dir: str, views: DataFrame) -> DataFrame:
    """Unpivot non-null view and member IDs into an ``id`` column alongside the report keys."""
    views = views.select("view_id", "member_id", "event_ms")
    changes = read_table(spark, data_dir, "setting_changes")
    segments = read_table(spark, data_dir, "member_profiles").select(
        "member_id", "segment"
    )
    views_with_settings = join_as_of(
        views, changes, "member_id", "event_ms", "last_modified", VERSION_COLUMNS
    )
    ids = F.stack(F.lit(2), F.lit(False), "view_id", F.lit(True), "member_id")
    return (
        lookup(views_with_settings, segments, ["member_id"], probe=views)
        .select(
            floor_to_window("event_ms", DAY_MS).alias("day_ms"),
            "segment",
            field_unless_deleted(F.col("version"), "setting_name").alias(
                "setting_name"
            ),
            ids.alias("is_member", "id"),
        )
        .filter("id IS NOT NULL")
    )


def topic_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log: record count and first and last arrival time per field path and type.

    Use it to see which fields a schema must declare and when a producer's schema drift began.
    """
    records = deduplicate_by_offset(
        read_table(spark, data_dir, "wire_log"), "log_ms", "msg_value"
    )
    return (
        records.select("log_ms", F.inline_outer(json_field_types("msg_value")))
        .groupBy("field_path", "value_type")
        .agg(
            F.count("*").alias("records"),
            F.min("log_ms").alias("first_log_ms"),
            F.max("log_ms").alias("last_log_ms"),
        )
    )
