"""Schemas and readers for the site's logs and tables.

Each is stored as ``<name>.parquet`` (a file or folder) in a single data directory. ``bigint``
timestamps are epoch milliseconds: ``event_ms`` is the event time according to the producer's
clock, and ``log_ms`` is the time the record arrived in the log.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from panewise.functions.time import DAY_MS, is_within
from panewise.operators.dedup import first_per_key
from panewise.sources.logs import (
    ARRIVAL_ORDER,
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    stream_parquet,
)
from panewise.sources.topics import as_log_rows, stream_topic
from panewise.streaming.runs import Run

_MESSAGE_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, event_ms bigint, msg_key string, msg_value string"
)

SCHEMAS = {
    "page_view_log": (
        f"view_id bigint, {ENVELOPE_SCHEMA}, event_ms bigint, msg_key string, member_id bigint, "
        "page_id bigint, prev_view_id bigint, query_string string, "
        "device struct<platform: string, app_version: int>, experiments array<string>, load_ms int"
    ),
    "impression_log": (
        f"impression_id bigint, {ENVELOPE_SCHEMA}, event_ms bigint, member_id bigint, "
        "view_id bigint, campaign string, slot int, is_test boolean"
    ),
    "action_log": (
        f"action_id bigint, {ENVELOPE_SCHEMA}, event_ms bigint, member_id bigint, "
        "impression_id bigint, kind string"
    ),
    "message_log": _MESSAGE_SCHEMA,
    "mirror_log": _MESSAGE_SCHEMA,
    "metric_log": f"{ENVELOPE_SCHEMA}, event_ms bigint, metric_key string, reading int",
    "wire_log": f"{ENVELOPE_SCHEMA}, msg_key binary, msg_value binary",
    "setting_changes": (
        "change_seq bigint, log_ms bigint, member_id bigint, last_modified bigint, "
        "is_delete boolean, setting_name string"
    ),
    "settings_dump": "member_id bigint, last_modified bigint, setting_name string",
    "member_profiles": (
        "member_id bigint, display_name string, segment string, joined_at timestamp, "
        "merged_into bigint, prefs map<string, string>, about string"
    ),
    "page_catalog": "page_id bigint, section string, title string, page_state string",
    "text_files": "file_id bigint, landed_at timestamp, body string",
}

# Key column of each keyed log.
KEY_COLUMNS = {
    "page_view_log": "msg_key",
    "message_log": "msg_key",
    "metric_log": "metric_key",
}

# Maximum clock skew. A larger gap between event time and arrival time indicates a faulty clock.
MAX_SKEW_MS = DAY_MS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    run: Run, data_dir: str, name: str, like: str | None = None
) -> DataFrame:
    """Read a table as a stream, using its declared schema or that of the table named by ``like``.

    If the run has a topic configured for the table, read the topic instead of the table's files.
    """
    schema = SCHEMAS[like or name]
    if name in run.topics:
        return as_log_rows(
            stream_topic(run.spark, run.topics[name], run.files_per_batch), schema
        )
    return stream_parquet(
        run.spark, table_path(data_dir, name), schema, run.files_per_batch
    )


def has_plausible_time() -> Column:
    return is_within("event_ms", "log_ms", MAX_SKEW_MS)


def deduplicate_by_offset(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select the log position and the given columns, deduplicating redelivered records."""
    return log_df.select(*POSITION_COLUMNS, *columns).distinct()


def deduplicate_by_id(log_df: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Return the ID and given columns of the first arrival per ID; later duplicates may differ."""
    records = log_df.select(id_col, *ARRIVAL_ORDER, *columns)
    return first_per_key(records, [id_col], ARRIVAL_ORDER).select(id_col, *columns)
