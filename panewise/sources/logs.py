"""Streaming readers for partitioned logs.

All log records share the same envelope columns: ``log_partition`` and ``log_offset`` identify a
record's position, and ``log_ms`` is its ingestion time. Delivery is at-least-once, so the same
position may appear more than once as an exact duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panewise.functions.text import decode_utf8, is_invalid_utf8
from panewise.paths import SharedPath
from panewise.sources.files import file_stream_reader

ENVELOPE_SCHEMA = "log_offset bigint, log_partition int, log_ms bigint"
POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("log_ms", *POSITION_COLUMNS)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or landing directory from its earliest record.

    The directory may be another job's output. Partition directory names such as ``batch=7`` are
    ignored unless a partition column found at startup is part of ``schema``.
    """
    target_schema = StructType.fromDDL(schema)
    source = SharedPath(spark, path)
    reader = file_stream_reader(spark, files_per_batch).schema(target_schema)
    if source.is_file():
        # The file source rejects a single file path but accepts a glob that matches only that file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    elif _discover_partition_columns(source).isdisjoint(target_schema.names):
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path).select(target_schema.names)


def _discover_partition_columns(path: SharedPath) -> set[str]:
    name = next((name for name in path.names() if "=" in name), None)
    return (
        {name.partition("=")[0], *_discover_partition_columns(path / name)}
        if name
        else set()
    )


def drop_envelope(df: DataFrame) -> DataFrame:
    """Drop the transport metadata and keep the key and payload."""
    return df.drop(*ARRIVAL_ORDER)


def decode_text_pairs(df: DataFrame) -> DataFrame:
    """Decode raw records to ``key_text`` and ``value_text``; ``damaged`` flags invalid UTF-8."""
    return df.select(
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
        (is_invalid_utf8("msg_key") | is_invalid_utf8("msg_value")).alias("damaged"),
    )
