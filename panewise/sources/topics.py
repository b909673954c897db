"""Topic readers by URI, and conversion between binary topic records and log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from panewise.functions.text import decode_utf8
from panewise.operators.lookup import require
from panewise.sources.json_records import OK, parse_json_record
from panewise.sources.kafka import KafkaTopic, from_kafka_columns, stream_kafka
from panewise.sources.logs import ARRIVAL_ORDER, POSITION_COLUMNS, stream_parquet

# The columns of Spark's Kafka source that make up a record.
_KAFKA_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def stream_topic(
    spark: SparkSession, uri: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a topic from the beginning as the envelope plus binary ``msg_key`` and ``msg_value``.

    ``uri`` is either ``kafka://SERVERS/TOPIC`` or a Parquet directory with the schema of Spark's
    Kafka source, such as a topic dump or a substitute for running without a broker.
    """
    if topic := KafkaTopic.parse(uri):
        return stream_kafka(spark, topic)
    return from_kafka_columns(
        stream_parquet(spark, uri, _KAFKA_SCHEMA, files_per_batch)
    )


def as_topic_records(log_df: DataFrame) -> DataFrame:
    """Convert log rows to Kafka records, serializing all but the envelope and key as JSON."""
    payload = F.struct(*log_df.drop(*ARRIVAL_ORDER, "msg_key").columns)
    return log_df.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        F.col("log_partition").alias("partition"),
        F.col("log_offset").alias("offset"),
        F.timestamp_millis("log_ms").alias("timestamp"),
    )


def as_log_rows(df: DataFrame, schema: str) -> DataFrame:
    """Deserialize topic records into log rows with the given schema.

    If the schema includes ``msg_value``, the key and value are returned as bytes or strings, and
    ``event_ms``, if included, is the record's timestamp. Otherwise the value is parsed as a JSON
    object of the remaining columns, and an invalid record fails the job, reporting its position.
    """
    target_schema = StructType.fromDDL(schema)
    if "msg_value" in target_schema.names:
        df = df.withColumn("event_ms", F.col("log_ms"))
    else:
        json_schema = StructType(
            [field for field in target_schema if field.name not in df.columns]
        )
        parsed_df = df.withColumn("record", parse_json_record("msg_value", json_schema))
        error_cols = [*POSITION_COLUMNS, "record.status", "record.fault"]
        valid_df = require(
            parsed_df, F.col("record.status") == OK, "Unreadable record", error_cols
        )
        df = valid_df.select(*df.columns, "record.*")
    string_cols = {
        field.name for field in target_schema if field.dataType == StringType()
    }
    decoded = {
        name: decode_utf8(name)
        for name in ("msg_key", "msg_value")
        if name in string_cols
    }
    return df.withColumns(decoded).select(target_schema.names)
