"""Jobs that transform, repartition or compact the message log for downstream consumers."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.hashing import java_string_hash
from panewise.functions.text import decode_utf8
from panewise.operators.dedup import compact_log
from panewise.operators.layout import cached
from panewise.plans.tables import SCHEMAS, read_table, stream_table, table_path
from panewise.session import new_work_folder
from panewise.sinks.kafka import KafkaOutput
from panewise.sinks.outputs import KeyedOutput, Output, Snapshot, fan_out
from panewise.sources.kafka import KafkaTopic, stream_kafka
from panewise.sources.logs import POSITION_COLUMNS, stream_parquet
from panewise.streaming.runs import Mode, Run


def mark_messages(messages: DataFrame, prefix: str = "processed ") -> DataFrame:
    """Return each message's partition, offset and prefixed value, for batch or streaming input."""
    return messages.select(
        *POSITION_COLUMNS, F.concat(F.lit(prefix), "msg_value").alias("marked_value")
    )


def prefix_messages(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Copy the message stream, prefixing each value with "processed ". Nulls are preserved."""
    run = run or Run.backfill(spark)
    return run.to_files(
        mark_messages(stream_table(run, data_dir, "message_log")), "marked"
    )


@dataclass(frozen=True)
class RelayConfig:
    """Relay configuration. Runs with the same job name and ID resume from the same checkpoint.

    ``input`` and ``output`` are paths or ``kafka://SERVERS/TOPIC`` URIs. Messages with a null value
    are written to ``rejects``, which defaults to a directory next to the relay's checkpoint.
    """

    job_name: str
    job_id: str
    input: str
    output: str
    rejects: str | None = None
    buckets: int = 10
    partitions: int = 8
    run_seconds: float | None = 600


def run_relay(run: Run, config: RelayConfig) -> None:
    """Re-key messages by a hash of their value until stopped or the time limit is reached.

    The key is the signed remainder of the value's Java hash, as a JVM producer would compute it,
    so equal values go to the same partition. Multiple relays can share the run's directory.
    """
    spark = run.spark
    job_dir = run.path(f"{config.job_name}/{config.job_id}")
    run = replace(run, folder=job_dir, seconds=config.run_seconds)
    if topic := KafkaTopic.parse(config.input):
        messages = stream_kafka(spark, topic).withColumn(
            "msg_value", decode_utf8("msg_value")
        )
    else:
        messages = stream_parquet(
            spark, config.input, SCHEMAS["message_log"], run.files_per_batch
        )
    if topic := KafkaTopic.parse(config.output):
        relay_sink = KafkaOutput(topic, value="msg_value")
    else:
        relay_sink = run.claim(KeyedOutput(spark, config.output, config.partitions))
    reject_sink = run.claim(Output(spark, config.rejects or run.path("rejected")))
    out_key = (
        (java_string_hash("msg_value") % config.buckets).cast("string").alias("out_key")
    )
    routes = {relay_sink: F.isnotnull("msg_value"), reject_sink: F.isnull("msg_value")}
    columns = {
        relay_sink: [*POSITION_COLUMNS, "out_key", "msg_value"],
        reject_sink: messages.columns,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.select("*", out_key)
        if isinstance(relay_sink, KeyedOutput):
            fan_out(keyed_df, batch_id, routes, columns)
            return
        with cached(keyed_df):
            for sink, condition in routes.items():
                sink.append(keyed_df.filter(condition).select(columns[sink]), batch_id)

    run.each_batch(messages, write_batch)


def hash_repartition_relay(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Repartition the message stream by value hash so that equal values share a partition.

    Live runs stop after ten minutes unless the run specifies its own time limit.
    """
    run = run or Run.backfill(spark)
    config = RelayConfig(
        job_name="hash-relay",
        job_id="1",
        input=table_path(data_dir, "message_log"),
        output=run.path("relayed"),
        rejects=run.path("rejected"),
    )
    if run.seconds is not None or run.mode is not Mode.LIVE:
        config = replace(config, run_seconds=run.seconds)
    run_relay(run, config)
    return run.output("relayed").read().drop("out_partition")


def log_compaction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the message log to the latest record per key, preserving partitions and offsets."""
    folder = folder or new_work_folder(spark, "compacted-log")
    snapshot = Snapshot(spark, folder, partition_by="log_partition")
    snapshot.replace(compact_log(read_table(spark, data_dir, "message_log")))
    columns = ("log_partition", "msg_key", "log_offset", "event_ms", "msg_value")
    return snapshot.read().select(*columns)
