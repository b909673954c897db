"""Kafka topics as log sources. Requires Spark's Kafka connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    """A topic, its bootstrap servers and any additional connector options."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def parse(cls, uri: str) -> "KafkaTopic | None":
        """Parse ``kafka://SERVERS/TOPIC?OPTION=VALUE``. Return None for any other URI scheme."""
        parts = urlsplit(uri)
        if parts.scheme != "kafka":
            return None
        name = parts.path.strip("/")
        if not parts.netloc or not name:
            raise ValueError("A Kafka address has the form kafka://SERVERS/TOPIC")
        return cls(parts.netloc, name, dict(parse_qsl(parts.query)))

    def reader_options(self) -> dict[str, str]:
        return self._options(subscribe=self.name, startingOffsets="earliest")

    def writer_options(self) -> dict[str, str]:
        return self._options(topic=self.name)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def stream_kafka(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """Stream a topic from its earliest offset as envelope columns plus a binary key and value."""
    reader = spark.readStream.format("kafka").options(**topic.reader_options())
    return from_kafka_columns(reader.load())


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the envelope, ``msg_key`` and ``msg_value``."""
    return df.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.unix_millis("timestamp").alias("log_ms"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
