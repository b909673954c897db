"""Kafka sink. Requires Spark's Kafka connector."""

from pyspark.sql import DataFrame

from panewise.sources.kafka import KafkaTopic


class KafkaOutput:
    """Writes ``out_key`` and a value column to Kafka; the producer partitions records by key.

    Unlike the Parquet outputs, delivery is at-least-once: a retried batch is sent again.
    """

    def __init__(self, topic: KafkaTopic, value: str):
        self._topic = topic
        self._value = value

    def records(self, df: DataFrame) -> DataFrame:
        """Select the binary ``key`` and ``value`` columns that the Kafka connector expects."""
        return df.select(
            df["out_key"].cast("binary").alias("key"),
            df[self._value].cast("binary").alias("value"),
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.records(df).write.format("kafka").options(
            **self._topic.writer_options()
        ).save()
