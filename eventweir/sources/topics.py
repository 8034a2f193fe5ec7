"""Read messages from a Kafka topic, or from a stored log when no broker is configured."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.sources.tables import read_stream


@dataclass(frozen=True)
class Topic:
    """A Kafka topic on ``broker`` (``host:port``). Without a broker, messages come from the ``topic_messages`` feed.

    Consumers use ``group`` as the exact consumer group ID, or get a unique group if it is unset.
    """

    name: str
    broker: str | None = None
    group: str | None = None

    def consumer_options(self, messages_per_batch: int | None = None) -> dict[str, str]:
        """Return options for Spark's Kafka source. A new job starts at the earliest offset."""
        options = {
            "kafka.bootstrap.servers": self.broker,
            "subscribe": self.name,
            "kafka.group.id": self.group,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": messages_per_batch,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def producer_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka sink."""
        return {"kafka.bootstrap.servers": self.broker, "topic": self.name}


def read_topic(
    spark: SparkSession,
    topic: Topic,
    data_dir: str,
    files_per_batch: int | None = None,
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Read the topic as a stream of ``partition_id``, ``log_offset``, binary ``payload`` and ``ingest_ts``."""
    if topic.broker:
        return from_kafka_records(
            spark.readStream.load(
                format="kafka", **topic.consumer_options(messages_per_batch)
            )
        )
    messages_df = read_stream(spark, data_dir, "topic_messages", files_per_batch)
    return messages_df.filter(F.col("topic") == topic.name).drop("topic")


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the stored log's schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("ingest_ts"),
    )
