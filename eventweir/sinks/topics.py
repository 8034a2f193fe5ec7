"""Sinks that publish messages to a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.sinks.tables import BatchTable
from eventweir.sources.topics import Topic
from eventweir.streaming.run import BatchStep, reading_once


def make_publisher(topic: Topic) -> BatchStep:
    """Return a step that publishes ``payload`` and optional ``key`` at least once. Requires Spark's Kafka connector."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.select(
            F.col("payload").alias("value"), *{"key"}.intersection(batch_df.columns)
        )
        records_df.write.save(format="kafka", **topic.producer_options())

    return publish_batch


def make_recording_publisher(topic: Topic, publish_log: BatchTable) -> BatchStep:
    """Return a step that publishes messages and appends them, with their ``topic``, to ``publish_log``.

    Logged batches are skipped on replay. If no broker is configured, messages are only written to the log.
    """

    def log_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_log.append(batch_df.withColumn("topic", F.lit(topic.name)), batch_id)

    @reading_once
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if publish_log.last_batch != batch_id:
            make_publisher(topic)(batch_df, batch_id)
            log_batch(batch_df, batch_id)

    return publish_batch if topic.broker else log_batch
