"""Jobs that consume message topics.

These jobs read from Kafka when ``broker`` is set, and otherwise fall back to the stored ``topic_messages`` feed.
Each message is identified by its partition and offset and is counted once, even if it is read repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import HOUR
from eventweir.jobs.messaging.landing import fed_from_topics
from eventweir.jobs.messaging.payloads import (
    STATUS_OK,
    POSITION_COLUMNS,
    decode_cart_events,
    decode_named_people,
    decode_people,
    decode_text,
)
from eventweir.operators.keys import latest_per_key
from eventweir.operators.series import audit_sequence
from eventweir.operators.windows import aggregate_windows
from eventweir.sinks.fanout import fan_out, filtered_table_sink
from eventweir.sinks.tables import KeyedTable, with_batch_id
from eventweir.sinks.topics import make_recording_publisher
from eventweir.sources.segment_log import SegmentLog
from eventweir.sources.sharded_log import read_log
from eventweir.sources.tables import read_table
from eventweir.sources.topics import Topic, read_topic
from eventweir.streaming.dedup import deduplicate_by_offset
from eventweir.streaming.replay import replay
from eventweir.streaming.run import BatchStep, Run, resumable

_QUARANTINE_COLUMNS = [*POSITION_COLUMNS, "payload", "status"]


@resumable
def topic_strings_read(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    topic: str = "events",
    broker: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Read a topic's messages as text from the earliest offset. Malformed bytes are replaced with U+FFFD."""
    messages_table = run.table("messages")
    consume_topic(
        run, Topic(topic, broker, group), data_dir, decode_text, messages_table.append
    )
    return messages_table.read()


@resumable
def topic_people_decode(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    topic: str = "people",
    broker: str | None = None,
    group: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode ``name,age`` messages into the ``people`` table and return the status of every message.

    Invalid messages go to ``quarantine`` with their raw payload. If ``strict`` is set, the job fails on the first
    batch containing an invalid message, before any of that batch is written.
    """
    people_table = run.table("people")
    quarantine_table = run.table("quarantine")
    is_valid = F.col("status") == STATUS_OK
    write_batch = fan_out(
        *([_fail_on_invalid_messages] if strict else []),
        filtered_table_sink(
            people_table, is_valid, [*POSITION_COLUMNS, "name", "age", "status"]
        ),
        filtered_table_sink(quarantine_table, ~is_valid, _QUARANTINE_COLUMNS),
    )
    consume_topic(
        run, Topic(topic, broker, group), data_dir, decode_people, write_batch
    )
    return people_table.read().unionByName(
        quarantine_table.read().drop("payload"), allowMissingColumns=True
    )


@resumable
def topic_cart_ingest(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    topic: str = "events",
    broker: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Write valid cart messages to the ``events`` table as typed rows, and raw invalid messages to ``quarantine``."""
    events_table = run.table("events")
    is_valid = F.col("status") == STATUS_OK
    write_batch = fan_out(
        filtered_table_sink(
            events_table,
            is_valid,
            [*POSITION_COLUMNS, "event_type", "user_id", "sku", "quantity", "ts"],
        ),
        filtered_table_sink(run.table("quarantine"), ~is_valid, _QUARANTINE_COLUMNS),
    )
    consume_topic(
        run, Topic(topic, broker, group), data_dir, decode_cart_events, write_batch
    )
    return events_table.read()


def topic_cart_ingest_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Replay the stored messages through ``topic_cart_ingest``, restarting the job midway."""
    return replay(
        spark,
        data_dir,
        "topic_messages",
        topic_cart_ingest,
        by="ingest_ts",
        deliveries=deliveries,
    )


@resumable
def topic_people_to_store(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    topic: str = "people",
    broker: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Upsert the latest age and the message count for each name into the ``people`` table.

    Messages that fail to decode or have an empty name go to ``quarantine`` with their raw payload.
    """
    measures = {
        "latest": M.maximum(F.struct("ingest_ts", *POSITION_COLUMNS, "age")),
        "messages": M.count(),
    }
    people_table = KeyedTable.folding(run.table("people"), ["name"], measures)
    is_valid = F.col("status") == STATUS_OK

    def upsert(decoded: DataFrame, batch_id: int) -> None:
        people_table.merge(
            decoded.filter(is_valid).select("name", *M.input_exprs(measures)), batch_id
        )

    write_batch = fan_out(
        upsert,
        filtered_table_sink(run.table("quarantine"), ~is_valid, _QUARANTINE_COLUMNS),
    )
    consume_topic(
        run, Topic(topic, broker, group), data_dir, decode_named_people, write_batch
    )
    return people_table.read().selectExpr(
        "name", "latest.age", "latest.ingest_ts AS updated_at", "messages"
    )


def topic_people_to_store_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Replay the stored messages through ``topic_people_to_store``, restarting the job midway."""
    return replay(
        spark,
        data_dir,
        "topic_messages",
        topic_people_to_store,
        by="ingest_ts",
        deliveries=deliveries,
    )


@resumable
def topic_cart_totals_relay(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    topic: str = "events",
    totals_topic: str = "cart-totals",
    broker: str | None = None,
    group: str | None = None,
    size: timedelta = HOUR,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Aggregate a topic's cart events by hour and type, and publish each updated total to another topic.

    Messages are keyed by window and event type, so the latest message per key supersedes earlier ones. Totals for
    open windows are published too. Messages are recorded in the ``published`` table, from which the result is read.
    """
    published_table = run.table("published")
    publish = make_recording_publisher(Topic(totals_topic, broker), published_table)
    with fed_from_topics(
        run, data_dir, {"cart_events": Topic(topic, broker, group)}
    ) as run:
        events = run.stream(data_dir, "cart_events")
        aggregates = F.count("*").alias("events"), F.sum("quantity").alias("units")
        totals = aggregate_windows(
            events,
            "ts",
            size,
            aggregates,
            keys=["event_type"],
            disorder=run.tolerance(disorder),
        )
        key_sql = "unix_millis(window_start) AS start_ms, event_type"
        messages = totals.selectExpr(
            f"binary(to_json(struct({key_sql}))) AS key",
            f"binary(to_json(struct({key_sql}, events, units))) AS payload",
        )
        run.each_update(
            messages,
            lambda updates, batch_id: publish(
                with_batch_id(updates, batch_id), batch_id
            ),
        )

    parsed_payload = F.from_json(
        F.expr("string(payload)"),
        "start_ms bigint, event_type string, events bigint, units bigint",
    )
    latest_totals = (
        latest_per_key(published_table.read(), ["key"], ["batch_id"])
        .select(parsed_payload.alias("total"))
        .select("total.*")
    )
    return latest_totals.select(
        F.timestamp_millis("start_ms").alias("window_start"),
        "event_type",
        "events",
        "units",
    )


def topic_cart_totals_relay_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Replay the stored messages through ``topic_cart_totals_relay``, restarting the job midway."""
    return replay(
        spark,
        data_dir,
        "topic_messages",
        topic_cart_totals_relay,
        by="ingest_ts",
        deliveries=deliveries,
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition of the consumed topics for missing or duplicate offsets."""
    audit = audit_sequence(
        read_table(spark, data_dir, "topic_messages"),
        ["topic", "partition_id"],
        "log_offset",
    )
    column_renames = {
        "first": "first_offset",
        "last": "last_offset",
        "distinct": "messages",
        "repeats": "rereads",
    }
    return audit.withColumnsRenamed(column_renames)


@resumable
def segment_log_ingest(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    readers: int | None = None,
) -> DataFrame:
    """Copy the segment log in ``data_dir`` to the ``messages`` directory through a custom source.

    Each run resumes every shard where the previous run stopped. Returns a per-shard summary of the ingested messages.
    """
    messages = run.to_files(read_log(spark, SegmentLog(data_dir), readers), "messages")
    return messages.groupBy("topic", "partition_id").agg(
        F.count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.expr("sum(coalesce(length(payload), 0)) AS payload_bytes"),
    )


def consume_topic(
    run: Run,
    topic: Topic,
    data_dir: str,
    decode: Callable[[DataFrame], DataFrame],
    write_batch: BatchStep,
) -> None:
    """Decode each message in the topic once and pass each batch of results to ``write_batch``."""
    messages = read_topic(
        run.spark, topic, data_dir, run.files_per_batch, run.messages_per_batch
    )
    if topic.broker:
        # The checkpoint tracks the broker's offsets, so nothing is read twice and no deduplication state is needed.
        run.each_batch(decode(messages), write_batch)
    else:
        run.each_batch(
            messages,
            deduplicate_by_offset(
                run,
                *POSITION_COLUMNS,
                lambda batch, batch_id: write_batch(decode(batch), batch_id),
            ),
        )


def _fail_on_invalid_messages(decoded: DataFrame, batch_id: int) -> None:
    if (
        invalid_row := decoded.filter(F.col("status") != STATUS_OK)
        .select(*POSITION_COLUMNS, "status")
        .first()
    ):
        raise ValueError(
            f"{invalid_row.status} at offset {invalid_row.log_offset} of partition {invalid_row.partition_id}"
        )
