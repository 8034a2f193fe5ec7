"""Payload codecs for the ``people`` and ``events`` topics. Decoding sets a ``status`` instead of raising."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions.events import is_event_type
from eventweir.functions.text import (
    decode_fields,
    decode_utf8,
    encode_fields,
    parse_digits,
    parse_int,
)
from eventweir.operators.transforms import first_match
from eventweir.schemas import CART_ADD, CART_REMOVE, SCHEMAS

STATUS_OK = "ok"
POSITION_COLUMNS = ["partition_id", "log_offset"]


def decode_text(messages: DataFrame) -> DataFrame:
    """Return each message's partition and offset, with its UTF-8 payload decoded as ``message``."""
    return messages.select(
        *POSITION_COLUMNS, decode_utf8(F.col("payload")).alias("message")
    )


def encode_people(people: DataFrame) -> DataFrame:
    """Add a ``payload`` column encoded as ``name,age``; it is null if either field is null."""
    return people.withColumn("payload", encode_fields(F.col("name"), F.col("age")))


def decode_people(messages: DataFrame) -> DataFrame:
    """Decode ``name`` and ``age``, and add a ``status`` of ``ok``, ``missing_field`` or ``bad_age``.

    Both fields are null unless the status is ``ok``.
    """
    with_fields = messages.withColumn("_fields", decode_fields(F.col("payload"), 2))
    age_text = F.get("_fields", 1)
    with_age = with_fields.withColumn("age", parse_int(age_text))
    name = F.when(F.isnotnull("age"), F.get("_fields", 0))
    status = first_match(
        {"missing_field": F.isnull(age_text), "bad_age": F.isnull("age")}, STATUS_OK
    )
    return with_age.withColumns({"name": name, "status": status}).drop("_fields")


def decode_named_people(messages: DataFrame) -> DataFrame:
    """Apply ``decode_people`` and set the status to ``no_name`` where the name is empty."""
    return decode_people(messages).withColumn(
        "status", F.expr("IF(name = '', 'no_name', status)")
    )


def decode_cart_events(messages: DataFrame) -> DataFrame:
    """Decode ``event_type,user_id,sku,quantity,epoch milliseconds`` payloads and add a validation ``status``."""
    with_fields = messages.withColumn("_fields", decode_fields(F.col("payload"), 5))
    event_type, user_id, sku, quantity, epoch_ms = (
        F.get("_fields", index) for index in range(5)
    )
    decoded = with_fields.withColumns(
        {
            "event_type": event_type,
            "user_id": user_id,
            "sku": sku,
            "quantity": parse_digits(quantity, 9).cast("int"),
            "ts": F.timestamp_millis(parse_digits(epoch_ms, 13)),
        }
    )
    error_conditions = {
        "missing_field": F.isnull(epoch_ms),
        "unknown_type": ~is_event_type(CART_ADD, CART_REMOVE),
        "no_user": F.expr("user_id = ''"),
        "no_sku": F.expr("sku = ''"),
        "bad_quantity": F.isnull("quantity"),
        "bad_time": F.isnull("ts"),
    }
    return decoded.withColumn("status", first_match(error_conditions, STATUS_OK)).drop(
        "_fields"
    )


def decode_feed(messages: DataFrame, feed: str) -> DataFrame:
    """Decode payloads into the columns of ``feed`` and add a ``status``.

    ``ingest_ts`` comes from the broker timestamp and ``seq`` from the partition and offset. ``seq`` increases
    within a partition and is unique within a topic of up to 65,536 partitions.
    """
    with_seq = messages.withColumn(
        "seq", F.expr("shiftleft(log_offset, 16) ^ partition_id")
    )
    if feed in ("cart_events", "cart_file_events"):
        return decode_cart_events(with_seq)
    if feed == "people":
        return decode_people(with_seq)

    payload_schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[feed])
            if field.name not in with_seq.columns
        ]
    )
    record = F.from_json(
        decode_utf8(F.col("payload")),
        StructType(list(payload_schema)).add("_corrupt_record", "string"),
    )
    error_conditions = {
        "bad_json": F.expr("_record IS NULL OR _record._corrupt_record IS NOT NULL")
    }
    if "event_type" in payload_schema.names:
        error_conditions["no_type"] = F.isnull("_record.event_type")
    payload_cols = [F.col("_record")[name].alias(name) for name in payload_schema.names]
    status = first_match(error_conditions, STATUS_OK).alias("status")
    return with_seq.withColumn("_record", record).select(
        *with_seq.columns, *payload_cols, status
    )
