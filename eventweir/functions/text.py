"""Expressions for parsing text and for encoding and decoding comma-separated message payloads.

The wire format is not CSV: nothing is quoted, escaped or trimmed, so Spark's CSV functions are unsuitable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def decode_fields(payload: Column, num_fields: int) -> Column:
    """Split a payload into an array of its first ``num_fields`` fields, with any remainder in one extra element."""
    return F.split(decode_utf8(payload), SEPARATOR, num_fields + 1)


def encode_fields(first_field: Column, *other_fields: Column) -> Column:
    """Join the fields into a comma-separated UTF-8 payload. Returns null if any field is null."""
    parts = [first_field.cast("string")]
    for field in other_fields:
        parts += [F.lit(SEPARATOR), field.cast("string")]
    return F.concat(*parts).cast("binary")


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Other input, including padded text, yields null."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a 64-bit integer. Other input yields null."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))
