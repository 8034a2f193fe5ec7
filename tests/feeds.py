"""Helpers for writing small test feeds."""

from __future__ import annotations

import itertools
import os
import time
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from eventweir.schemas import CART_ADD, SCHEMAS

START = datetime(2022, 2, 2, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def cart(
    seconds: float = 0, user: str | None = "ann", quantity: int | None = 1, **fields
) -> dict:
    """Build an add-to-cart event with event time and ingestion time ``seconds`` after ``START``."""
    event = {
        "event_type": CART_ADD,
        "user_id": user,
        "sku": "boots",
        "quantity": quantity,
    }
    return {**event, "ts": at(seconds), "ingest_ts": at(seconds), **fields}


def view(
    seconds: float = 0,
    user: str | None = "ann",
    product: str | None = "boots",
    **fields,
) -> dict:
    """Build a product view event with event time and ingestion time ``seconds`` after ``START``."""
    return {
        "user_id": user,
        "product_id": product,
        "ts": at(seconds),
        "ingest_ts": at(seconds),
        **fields,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to seconds since ``START``."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(
            (value - START).total_seconds() if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return sort_nulls_first(rows)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class Inbox:
    """A source directory to which tests add feed files one at a time."""

    def __init__(self, directory: Path):
        self.path = str(directory)
        self._seq = {feed: itertools.count(1) for feed in SCHEMAS}
        self._clock = itertools.count(int(time.time()) - 3600)

    def deliver(self, feed: str, rows: Iterable[Mapping]) -> None:
        """Write a file with the latest mtime so far. Missing fields are null, except ``seq``, which auto-increments."""
        fields = (field.split() for field in SCHEMAS[feed].split(", "))
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
        )
        mtime = next(self._clock)
        file = Path(self.path, f"{feed}.parquet", f"{mtime}.parquet")
        file.parent.mkdir(parents=True, exist_ok=True)
        temp_file = file.with_name(f".{file.name}")
        pq.write_table(
            pa.Table.from_pylist(
                [{"seq": next(self._seq[feed]), **row} for row in rows], schema
            ),
            temp_file,
        )
        os.utime(temp_file, (mtime, mtime))
        temp_file.rename(file)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the last commit log entry to simulate a crash after a batch's writes but before its commit."""
    commits = list(Path(checkpoint).glob("commits/*"))
    last_batch_id = max(
        (int(file.name) for file in commits if file.name.isdigit()), default=None
    )
    for file in commits:
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()
