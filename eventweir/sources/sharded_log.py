"""Custom Python streaming source for external sharded logs.

A log consists of shards, each holding records at ascending offsets. Spark stores each shard's offset in the job's
checkpoint and replays the same offset ranges after a failure, so every record is delivered exactly once.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


@dataclass(frozen=True)
class OffsetRange:
    """A shard's offsets from ``first`` to ``last``, inclusive. ``location`` holds implementation-specific metadata."""

    shard: str
    first: int
    last: int
    location: Any = None


class ShardedLog(ABC):
    """Base class for log connectors. ``open``, ``read`` and ``close`` run on executors, once per offset range."""

    schema: str

    @abstractmethod
    def stretches(self) -> Iterable[OffsetRange]:
        """Return the available, non-overlapping offset ranges. Split a large shard into several to read it in parallel."""

    def ends(self) -> dict[str, int]:
        """Return the last offset of each shard. Override if these are available without listing every range."""
        end_offsets: dict[str, int] = {}
        for offset_range in self.stretches():
            end_offsets[offset_range.shard] = max(
                offset_range.last,
                end_offsets.get(offset_range.shard, offset_range.last),
            )
        return end_offsets

    def stretches_after(self, offsets: Mapping[str, int]) -> Iterable[OffsetRange]:
        """Return at least the ranges that extend past ``offsets``. Override if the log can skip earlier ranges."""
        return self.stretches()

    @abstractmethod
    def open(self, offset_range: OffsetRange) -> Any:
        """Open a handle for reading the offset range, which may be a subrange of a listed one."""

    @abstractmethod
    def read(
        self, handle: Any, offset_range: OffsetRange
    ) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        """Yield the range's records in ascending offset order. Must be deterministic."""

    @abstractmethod
    def close(self, handle: Any) -> None:
        """Release the handle. Called on success, failure or cancellation."""


class LogReader(DataSourceStreamReader):
    """Spark stream reader for a ``ShardedLog``. A stream offset maps each shard to its last consumed offset."""

    def __init__(self, log: ShardedLog, readers: int):
        self._log, self._readers = log, readers

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return dict(sorted(self._log.ends().items()))

    def partitions(
        self, start: Mapping[str, int], end: Mapping[str, int]
    ) -> list[InputPartition]:
        batch_ranges = []
        for available in self._log.stretches_after(start):
            if available.shard in end:
                first = (
                    max(available.first, start[available.shard] + 1)
                    if available.shard in start
                    else available.first
                )
                last = min(available.last, end[available.shard])
                if first <= last:
                    batch_ranges.append(
                        OffsetRange(available.shard, first, last, available.location)
                    )
        num_partitions = max(1, min(self._readers, len(batch_ranges)))
        return [
            InputPartition(batch_ranges[i::num_partitions])
            for i in range(num_partitions)
        ]

    def read(
        self, partition: InputPartition
    ) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        for offset_range in partition.value:
            handle = self._log.open(offset_range)
            try:
                yield from self._log.read(handle, offset_range)
            finally:
                self._log.close(handle)


def read_log(
    spark: SparkSession, log: ShardedLog, readers: int | None = None
) -> DataFrame:
    """Read the log as a stream with up to ``readers`` parallel tasks, by default one per cluster core."""
    source_name = f"sharded_log_{uuid.uuid4().hex}"
    num_readers = readers or spark.sparkContext.defaultParallelism

    class ShardedLogDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return log.schema

        def streamReader(self, schema) -> LogReader:
            return LogReader(log, num_readers)

    spark.dataSource.register(ShardedLogDataSource)
    return spark.readStream.load(format=source_name)
