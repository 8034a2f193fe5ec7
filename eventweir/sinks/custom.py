"""User-defined Python sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventweir.custom.records import map_tuples, make_record_factory
from eventweir.sinks.tables import BatchTable
from eventweir.streaming.run import BatchStep


class RecordSink(ABC):
    """Base class for record sinks. Each task opens its own copy, writes its partition and closes it.

    Tasks may be retried. Delivery is exactly-once if the sink's output stays invisible until ``commit``,
    and at-least-once otherwise.
    """

    @abstractmethod
    def open(self, batch_id: int, partition_id: int) -> None:
        """Acquire the resource. Called once per task."""

    @abstractmethod
    def write(self, row: tuple) -> None:
        """Write one record, passed as a named tuple."""

    @abstractmethod
    def close(self, error: BaseException | None) -> str | None:
        """Release the resource, even after an ``error``. May return a commit message to pass to ``commit``."""

    def commit(self, commit_message: str) -> None:
        """Publish a task's output. Called for only one attempt per task, but possibly more than once."""


def make_sink_writer(sink: RecordSink, commit_log: BatchTable) -> BatchStep:
    """Return a step that writes each micro-batch to ``sink`` in parallel.

    A batch's commit messages, one per task, are saved to ``commit_log`` before any is committed. Replaying the
    batch after that point skips the write and only retries the commits.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log.replace(_write_partitions(batch_df, batch_id, sink), batch_id)
        for (commit_message,) in commit_log.read_batch(batch_id).dropna().collect():
            sink.commit(commit_message)

    return write_batch


def _write_partitions(
    batch_df: DataFrame, batch_id: int, sink: RecordSink
) -> DataFrame:
    columns = batch_df.columns

    def write_partition(rows):
        sink.open(batch_id, TaskContext.get().partitionId())
        try:
            for row in map(make_record_factory(columns), rows):
                sink.write(row)
        except BaseException as error:
            sink.close(error)
            raise
        yield (sink.close(None),)

    return map_tuples(batch_df, write_partition, "receipt string")
