"""Where a streaming job keeps its output and its checkpoint, and how long it runs."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventweir import folders
from eventweir.functions.time import MILLISECOND, SECOND, interval, micros
from eventweir.plans.lineage import cached
from eventweir.sinks.tables import BatchTable, KeyedTable, with_batch_id
from eventweir.sources.tables import read_stream

LIVE_WATERMARK_DELAY = 500 * MILLISECOND
LIVE_INTERVAL = 5 * SECOND
READERS_GRACE_BATCHES = 60

# The number for what is written ahead of the first batch, such as the empty tables of a job that got no input.
BEFORE_FIRST_BATCH = -1

# The parameters that may differ between the runs of a job, because its stored results do not depend on them.
ADJUSTABLE_PARAMETERS = frozenset(
    "disorder readers writers connections show preview log_progress strict broker group url password".split()
)

BatchStep = Callable[[DataFrame, int], None]
BatchTransform = Callable[[DataFrame, int], DataFrame]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STREAM_DEFAULTS = {
    # State lives on disk rather than on the heap, and a checkpoint uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Lets the partitions of a small batch be coalesced even when it is cached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A cached batch lives for seconds, and encoding it would cost more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Unlike the default encoding, this one has statistics by which readers skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_MOUNTED_DISK_DEFAULTS = {
    # On a mounted disk the default manager starts several processes for each rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_settings_lock = threading.Lock()


def reading_once(step: BatchStep) -> BatchStep:
    """Cache the micro-batch for a step that goes over it several times; otherwise each pass reads the source."""

    def cached_step(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            step(batch, batch_id)

    return cached_step


@dataclass(frozen=True)
class BatchNote:
    """A small JSON value that every batch leaves for the next. Two files take turns, so a replay finds its own."""

    spark: SparkSession
    folder: str

    def before(self, batch_id: int) -> Any:
        """What the previous batch left; ``None`` for the first."""
        return (
            json.loads(folders.read_text(self.spark, self._file(batch_id - 1)))
            if batch_id > 0
            else None
        )

    def leave(self, value: Any, batch_id: int) -> None:
        folders.write_text(self.spark, self._file(batch_id), json.dumps(value))

    def _file(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id % 2}.json"


@dataclass(frozen=True)
class Run:
    """The folders and pace of one streaming job. Running a job again with an equal ``Run`` resumes it.

    By default the job takes the input that is waiting and returns. A ``live`` job checkpoints every ``interval``
    until its query is stopped. ``files_per_batch`` and, for topics, ``messages_per_batch`` bound a micro-batch.

    A job that depends on the order of arrival stops at a batch that falls behind an earlier one. With ``any_order``
    it goes on, and takes such rows as having arrived later. A job with two feeds waits for the slower one; with
    ``max_wait``, only while that is at most so far behind, and then it takes rows in any order too.

    ``streams`` are read in place of the stored feeds of those names, and the job fails if a query ``upstream`` does.
    With ``read_only`` the job takes no input and returns its result so far, also while another process runs it live.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    live: bool = False
    interval: timedelta = LIVE_INTERVAL
    files_per_batch: int | None = None
    read_only: bool = False
    messages_per_batch: int | None = None
    any_order: bool = False
    max_wait: timedelta | None = None
    streams: Mapping[str, DataFrame] = field(default_factory=dict, compare=False)
    upstream: Sequence[StreamingQuery] = field(default=(), compare=False)
    job: Mapping[str, Any] | None = field(default=None, compare=False)
    _chosen: dict[str, Any] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Run:
        """A one-off run in new folders under the cluster's shared folder."""
        folder = folders.make_unique_path(spark, "run")
        return cls(spark, f"{folder}/output", f"{folder}/checkpoint")

    @property
    def checks_order(self) -> bool:
        """Whether a batch that falls behind an earlier one is refused."""
        return not self.any_order and self.max_wait is None

    def of_job(self, name: str, parameters: Mapping[str, Any]) -> Run:
        """This run for a job with these parameters. It refuses a checkpoint that was written with any others."""
        return replace(
            self,
            job={
                name: {key: _describe_value(value) for key, value in parameters.items()}
            },
        )

    def tolerance(self, disorder: timedelta | None) -> timedelta | None:
        """The disorder to tolerate: as asked, else as last time, else 500 ms when live and any amount in a backlog.

        The choice is noted in the checkpoint when the query starts. A job that has let windows go cannot do
        without its watermark, or a late row would start its window afresh.
        """
        if (
            disorder is None
            and (previous := self._noted_settings().get("disorder")) is not None
        ):
            disorder = timedelta(microseconds=previous)
        if disorder is None and self.live:
            disorder = LIVE_WATERMARK_DELAY
        self._chosen["disorder"] = None if disorder is None else micros(disorder)
        return disorder

    def stream(self, data_dir: str, feed: str) -> DataFrame:
        """A feed as a stream with its declared schema."""
        if feed in self.streams:
            return self.streams[feed]
        return read_stream(self.spark, data_dir, feed, self.files_per_batch)

    def table(self, name: str, **options) -> BatchTable:
        """A table of the job's output."""
        return self.table_at(
            f"{self.output}/{name}", grace_batches=READERS_GRACE_BATCHES, **options
        )

    def state(self, name: str, lookup_keys: Sequence[str] = ()) -> BatchTable:
        """A table of state that the job carries between batches, kept with its checkpoint."""
        return self.table_at(
            f"{self.checkpoint}/carried/{name}", lookup_keys=lookup_keys
        )

    def note(self, name: str) -> BatchNote:
        """A small value that the job carries between batches."""
        return BatchNote(self.spark, f"{self.checkpoint}/notes/{name}")

    def table_at(self, folder: str, **options) -> BatchTable:
        """A table that the job writes. One that is ahead of the checkpoint is refused, as it would skip batches."""
        table = BatchTable(self.spark, folder, **options)
        if table.last_batch not in (
            None,
            BEFORE_FIRST_BATCH,
        ) and table.last_batch > self._last_batch_in("offsets"):
            raise ValueError(
                f"{folder} was not written under the checkpoint {self.checkpoint}"
            )
        return table

    def execute(self, writer: DataStreamWriter) -> None:
        """Start the query from the checkpoint and wait for it to end."""
        self._check_settings()
        if self.read_only:
            return
        if not self.live and self._interrupted_batch() is not None:
            # With a source written in Python, a bounded query ends after finishing an interrupted batch.
            self._start_and_wait(writer)
        self._start_and_wait(writer)

    @contextmanager
    def started(self, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
        """Keep the query running from the checkpoint until the block ends."""
        trigger = (
            {"processingTime": interval(self.interval)}
            if self.live
            else {"availableNow": True}
        )
        with _session_defaults(self.spark, self._defaults()):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            yield query
        finally:
            query.stop()

    def each_batch(self, stream: DataFrame, step: BatchStep) -> None:
        """Call ``step`` with every micro-batch of a stateless stream and its number.

        After a failure the last call is repeated.
        """
        self._for_each(stream, step, "append")

    def each_update(self, aggregated: DataFrame, step: BatchStep) -> None:
        """Call ``step`` with the rows that every micro-batch changes in a streaming aggregate.

        Computing those rows is what advances the state, so ``step`` should read all of them, once.
        """
        interrupted = self._interrupted_batch()

        def advancing(updates: DataFrame, batch_id: int) -> None:
            if batch_id == interrupted:
                # The step may find its work done and read nothing.
                updates.write.save(format="noop", mode="append")
            step(updates, batch_id)

        self._for_each(aggregated, advancing, "update")

    def append_each(
        self, stream: DataFrame, name: str, transform: BatchTransform
    ) -> DataFrame:
        """Append what ``transform`` makes of every micro-batch to the output table ``name``, and read it back."""
        table = self.table(name)

        @reading_once
        def append(batch: DataFrame, batch_id: int) -> None:
            table.append(transform(batch, batch_id), batch_id)

        self.each_batch(stream, append)
        return table.read()

    def keep_current(
        self,
        aggregated: DataFrame,
        name: str,
        keys: Sequence[str],
        shortlist: Callable[[DataFrame], DataFrame] = lambda updates: updates,
    ) -> DataFrame:
        """Upsert each update of a streaming aggregate into the output table ``name``, and read it back.

        Windows that are still open are there with their values so far, so none is missing when the input ends.
        ``shortlist`` may pick the updates of a batch that are worth storing.
        """
        table = KeyedTable.keeping_latest(self.table(name), keys, ["batch_id"])

        def upsert(updates: DataFrame, batch_id: int) -> None:
            table.merge(
                with_batch_id(shortlist(updates), batch_id), batch_id, unique=True
            )

        self.each_update(aggregated, upsert)
        return table.read().drop("batch_id")

    def publish(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Store rows that are no stream as the new version of the output table ``name``, and read it back."""
        table = BatchTable(
            self.spark,
            f"{self.output}/{name}",
            schema=rows.schema,
            partition_by=partition_by,
        )
        if not self.read_only:
            # Rebalancing gives few files per folder, yet splits a folder that is too large for one task.
            table.publish(rows.hint("rebalance", *partition_by))
        return table.read().select(*rows.columns)

    def to_files(
        self,
        stream: DataFrame,
        name: str,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append the stream exactly once to files in the output folder ``name``, and read the finished ones back."""
        path = f"{self.output}/{name}"
        writer = stream.writeStream.format(format).option("path", path)
        self.execute(writer.partitionBy(*partition_by) if partition_by else writer)
        return self.spark.read.load(path, format=format, schema=stream.schema).select(
            *stream.columns
        )

    def _for_each(self, stream: DataFrame, step: BatchStep, mode: str) -> None:
        self.execute(stream.writeStream.outputMode(mode).foreachBatch(step))
        if not self.read_only and self._last_batch_in("offsets") == BEFORE_FIRST_BATCH:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in stream.schema
            )
            step(self.spark.range(0).select(*nulls), BEFORE_FIRST_BATCH)

    def _start_and_wait(self, writer: DataStreamWriter) -> None:
        with self.started(writer) as query:
            while not query.awaitTermination(timeout=1):
                for failure in filter(
                    None, (feeder.exception() for feeder in self.upstream)
                ):
                    raise failure

    def _check_settings(self) -> None:
        noted = self._noted_settings()
        settings = {"job": self.job, **self._chosen}
        if noted and noted["job"] != self.job:
            raise ValueError(
                f"the checkpoint {self.checkpoint} belongs to {noted['job']}, not to {self.job}"
            )
        if noted != settings and not self.read_only:
            path = f"{self.checkpoint}/settings/{len(self._settings_files()):06d}.json"
            folders.write_text(self.spark, path, json.dumps(settings))

    def _noted_settings(self) -> dict[str, Any]:
        """The settings of the last run. A crash may have left a file empty."""
        texts = (
            folders.read_text(self.spark, path)
            for path in reversed(self._settings_files())
        )
        return json.loads(next(filter(None, texts), "{}"))

    def _settings_files(self) -> list[str]:
        return folders.glob_paths(self.spark, f"{self.checkpoint}/settings/*.json")

    def _interrupted_batch(self) -> int | None:
        begun = self._last_batch_in("offsets")
        return (
            None
            if begun == BEFORE_FIRST_BATCH or begun == self._last_batch_in("commits")
            else begun
        )

    def _last_batch_in(self, log: str) -> int:
        """The latest batch that the checkpoint lists as begun (``offsets``) or finished (``commits``)."""
        names = (
            entry.rpartition("/")[2]
            for entry in folders.glob_paths(
                self.spark, f"{self.checkpoint}/{log}/[0-9]*"
            )
        )
        return max(
            (int(name) for name in names if name.isdigit()), default=BEFORE_FIRST_BATCH
        )

    def _defaults(self) -> dict[str, str]:
        defaults = dict(_STREAM_DEFAULTS)
        context = self.spark.sparkContext
        if folders.is_local(self.spark, self.checkpoint):
            defaults.update(_MOUNTED_DISK_DEFAULTS)
        if context.master.startswith("local"):
            # State partitions are never coalesced, and Spark's 200 would each open a store on one machine.
            defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
        return defaults


def resumable(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give a job of ``(spark, data_dir, run)`` a scratch run by default, and tie its checkpoint to its parameters."""
    defaults = job.__kwdefaults__ or {}

    @wraps(job)
    def tied(
        spark: SparkSession, data_dir: str, run: Run | None = None, *logic, **parameters
    ) -> DataFrame:
        fixed = {
            name: parameters.get(name, defaults[name])
            for name in defaults
            if name not in ADJUSTABLE_PARAMETERS
        }
        return job(
            spark,
            data_dir,
            (run or Run.scratch(spark)).of_job(job.__name__, fixed),
            *logic,
            **parameters,
        )

    tied.__kwdefaults__ = job.__kwdefaults__
    return tied


def _describe_value(value: Any) -> Any:
    if isinstance(value, list | tuple):
        return [_describe_value(item) for item in value]
    return (
        getattr(value, "__qualname__", type(value).__qualname__)
        if callable(value)
        else str(value)
    )


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that the user has left unset while a query starts; it keeps its own copy of them."""
    with _settings_lock:
        unset = [name for name in defaults if spark.conf.get(name, None) is None]
        for name in unset:
            spark.conf.set(name, defaults[name])
        try:
            yield
        finally:
            for name in unset:
                spark.conf.unset(name)
