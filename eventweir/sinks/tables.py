"""File-based tables with idempotent micro-batch writes.

Each write goes to a new subdirectory named after its batch and is committed once Spark adds the
``_SUCCESS`` marker. A committed batch is skipped when replayed after a failure, and readers never see
a partial batch. A table is tied to the single checkpoint that its batch IDs come from.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir import folders
from eventweir.functions import measures as M
from eventweir.operators.keys import semi_join, latest_per_key

COMPACT_EVERY = 16
SMALL_BYTES = 64 << 20
MAX_PROBED_KEYS = 256

_KEY_HASH = "_key_hash"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}
_COMMITTED_PART_PATTERN = re.compile(
    r"(?P<path>.*/batches_(?P<first>-?\d+)_(?P<last>-?\d+)_[0-9a-f]+)/_SUCCESS"
)

Combiner = Callable[[DataFrame], DataFrame]


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column so that rows from later batches can supersede earlier ones."""
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


@dataclass(frozen=True)
class _TablePart:
    """A subdirectory covering batches ``first`` through ``last``, written by batch ``last``."""

    path: str
    first: int
    last: int
    written_here: bool = False


class BatchTable:
    """A table that each micro-batch either appends to or overwrites.

    Superseded files are retained for ``grace_batches`` more batches so that concurrent readers can finish. With
    ``lookup_keys``, files are sorted by a hash of those columns so that point lookups can use Parquet's page index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        format: str = "parquet",
        schema: StructType | None = None,
        grace_batches: int = 0,
        lookup_keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._format = format
        self._schema = schema
        self._grace_batches = grace_batches
        self._lookup_keys = lookup_keys
        self._partition_by = partition_by
        markers = (
            _COMMITTED_PART_PATTERN.fullmatch(path)
            for path in folders.glob_paths(spark, f"{folder}/*/_SUCCESS")
        )
        parts = (
            _TablePart(marker["path"], int(marker["first"]), int(marker["last"]))
            for marker in markers
            if marker
        )
        self._parts = {part.last: part for part in parts}

    @property
    def last_batch(self) -> int | None:
        """The ID of the latest committed batch, if any."""
        return max(self._parts, default=None)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed, periodically compacting small earlier parts into it."""
        since = self._small_writes_since(batch_id)
        if since is None:
            self._write(rows, batch_id, batch_id)
        else:
            self.replace(
                rows.unionByName(self.before(batch_id, since=since)).hint("rebalance"),
                batch_id,
                since=since,
            )

    def publish(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Intended for tables that are not written by a stream."""
        self.replace(rows, 0 if self.last_batch is None else self.last_batch + 1)

    def replace(
        self, rows: DataFrame, batch_id: int, *, since: int | None = None
    ) -> None:
        """Overwrite all earlier batches, or those from ``since`` onward, unless this batch is already committed.

        The newly superseded parts are retained because a replay starts from them. Previously superseded parts are
        deleted only if this instance wrote them.
        """
        superseded_parts = self._current(batch_id, since)
        self._write(
            rows, superseded_parts[-1].first if superseded_parts else batch_id, batch_id
        )
        retention_cutoff = batch_id - self._grace_batches
        retained_parts = self._current(retention_cutoff)
        for part in list(self._parts.values()):
            if (
                part.written_here
                and part.last < retention_cutoff
                and part not in retained_parts
            ):
                folders.remove(self._spark, self._parts.pop(part.last).path)

    def read(self) -> DataFrame:
        """Read the current snapshot. Requires at least one committed batch."""
        return self._load(self._current(None))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._load([self._parts[batch_id]])

    def before(
        self,
        batch_id: int | None,
        *,
        since: int | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame | None:
        """Read the snapshot before ``batch_id`` (the latest if ``None``), optionally only from batch ``since`` onward.

        Returns ``None`` if no parts qualify. With ``keys_of``, rows with no match on all of its columns may be pruned.
        """
        if not (parts := self._current(batch_id, since)):
            return None
        if keys_of is None:
            return self._load(parts)
        if self._lookup_keys:
            hashes = (
                keys_of.select(F.xxhash64(*self._lookup_keys))
                .distinct()
                .limit(MAX_PROBED_KEYS + 1)
                .collect()
            )
            if len(hashes) <= MAX_PROBED_KEYS:
                # Page pruning checks every equality predicate, but only the min and max of an IN list.
                return self._load(
                    parts,
                    " OR ".join(
                        f"{_KEY_HASH} = {hash_value}L" for (hash_value,) in hashes
                    )
                    or "false",
                )
        return semi_join(self._load(parts), keys_of, keys_of.columns)

    def part_count(self, before_batch: int | None = None) -> int:
        """Return the number of parts in the current snapshot, or in the one preceding ``before_batch``."""
        return len(self._current(before_batch))

    def _current(
        self, before_batch: int | None, since: int | None = None
    ) -> list[_TablePart]:
        """Return the parts that were active just before ``before_batch``, latest first."""
        parts = []
        for last in sorted(self._parts, reverse=True):
            if (before_batch is None or last < before_batch) and (
                since is None or last >= since
            ):
                parts.append(self._parts[last])
                before_batch = parts[-1].first
        return parts

    def _small_writes_since(self, batch_id: int) -> int | None:
        """On every 16th part, return the batch ID to compact from if several recent parts fit in ``SMALL_BYTES``."""
        parts = self._current(batch_id)
        if (len(parts) + 1) % COMPACT_EVERY:
            return None
        cumulative_sizes = accumulate(
            folders.get_dir_size(self._spark, part.path) for part in parts
        )
        small_parts = parts[
            : sum(
                1
                for _ in takewhile(lambda total: total <= SMALL_BYTES, cumulative_sizes)
            )
        ]
        return small_parts[-1].last if len(small_parts) > 1 else None

    def _load(self, parts: Sequence[_TablePart], condition: str = "true") -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self._folder}")
        df = self._spark.read.load(
            [part.path for part in parts], format=self._format, schema=self._schema
        )
        self._schema = df.schema
        return df.filter(condition).drop(_KEY_HASH)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        if last in self._parts:
            return
        path = f"{self._folder}/batches_{first}_{last}_{uuid.uuid4().hex}"
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self._lookup_keys:
            rows = rows.withColumn(
                _KEY_HASH, F.xxhash64(*self._lookup_keys)
            ).sortWithinPartitions(_KEY_HASH)
            options |= _SMALL_PAGE_OPTIONS
        rows.write.save(
            path, format=self._format, partitionBy=self._partition_by or None, **options
        )
        self._parts[last] = _TablePart(path, first, last, written_here=True)
        self._schema = rows.schema


class KeyedTable:
    """A merge-on-read table with one row per key, into which each batch upserts its changes.

    A batch writes only the changed keys, and readers merge the versions of each key. To limit read
    amplification, every 16th batch compacts the last 16, every 256th the last 256, and so on.
    """

    def __init__(self, versions: BatchTable, keys: Sequence[str], combiner: Combiner):
        self._versions = versions
        self._keys = keys
        self._combine = combiner

    @classmethod
    def folding(
        cls, versions: BatchTable, keys: Sequence[str], measures: M.Measures
    ) -> KeyedTable:
        """Create a table that aggregates ``measures`` by key."""
        return cls(versions, keys, make_measure_combiner(keys, measures))

    @classmethod
    def keeping_latest(
        cls, versions: BatchTable, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedTable:
        """Create a table that keeps the latest row per key."""
        return cls(versions, keys, latest(keys, order))

    def merge(
        self,
        changes_df: DataFrame,
        batch_id: int,
        *,
        unique: bool = False,
        retain: Column | None = None,
    ) -> None:
        """Upsert a batch's changes unless the batch is already committed.

        Set ``unique`` to skip a shuffle when the input has one row per key. With ``retain``, keys that fail the
        condition after the merge are deleted.
        """
        since = (
            None if retain is not None else batch_id + 1 - _compaction_span(batch_id)
        )
        existing_df = self._versions.before(batch_id, since=since)
        if existing_df is not None:
            changes_df = changes_df.unionByName(existing_df)
        merged_df = (
            changes_df if unique and existing_df is None else self._combine(changes_df)
        )
        self._versions.replace(
            merged_df if retain is None else merged_df.filter(retain),
            batch_id,
            since=since,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Requires at least one committed merge."""
        df = self._versions.read()
        return self._combine(df) if self._versions.part_count() > 1 else df

    def before(self, batch_id: int | None, *, keys_of: DataFrame) -> DataFrame | None:
        """Read the snapshot before ``batch_id`` (the latest if ``None``), or return ``None`` if there is none.

        Only the keys in ``keys_of`` are looked up. It may contain a subset of the key columns.
        """
        keys_df = keys_of.select(*(key for key in self._keys if key in keys_of.columns))
        df = self._versions.before(batch_id, keys_of=keys_df)
        return self._combine(df) if self._versions.part_count(batch_id) > 1 else df

    def with_changes(
        self, changes_df: DataFrame, batch_id: int, *, keys_of: DataFrame
    ) -> DataFrame:
        """Combine ``changes_df``, which has one row per key, with the existing rows for the keys in ``keys_of``.

        Only rows committed before ``batch_id`` are read, so the batch never sees its own writes.
        """
        existing_df = self._versions.before(
            batch_id, keys_of=keys_of.select(*self._keys)
        )
        return (
            changes_df
            if existing_df is None
            else self._combine(changes_df.unionByName(existing_df))
        )


def make_measure_combiner(keys: Sequence[str], measures: M.Measures) -> Combiner:
    """Return a combiner that merges each measure's input values or partial aggregates by key."""
    return lambda rows: rows.groupBy(*keys).agg(*M.merge_exprs(measures))


def latest(keys: Sequence[str], order: Sequence[str]) -> Combiner:
    """Return a combiner that keeps the latest row per key according to ``order``."""
    return lambda rows: latest_per_key(rows, keys, order)


def _compaction_span(batch_id: int) -> int:
    """Count the batches to compact, including this one: the largest power of ``COMPACT_EVERY`` dividing ``batch_id + 1``."""
    span = 1
    while batch_id > 0 and (batch_id + 1) % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span
