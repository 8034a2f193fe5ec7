"""Deduplicate lines across documents, using an index that supports incremental inserts and deletes.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is
*common* if it has at least ``min_length`` code points and occurs in at least ``min_documents`` documents. All
lines with a common key are dropped, except in the document with the largest ``doc_id`` that contains the key.

The index stores exact reference counts per key and document. Sharded cuckoo filters hold the common keys, so that
only the lines which pass a filter are joined with the exact table. A key is inserted into its filter when its count
reaches the threshold and deleted when it falls below. The exact counts guarantee that no other key is ever deleted.

Rows that share a ``doc_id`` count as one document, as do all rows with a null id, which sorts below any other. A null
or empty text is treated as one empty line and left unchanged. A text whose lines are all dropped becomes empty.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir import folders
from eventweir.llm.cuckoo import MAX_BUCKETS, SLOTS, CuckooFilter
from eventweir.llm.shards import MAX_BROADCAST_BYTES, SHARD_SCHEMA, ShardedTable
from eventweir.llm.tables import (
    ROW_KEY_TYPE,
    doc_id,
    row_key,
    scratch,
    make_temp_column_names,
    materialize,
    text_or_empty,
)
from eventweir.llm.words import WHITESPACE, chunk_text_batches
from eventweir.plans.salting import lookup_join

MAX_LOAD_FACTOR = 0.9
MAX_SEGMENTS = 16

_LINE_KEY = ["key_high", "key_low"]
_REFERENCES_SCHEMA = "key_high long, key_low long, doc_id long, refs long"
_COMMON_LINES_SCHEMA = "key_high long, key_low long, documents long, keeper long"


@dataclass(frozen=True)
class _IndexSnapshot:
    """Metadata for one version of the index: its settings, table names and filter dimensions."""

    min_length: int
    min_documents: int
    number: int = 0
    segments: tuple[str, ...] = ()
    common: str | None = None
    filters: str | None = None
    shards: int = 1
    buckets: int = 1


class LineIndex:
    """An index of the lines in a corpus, stored in ``folder`` (by default a new one under the shared folder).

    Reopening a folder resumes from its last committed version. An update writes new tables and then a manifest
    that lists them, so a failed update has no effect. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_length: int = 20,
        min_documents: int = 3,
        max_buckets: int = MAX_BUCKETS,
    ) -> None:
        self.spark = spark
        self.folder = folder or folders.make_unique_path(spark, "line-index")
        self._max_buckets = max_buckets
        self._version = self._last_version() or _IndexSnapshot(
            min_length, min_documents
        )
        if (self._version.min_length, self._version.min_documents) != (
            min_length,
            min_documents,
        ):
            raise ValueError(
                f"the index in {self.folder} was built with another min_length or min_documents"
            )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add the lines of ``docs`` to the index. Reinserting a document does not change deduplication results."""
        min_length = self._version.min_length

        def extract_references(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches):
                yield _hash_lines(chunk, min_length).select([*_LINE_KEY, "doc_id"])

        lines = docs.select(doc_id(), text_or_empty()).mapInArrow(
            extract_references, "key_high long, key_low long, doc_id long"
        )
        return self._apply(lines.withColumn("refs", F.lit(1).cast("long")))

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove the documents with the ``doc_id`` values of ``docs``, as if they had never been inserted."""
        nullable_id = F.struct(doc_id()).alias("id")
        references = self._read(_REFERENCES_SCHEMA, *self._version.segments).select(
            "*", nullable_id
        )
        ref_counts = _sum_reference_counts(
            references.join(docs.select(nullable_id), "id", "semi")
        )
        return self._apply(ref_counts.withColumn("refs", -F.col("refs")))

    def common_keys(self) -> DataFrame:
        """Return each common key's hash, its number of ``documents`` and the ``keeper`` document that retains it."""
        return self._read(_COMMON_LINES_SCHEMA, self._version.common)

    def deduplicate(
        self,
        docs: DataFrame,
        dropped: str | None = "dropped",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return ``docs`` with their common lines removed. The index is not modified.

        Unless ``dropped`` is ``None``, it names a column that maps zero-based line numbers to the dropped lines.
        """
        key_col, line_nos_col, lines_col = make_temp_column_names(docs, 3)
        duplicates = self._drops(docs, max_broadcast_bytes).toDF(key_col, line_nos_col)
        has_duplicates = F.col(line_nos_col).isNotNull()
        joined = docs.withColumn(key_col, row_key()).join(duplicates, key_col, "left")
        joined = joined.withColumn(
            lines_col, F.when(has_duplicates, F.split("text", "\n"))
        )

        def select_lines(indices: Column) -> Column:
            return F.transform(indices, lambda i: F.col(lines_col)[i])

        retained_lines = select_lines(
            F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), line_nos_col)
        )
        output_columns = {
            "text": F.when(
                has_duplicates, F.array_join(retained_lines, "\n")
            ).otherwise(F.col("text"))
        }
        if dropped is not None:
            dropped_indices = F.coalesce(line_nos_col, F.array().cast("array<int>"))
            output_columns[dropped] = F.map_from_arrays(
                dropped_indices, select_lines(dropped_indices)
            )
        return joined.withColumns(output_columns).drop(key_col, line_nos_col, lines_col)

    def _drops(self, docs: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return the row key and the sorted line numbers to drop for each affected row."""
        min_length = self._version.min_length

        def prepare_lookup(chunk: pa.RecordBatch):
            lines = _hash_lines(chunk, min_length)
            return [
                lines["key_high"].to_numpy().view(np.uint64)
            ], lambda hits: lines.filter(hits > 0)

        filters = ShardedTable(
            self._read(SHARD_SCHEMA, self._version.filters),
            self._version.shards,
            [CuckooFilter],
        )
        schema = f"row_key {ROW_KEY_TYPE}, line_no int, key_high long, key_low long"
        with scratch(self.spark) as materialize_temp:
            candidates = materialize_temp(
                filters.map_chunks(
                    docs.select(row_key(), text_or_empty()),
                    prepare_lookup,
                    schema,
                    max_broadcast_bytes,
                )
            )
            duplicates = lookup_join(candidates, self.common_keys(), _LINE_KEY).filter(
                "NOT row_key.doc_id <=> keeper"
            )
            return materialize(
                duplicates.groupBy("row_key").agg(
                    F.sort_array(F.collect_set("line_no")).alias("line_nos")
                )
            )

    def _apply(self, deltas: DataFrame) -> LineIndex:
        """Append reference count deltas, recount only the affected keys and commit a new version."""
        previous = self._version
        segment = self._write(deltas)
        segments = (*previous.segments, segment)
        references = self._read(_REFERENCES_SCHEMA, *segments)
        if previous.segments:
            affected_keys = (
                self._read(_REFERENCES_SCHEMA, segment).select(_LINE_KEY).distinct()
            )
            recounted = self._common_among(
                lookup_join(references, affected_keys, _LINE_KEY, "semi")
            )
            common = self._write(
                self.common_keys()
                .join(affected_keys, _LINE_KEY, "anti")
                .unionByName(recounted)
            )
        else:
            common = self._write(self._common_among(references))
        if len(segments) > MAX_SEGMENTS:
            segments = (self._write(_sum_reference_counts(references)),)

        snapshot = self._with_filters(
            replace(
                previous, number=previous.number + 1, segments=segments, common=common
            )
        )
        manifest_path = (
            f"{self.folder}/versions/{snapshot.number:09d}-{uuid.uuid4().hex}"
        )
        self.spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(snapshot)))
        ).write.text(manifest_path)
        self._version = snapshot
        return self

    def _common_among(self, references: DataFrame) -> DataFrame:
        counts = (
            _sum_reference_counts(references)
            .groupBy(_LINE_KEY)
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        )
        return counts.filter(F.col("documents") >= self._version.min_documents)

    def _with_filters(self, snapshot: _IndexSnapshot) -> _IndexSnapshot:
        """Insert and delete the keys that crossed the threshold, or build larger filters if they are over capacity."""
        old_keys = self.common_keys()
        new_keys = self._read(_COMMON_LINES_SCHEMA, snapshot.common)
        filters = self._read(SHARD_SCHEMA, snapshot.filters)
        min_buckets = math.ceil(new_keys.count() / (SLOTS * MAX_LOAD_FACTOR))
        if min_buckets > snapshot.shards * snapshot.buckets:
            buckets = min(1 << min_buckets.bit_length(), self._max_buckets)
            snapshot = replace(
                snapshot,
                shards=(1 << min_buckets.bit_length()) // buckets,
                buckets=buckets,
            )
            filters = filters.limit(0)
            changes = new_keys.withColumn("enters", F.lit(True))
        else:
            inserts = new_keys.join(old_keys, _LINE_KEY, "anti")
            deletes = old_keys.join(new_keys, _LINE_KEY, "anti")
            changes = inserts.withColumn("enters", F.lit(True)).union(
                deletes.withColumn("enters", F.lit(False))
            )

        def update_shard(
            group_key: tuple, stored: pa.Table, keys: pa.Table
        ) -> pa.Table:
            data = (
                stored["data"][0].as_py()
                if len(stored)
                else CuckooFilter.empty(snapshot.buckets).to_bytes()
            )
            cuckoo = CuckooFilter.from_bytes(bytearray(data))
            hashes = keys["key_high"].to_numpy()
            is_insert = keys["enters"].to_numpy()
            cuckoo.delete(hashes[~is_insert])
            cuckoo.insert(np.sort(hashes[is_insert]))
            return pa.table(
                {
                    "kind": [0],
                    "shard": [group_key[0].as_py()],
                    "data": [cuckoo.to_bytes()],
                }
            )

        shard = F.shiftright(
            F.shiftrightunsigned("key_high", 32) * snapshot.shards, 32
        ).alias("shard")
        by_shard = filters.groupBy("shard").cogroup(
            changes.select(shard, "key_high", "enters").groupBy("shard")
        )
        return replace(
            snapshot,
            filters=self._write(by_shard.applyInArrow(update_shard, SHARD_SCHEMA)),
        )

    def _last_version(self) -> _IndexSnapshot | None:
        manifests = folders.glob_paths(self.spark, f"{self.folder}/versions/*/part-*")
        return (
            _IndexSnapshot(**json.loads(self.spark.read.text(manifests[-1]).first()[0]))
            if manifests
            else None
        )

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        materialize(rows, f"{self.folder}/tables/{name}")
        return name

    def _read(self, schema: str, *names: str | None) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/tables/{name}" for name in names if name)
        )


def restore_text(text: Column, dropped: Column, n_lines: Column) -> Column:
    """Reconstruct the original of a deduplicated ``text`` from its ``dropped`` lines and original line count."""
    retained_indices = F.array_except(
        F.sequence(F.lit(0), n_lines.cast("int") - 1), F.map_keys(dropped)
    )
    retained_lines = F.map_from_arrays(
        retained_indices, F.slice(F.split(text, "\n"), 1, F.size(retained_indices))
    )
    return F.array_join(
        F.sort_array(F.map_entries(F.map_concat(retained_lines, dropped)))["value"],
        "\n",
    )


def _sum_reference_counts(references: DataFrame) -> DataFrame:
    return (
        references.groupBy(*_LINE_KEY, "doc_id")
        .agg(F.sum("refs").alias("refs"))
        .filter("refs > 0")
    )


def _hash_lines(chunk: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the input columns except ``text``, the line number and the key hash for each sufficiently long line."""
    lines = pc.split_pattern(chunk["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE))
    key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    row_indices = pc.list_parent_indices(lines).to_numpy()[key_indices]
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(key_indices).cast(pa.large_binary()).to_pylist(),
        )
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    line_nos = (key_indices - lines.offsets.to_numpy()[row_indices]).astype(np.int32)
    metadata = chunk.drop_columns("text").take(row_indices)
    return pa.record_batch(
        [*metadata.columns, line_nos, high, low],
        [*metadata.column_names, "line_no", *_LINE_KEY],
    )
