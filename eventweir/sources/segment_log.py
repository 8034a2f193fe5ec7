"""A message log stored as sorted segment files with an index, similar to a broker's tiered storage.

Each append writes a manifest (``listing``) with one row per shard and segment. The index summarizes it in one row per
shard, so readers open only the manifests beyond their offsets. An index row may also reference a segment directly.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.folders import SAFE_APPEND_OPTIONS, resolve_arrow_filesystem
from eventweir.sources.sharded_log import ShardedLog, OffsetRange

_SHARD_COLUMNS = ["topic", "partition_id"]
_POSITION_COLUMNS = [*_SHARD_COLUMNS, "log_offset"]
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["topic", "segment", "listing"], pa.string())
    | dict.fromkeys(["partition_id", "first", "last"], pa.int64())
)


def append_segments(messages_df: DataFrame, log_dir: str) -> None:
    """Deduplicate messages and append them to the log. Offsets must be greater than those already in each shard."""
    write_id = uuid.uuid4().hex
    segment_dir = f"segments/{write_id}"
    manifest_dir = f"listings/{write_id}"
    deduped_df = messages_df.select(*_POSITION_COLUMNS, "payload").distinct()
    deduped_df.repartitionByRange(*_POSITION_COLUMNS).sortWithinPartitions(
        *_POSITION_COLUMNS
    ).write.parquet(f"{log_dir}/{segment_dir}")

    written_df = messages_df.sparkSession.read.schema(deduped_df.schema).parquet(
        f"{log_dir}/{segment_dir}"
    )
    segment_path = F.concat(F.lit(f"{segment_dir}/"), "_metadata.file_name").alias(
        "segment"
    )
    segments_df = written_df.groupBy(*_SHARD_COLUMNS, segment_path).agg(
        F.min("log_offset").alias("first"), F.max("log_offset").alias("last")
    )
    segments_df.write.parquet(f"{log_dir}/{manifest_dir}")

    manifest_df = messages_df.sparkSession.read.schema(segments_df.schema).parquet(
        f"{log_dir}/{manifest_dir}"
    )
    index_df = (
        manifest_df.groupBy(*_SHARD_COLUMNS)
        .agg(F.max("last").alias("last"))
        .withColumn("listing", F.lit(manifest_dir))
    )
    # A single index file becomes visible atomically, so readers cannot advance past a segment that is not indexed yet.
    index_df.repartition(1).write.options(**SAFE_APPEND_OPTIONS).parquet(
        f"{log_dir}/index", mode="append"
    )


class SegmentLog(ShardedLog):
    """Reads a log written by ``append_segments``, with one shard per topic partition."""

    schema = "topic string, partition_id bigint, log_offset bigint, payload binary"

    def __init__(self, log_dir: str):
        self._files, self._folder = resolve_arrow_filesystem(log_dir)

    def stretches(self) -> Iterator[OffsetRange]:
        return self.stretches_after({})

    def ends(self) -> dict[str, int]:
        index = self._dataset("index").to_table(
            [*_SHARD_COLUMNS, "last"], use_threads=False
        )
        end_offsets = index.group_by(_SHARD_COLUMNS, use_threads=False).aggregate(
            [("last", "max")]
        )
        return {_shard_id(row): row["last_max"] for row in end_offsets.to_pylist()}

    def stretches_after(self, offsets: Mapping[str, int]) -> Iterator[OffsetRange]:
        offset_rows = [
            dict(zip(_SHARD_COLUMNS, json.loads(shard)), last=offset)
            for shard, offset in offsets.items()
        ]
        consumed_offsets = (
            pa.Table.from_pylist(offset_rows, _INDEX_SCHEMA)
            .select([*_SHARD_COLUMNS, "last"])
            .rename_columns({"last": "taken"})
        )
        is_unread = pc.field("taken").is_null() | (pc.field("last") > pc.field("taken"))

        def load_unread_entries(path: str) -> list[dict]:
            entries = (
                self._dataset(path)
                .to_table(use_threads=False)
                .join(consumed_offsets, _SHARD_COLUMNS, use_threads=False)
            )
            return entries.filter(is_unread).to_pylist()

        index_rows = load_unread_entries("index")
        manifest_rows = [
            row
            for manifest_dir in {row["listing"] for row in index_rows} - {None}
            for row in load_unread_entries(manifest_dir)
        ]
        offset_ranges = (
            OffsetRange(_shard_id(row), row["first"], row["last"], row["segment"])
            for row in index_rows + manifest_rows
        )
        yield from sorted(
            (r for r in offset_ranges if r.location), key=lambda r: (r.shard, r.first)
        )

    def open(self, offset_range: OffsetRange) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._folder}/{offset_range.location}")

    def read(
        self, handle: pa.NativeFile, offset_range: OffsetRange
    ) -> Iterator[pa.RecordBatch]:
        topic, partition_id = json.loads(offset_range.shard)
        offset = pc.field("log_offset")
        in_shard = (pc.field("topic") == topic) & (
            pc.field("partition_id") == partition_id
        )
        in_range = (
            in_shard & (offset >= offset_range.first) & (offset <= offset_range.last)
        )
        # Predicate pushdown uses Parquet statistics to skip row groups outside the offset range.
        return (
            ds.ParquetFileFormat()
            .make_fragment(handle)
            .to_batches(filter=in_range, use_threads=False)
        )

    def close(self, handle: pa.NativeFile) -> None:
        handle.close()

    def _dataset(self, path: str) -> ds.Dataset:
        return ds.dataset(
            f"{self._folder}/{path}", _INDEX_SCHEMA, filesystem=self._files
        )


def _shard_id(row: dict) -> str:
    return json.dumps([row["topic"], row["partition_id"]])
