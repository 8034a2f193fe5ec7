"""Lookups of text hashes in data structures sharded by hash range.

If the total shard size is within a limit, the shards are broadcast and the texts are processed in one scan. Otherwise
each chunk's distinct hashes are shuffled to their shards and the values are shuffled back. The result is the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.llm.arrays import (
    distinct,
    search_sorted,
    pack,
    find_run_offsets,
    hash_to_range,
    unpack,
)
from eventweir.llm.tables import with_row_id, materialize
from eventweir.llm.words import chunk_text_batches
from eventweir.plans.sampling import get_shuffle_partitions

SHARD_SCHEMA = "kind long, shard long, data binary"
MAX_BROADCAST_BYTES = 192 << 20

_CHUNK_BYTES = 2 << 20

# Takes a chunk of rows and returns the keys to look up in each kind of structure, plus a callback that builds the
# chunk's result from one array of looked-up values per kind.
LookupFunction = Callable[
    [pa.RecordBatch], tuple[Sequence[np.ndarray], Callable[..., pa.RecordBatch]]
]


class Shard(Protocol):
    """One shard of a data structure that maps 64-bit keys to numbers."""

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard: ...

    def look_up(self, keys: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class SortedTable:
    """A shard that maps sorted keys to exact integers below 2 ** 53. Missing keys map to 0."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> SortedTable:
        return cls(*np.frombuffer(data, np.uint64).reshape(2, -1))

    def to_bytes(self) -> bytes:
        return self.keys.tobytes() + self.values.astype(np.uint64).tobytes()

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        found, indices = search_sorted(self.keys, keys)
        values = np.zeros(len(keys))
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class ShardedTable:
    """A materialized ``table`` of ``SHARD_SCHEMA`` with ``count`` shards per kind. Keys of a missing shard map to 0."""

    table: DataFrame
    count: int
    kinds: Sequence[type[Shard]]

    def map_chunks(
        self,
        df: DataFrame,
        lookup_fn: LookupFunction,
        schema: str,
        max_broadcast_bytes: int,
    ) -> DataFrame:
        """Apply ``lookup_fn`` to each chunk of ``df`` and return the results. The ``text`` column must not be null."""
        total_bytes = self.table.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        return (
            self._in_place(df, lookup_fn, schema)
            if total_bytes <= max_broadcast_bytes
            else self._routed(df, lookup_fn, schema)
        )

    def _in_place(
        self, df: DataFrame, lookup_fn: LookupFunction, schema: str
    ) -> DataFrame:
        sc = df.sparkSession.sparkContext
        num_shards = self.count
        kinds = self.kinds
        broadcasts = {
            (kind, shard_id): sc.broadcast(bytes(data))
            for kind, shard_id, data in self.table.toLocalIterator()
        }

        def lookup_keys(kind: int, keys: np.ndarray) -> np.ndarray:
            keys, inverse = _deduplicate_keys(keys)
            shard_ids, offsets = split_by_shard(keys, num_shards)
            values = np.zeros(len(keys))
            for shard_id, (start, stop) in zip(
                shard_ids.tolist(), pairwise(offsets.tolist())
            ):
                if (kind, shard_id) in broadcasts:
                    values[start:stop] = (
                        kinds[kind]
                        .from_bytes(broadcasts[kind, shard_id].value)
                        .look_up(keys[start:stop])
                    )
            return values[inverse]

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys_by_kind, build_result in map(
                lookup_fn, chunk_text_batches(batches, _CHUNK_BYTES)
            ):
                yield build_result(
                    *(lookup_keys(kind, keys) for kind, keys in enumerate(keys_by_kind))
                )

        return df.mapInArrow(process_partition, schema)

    def _routed(
        self, df: DataFrame, lookup_fn: LookupFunction, schema: str
    ) -> DataFrame:
        num_shards = self.count
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        chunks_df = materialize(
            with_row_id(df.mapInArrow(_serialize_chunks, "rows binary"), "chunk")
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized, chunk_id in zip(
                    batch["rows"], batch["chunk"].to_pylist()
                ):
                    for kind, keys in enumerate(
                        map(distinct, lookup_fn(_deserialize_chunk(serialized))[0])
                    ):
                        shard_ids, offsets = split_by_shard(keys, num_shards)
                        columns = [
                            np.full_like(shard_ids, kind),
                            shard_ids,
                            pack(keys, offsets),
                            np.full_like(shard_ids, chunk_id),
                        ]
                        yield pa.record_batch(
                            columns, ["kind", "shard", "data", "chunk"]
                        )

        def merge_replies(chunk: pa.Table, replies: pa.Table) -> pa.Table:
            keys_by_kind, build_result = lookup_fn(_deserialize_chunk(chunk["rows"][0]))
            replies, values = replies.sort_by("shard"), []
            for kind, keys in enumerate(keys_by_kind):
                kind_values, _ = unpack(
                    replies["data"].filter(pc.equal(replies["kind"], kind)), np.float64
                )
                values.append(kind_values[_deduplicate_keys(keys)[1]])
            return pa.Table.from_batches([build_result(*values)]).cast(arrow_schema)

        replies_df = self._answers(
            chunks_df.mapInArrow(build_requests, f"{SHARD_SCHEMA}, chunk long")
        )
        return (
            chunks_df.groupBy("chunk")
            .cogroup(replies_df.groupBy("chunk"))
            .applyInArrow(merge_replies, schema)
        )

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        """Shuffle packets of keys to their shards and look them up. Shards are replicated to keep all tasks busy.

        Each chunk has one packet per shard, so a larger corpus has far more and smaller packets. All of a shard's
        packets in a batch are therefore looked up together, so that the cost scales with the number of keys.
        """
        kinds = self.kinds
        num_replicas = math.ceil(get_shuffle_partitions(requests_df) / self.count)

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_cache = {}
            for batch in batches:
                run_offsets = find_run_offsets(
                    batch["kind"].to_numpy(), batch["shard"].to_numpy()
                )
                for start, stop in pairwise(run_offsets.tolist()):
                    packets = batch.slice(start, stop - start)
                    shard_key = packets["kind"][0].as_py(), packets["shard"][0].as_py()
                    if num_shard_rows := packets["chunk"].null_count:
                        shard_cache = {
                            shard_key: kinds[shard_key[0]].from_bytes(
                                packets["data"][0].as_py()
                            )
                        }
                    if num_shard_rows < len(packets):
                        yield _lookup_packets(
                            shard_cache.get(shard_key), packets.slice(num_shard_rows)
                        )

        replicas_df = self.table.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        salted_df = requests_df.withColumn(
            "copy", F.pmod(F.hash("chunk"), F.lit(num_replicas))
        )
        combined_df = salted_df.unionByName(
            replicas_df, allowMissingColumns=True
        ).repartition("kind", "shard", "copy")
        sorted_df = combined_df.sortWithinPartitions(
            "shard", "kind", F.isnotnull("chunk")
        )
        return sorted_df.drop("copy").mapInArrow(process_requests, requests_df.schema)


def split_by_shard(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards that ``sorted_keys`` map to, and the offsets of each shard's slice of the keys."""
    shard_ids = hash_to_range(sorted_keys, num_shards)
    offsets = find_run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices, like ``np.unique(keys, return_inverse=True)``.

    Each key's index replaces its lowest bits, so a plain sort can be used instead of a slower ``argsort``. That fails
    only if two keys differ in just those bits, which is rare for hashes; ``np.unique`` is the fallback.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(order)
    inverse = np.empty_like(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        return np.unique(keys, return_inverse=True)
    run_offsets = find_run_offsets(sorted_keys)
    inverse[order] = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    return sorted_keys.take(run_offsets[:-1]), inverse


def _lookup_packets(shard: Shard | None, packets: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the keys in each packet with their values from ``shard``, or with 0 if the shard is missing."""
    keys, offsets = unpack(packets["data"], np.uint64)
    values = np.zeros(len(keys))
    if shard is not None:
        keys, inverse = _deduplicate_keys(keys)
        values[:] = shard.look_up(keys)[inverse]
    return packets.set_column(
        packets.schema.get_field_index("data"), "data", pack(values, offsets)
    )


def _serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_chunk(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized.as_py()).read_next_batch()
