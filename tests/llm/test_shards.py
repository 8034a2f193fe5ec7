"""Tests for sharded table lookups, both by broadcasting the shards and by routing keys to them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from eventweir.llm.shards import SHARD_SCHEMA, ShardedTable, SortedTable
from tests.feeds import collect_sorted_rows


class CallCounter:
    """Stub shard that returns its cumulative lookup call count for every key."""

    calls = 0

    @classmethod
    def from_bytes(cls, data: bytes) -> CallCounter:
        return cls()

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        self.calls += 1
        return np.full(len(keys), self.calls)


def ask_for_numbers(chunk: pa.RecordBatch):
    keys = chunk["text"].cast(pa.uint64()).to_numpy()
    return [keys], lambda values: pa.record_batch(
        {"text": chunk["text"], "answer": values}
    )


def test_batches_keys_from_multiple_chunks_into_one_shard_lookup(spark):
    sharded_table = ShardedTable(
        spark.createDataFrame([(0, 0, b"unused")], SHARD_SCHEMA), 1, [CallCounter]
    )
    input_df = spark.range(0, 24, numPartitions=24).selectExpr("string(id) AS text")
    result_df = sharded_table.map_chunks(
        input_df, ask_for_numbers, "text string, answer double", max_broadcast_bytes=0
    )
    assert collect_sorted_rows(result_df, "answer") == [(1,)] * 24


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000])
def test_lookup_returns_correct_values_for_duplicate_and_adjacent_keys(
    spark, max_broadcast_bytes
):
    table = SortedTable(np.array([1, 2, 3], dtype=np.uint64), np.array([10, 20, 30]))
    sharded_table = ShardedTable(
        spark.createDataFrame([(0, 0, table.to_bytes())], SHARD_SCHEMA),
        2,
        [SortedTable],
    )
    expected = [
        ("2", 20),
        ("1", 10),
        ("2", 20),
        (str(2**63), 0),
        ("4", 0),
        ("1", 10),
        ("1", 10),
        ("3", 30),
    ]
    input_df = (
        spark.createDataFrame(expected, "text string, answer long")
        .select("text")
        .coalesce(1)
    )
    result_df = sharded_table.map_chunks(
        input_df, ask_for_numbers, "text string, answer double", max_broadcast_bytes
    )
    assert collect_sorted_rows(result_df) == sorted(expected)
