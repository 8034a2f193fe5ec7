"""Word shingle sets and shingle frequencies (the number of sets in a corpus that contain each shingle).

Sets are processed in size-bounded batches called *parcels*. Each parcel deduplicates its shingles before sending them
to the shards that count them, and receives packed replies. Shuffle volume is therefore a few bytes per shingle
regardless of the shard count, and even a passage that appears in every third document causes little skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import (
    lengths_to_offsets,
    distinct,
    pack,
    find_run_offsets,
    unpack,
)
from eventweir.llm.shards import split_by_shard
from eventweir.llm.words import tokenize_whitespace, chunk_text_batches

SHINGLES_PER_SHARD = 1_000_000
SHINGLES_PER_PARCEL = 1_000_000
ANCHOR_BITS = 40

# Sets have 16-bit indices within a parcel. The maximum value marks a shingle shared by several of those sets.
_SHARED_SENTINEL = 0xFFFF
_FREQUENCY_COLUMNS = ("shingles", "holders", "anchors")


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes. A text of 1 to ``shingle_size`` words is a single shingle."""
    words = tokenize_whitespace(texts)
    shingles, _ = words.ngrams(shingle_size)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= shingle_size:
            shingle_sets.append(distinct(shingles[start : stop - shingle_size + 1]))
        else:
            short_text_shingles = (
                [xxhash.xxh3_64_intdigest(words.hashes[start:stop])]
                if stop > start
                else []
            )
            shingle_sets.append(np.array(short_text_shingles, dtype=np.uint64))
    return shingle_sets


def compute_fingerprints(shingle_sets: Iterable[np.ndarray]) -> np.ndarray:
    """Return the ``set_high`` and ``set_low`` halves of each set's 128-bit hash."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def count_unshared_shingles(
    texts: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Count the ``unshared`` shingles (those in no other set) per ``set_high``, omitting sets with a count of 0.

    The count is a lower bound: shingles appear shared if their truncated 32-bit hashes collide within a shard, or
    if duplicates of their set fall in different parcels.
    """
    num_shards = total_shingles // SHINGLES_PER_SHARD + 1

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcel, num_shingles = {}, 0
        for chunk in chunk_text_batches(batches):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_size)
            for fingerprint, shingles in zip(
                compute_fingerprints(shingle_sets)[0].tolist(), shingle_sets
            ):
                parcel[fingerprint], num_shingles = shingles, num_shingles + len(
                    shingles
                )
                if (
                    num_shingles >= SHINGLES_PER_PARCEL
                    or len(parcel) == _SHARED_SENTINEL
                ):
                    yield _marks(parcel, num_shards)
                    parcel, num_shingles = {}, 0
        if num_shingles:
            yield _marks(parcel, num_shards)

    packets = texts.mapInArrow(
        build_packets,
        "shard long, marks binary, parcel long, members binary, names binary",
    )
    replies = packets.groupBy("shard").applyInArrow(
        _filter_singleton_members, "parcel long, members binary, names binary"
    )
    return replies.groupBy("parcel").applyInArrow(
        _count_members, "set_high long, unshared long"
    )


def map_with_shingle_ranks(
    sets_df: DataFrame,
    total_shingles: int,
    map_fn: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to parcels of a materialized table of ``node`` and packed ``shingles``, with each set's ranks.

    Rarer shingles have lower ranks, and a shingle found in only one set has rank 0. In any other rank, the lowest
    ``ANCHOR_BITS`` bits are the shingle's *anchor*: the minimum hash of the nodes that contain it. Near-duplicates
    therefore have few distinct anchors across all their shingles.
    """
    num_shards = total_shingles // SHINGLES_PER_SHARD + 1
    num_parcels = total_shingles // SHINGLES_PER_PARCEL + 1

    def build_packets(group_key: tuple, parcel: pa.Table) -> pa.Table:
        shingles, offsets = unpack(parcel["shingles"], np.uint64)
        anchors = np.repeat(parcel["anchor"].to_numpy(), np.diff(offsets))
        *aggregates, _ = _aggregate_shingles(shingles, np.ones_like(anchors), anchors)
        shard_ids, offsets = split_by_shard(aggregates[0], num_shards)
        columns = [
            np.full_like(shard_ids, group_key[0].as_py()),
            shard_ids,
            *(pack(column, offsets) for column in aggregates),
        ]
        return pa.table(columns, ["sender", "shard", *_FREQUENCY_COLUMNS])

    def process_parcel(parcel: pa.Table, replies: pa.Table) -> pa.Table:
        shingles, offsets = unpack(parcel["shingles"], np.uint64)
        ranks = unpack(replies.sort_by("shard")["ranks"], np.int64)[0][
            np.unique(shingles, return_inverse=True)[1]
        ]
        return map_fn(
            parcel.drop_columns(["parcel", "anchor"]), np.split(ranks, offsets[1:-1])
        )

    def group_by_parcel():
        node_hash = F.shiftrightunsigned(F.xxhash64("node"), 64 - ANCHOR_BITS)
        return sets_df.withColumns(
            {"anchor": node_hash, "parcel": node_hash % num_parcels}
        ).groupBy("parcel")

    packets = group_by_parcel().applyInArrow(
        build_packets,
        "sender long, shard long, shingles binary, holders binary, anchors binary",
    )
    replies = packets.groupBy("shard").applyInArrow(
        _rank_shingles, "sender long, shard long, ranks binary"
    )
    return (
        group_by_parcel()
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(process_parcel, schema)
    )


def _marks(parcel: dict[int, np.ndarray], num_shards: int) -> pa.RecordBatch:
    """Pack the shingles' low 32 bits and set indices per shard. Only the first packet carries the set fingerprints."""
    fingerprints = np.array(list(parcel))
    shingles = np.concatenate(list(parcel.values()))
    members = np.repeat(
        np.arange(len(parcel), dtype=np.uint16),
        [len(shingle_set) for shingle_set in parcel.values()],
    )
    order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[order])
    shingles = shingles[order[run_offsets[:-1]]]
    members = members[order[run_offsets[:-1]]]
    members[np.diff(run_offsets) > 1] = _SHARED_SENTINEL
    shard_ids, offsets = split_by_shard(shingles, num_shards)
    columns = {
        "shard": shard_ids,
        "marks": pack(shingles.astype(np.uint32), offsets),
        "parcel": np.full_like(shard_ids, xxhash.xxh3_64_intdigest(fingerprints) >> 1),
        "members": pack(members, offsets),
        "names": pack(fingerprints, np.sign(offsets) * len(fingerprints)),
    }
    return pa.record_batch(columns)


def _filter_singleton_members(packets: pa.Table) -> pa.Table:
    """Filter a shard's packets to the ``members`` (set indices) whose shingle hash occurs exactly once."""
    (hashes, offsets), (members, _) = unpack(packets["marks"], np.uint32), unpack(
        packets["members"], np.uint16
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_singleton = (counts == 1)[inverse] & (members != _SHARED_SENTINEL)
    singleton_members = pack(
        members[is_singleton], lengths_to_offsets(is_singleton)[offsets]
    )
    return pa.table(
        {
            "parcel": packets["parcel"],
            "members": singleton_members,
            "names": packets["names"],
        }
    )


def _count_members(replies: pa.Table) -> pa.Table:
    (fingerprints, _), (members, _) = unpack(replies["names"], np.int64), unpack(
        replies["members"], np.uint16
    )
    counts = np.bincount(members, minlength=len(fingerprints))[: len(fingerprints)]
    return pa.table({"set_high": fingerprints, "unshared": counts}).filter(counts > 0)


def _rank_shingles(packets: pa.Table) -> pa.Table:
    columns, (offsets, *_) = zip(
        *(unpack(packets[name], np.int64) for name in _FREQUENCY_COLUMNS)
    )
    _, frequencies, anchors, inverse = _aggregate_shingles(*columns)
    ranks = np.where(
        frequencies > 1,
        (128 * np.log2(frequencies)).astype(np.int64) << ANCHOR_BITS | anchors,
        0,
    )
    return packets.select(["sender", "shard"]).append_column(
        "ranks", pack(ranks[inverse], offsets)
    )


def _aggregate_shingles(
    shingles: np.ndarray, frequencies: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct shingles, their total frequencies, their minimum anchors and the inverse indices."""
    shingles, inverse = np.unique(shingles, return_inverse=True)
    min_anchors = np.full(len(shingles), 1 << ANCHOR_BITS)
    np.minimum.at(min_anchors, inverse, anchors)
    return (
        shingles,
        np.bincount(inverse, frequencies).astype(np.int64),
        min_anchors,
        inverse,
    )
