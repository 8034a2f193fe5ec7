"""Find similar pairs of shingle sets using T-occurrence search over local inverted indexes.

*Neighbourhoods.* With shingles sorted from rare to frequent, two similar sets must share a shingle in their prefixes
(the prefix filter of Chaudhuri et al., 2006). The anchor of each prefix shingle acts as a blocking key, and the sets
with that anchor form a neighbourhood. Every similar pair therefore shares a neighbourhood, while boilerplate
generates no candidates. A member's ``room`` is its suffix length, counted from the first shingle with that anchor,
and is an upper bound on the overlap of pairs that first match there. A pair is owned by the lowest anchor at which
both bounds reach the required overlap.

*Tiles.* In a neighbourhood, the members that could be the smaller set of a pair are indexed, and all members are
queries. Both sides are hash-partitioned into blocks of bounded size, and a task runs one query block against the
inverted index of one indexed block. It emits link counts and a spanning forest, so pairs are never materialized.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import unpack
from eventweir.llm.divide_skip import InvertedIndex
from eventweir.llm.shingles import ANCHOR_BITS, map_with_shingle_ranks
from eventweir.llm.tables import Materializer
from eventweir.plans.salting import lookup_join
from eventweir.plans.sampling import get_shuffle_partitions

_TILE_KEY = ["anchor", "part", "tile"]
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 256


def build_neighbourhoods(
    sets: DataFrame, total_shingles: int, threshold: Fraction
) -> DataFrame:
    """Return each set's ``node``, ``copies``, ``shingles``, ``size``, ascending ``anchors`` and their ``rooms``."""

    def add_prefix_columns(batch: pa.Table, ranks: list[np.ndarray]) -> pa.Table:
        anchors, overlap_bounds = zip(
            *(_compute_prefix(set_ranks, threshold) for set_ranks in ranks)
        )
        columns = [
            *batch.columns,
            [len(set_ranks) for set_ranks in ranks],
            list(anchors),
            list(overlap_bounds),
        ]
        return pa.table(columns, [*batch.column_names, "size", "anchors", "rooms"])

    schema = "node long, copies long, shingles binary, size long, anchors array<long>, rooms array<long>"
    return map_with_shingle_ranks(
        sets.select("node", "copies", "shingles"),
        total_shingles,
        add_prefix_columns,
        schema,
    )


@dataclass(frozen=True)
class NeighbourhoodSearch:
    """Similarity search over the materialized output of ``build_neighbourhoods``.

    Results have one row per tile and linked ``node``, with the ``root`` of its component in that tile and ``links``,
    the total ``copies`` of the sets it is linked to.
    """

    sets: DataFrame
    threshold: Fraction
    shingles_per_block: int
    keep: Materializer

    def all_links(self) -> DataFrame:
        """Find all links, counting each exactly once."""
        return self._search(self._members())

    def spanning_links(self) -> DataFrame:
        """Find enough links to preserve the connected components, in linear time for large near-duplicate clusters.

        In a neighbourhood that spans several blocks, all members are first compared with a pivot, the member with the
        highest ``room / size``. Those that match it form the core and need not be compared with each other.
        """
        members = self._members()
        pivot_node = F.max(F.struct(F.col("room") / F.col("size"), "node"))["node"]
        pivots = members.groupBy("anchor").agg(
            pivot_node.alias("pivot"), F.sum("weight").alias("weight")
        )
        pivots = self.keep(
            pivots.filter(F.col("weight") > self.shingles_per_block).drop("weight")
        )
        if pivots.isEmpty():
            return self._search(members)

        is_pivot = F.col("node") == F.col("pivot")
        with_pivots = lookup_join(members, pivots, ["anchor"]).withColumns(
            {"indexed": is_pivot, "asks": ~is_pivot}
        )
        pivot_links = self.keep(self._search(self.keep(with_pivots), owned_only=False))
        core = pivot_links.select(
            "anchor", "node", F.lit(True).alias("core")
        ).distinct()
        members = members.join(core, ["anchor", "node"], "left")
        in_core = F.isnotnull("core")
        indexed = F.col("indexed")
        all_to_non_core = members.withColumn("indexed", indexed & ~in_core)
        non_core_to_core = members.withColumns(
            {"part": F.lit(1), "indexed": indexed & in_core, "asks": ~in_core}
        )
        return pivot_links.union(
            self._search(self.keep(all_to_non_core.union(non_core_to_core)))
        )

    def _members(self) -> DataFrame:
        numerator, denominator = self.threshold.as_integer_ratio()
        members = self.sets.select(
            "node",
            "size",
            F.inline(F.arrays_zip("anchors", "rooms")).alias("anchor", "room"),
        )
        columns = {
            "weight": F.greatest("size", F.lit(_MIN_WEIGHT)),
            "part": F.lit(0),
            "indexed": F.col("room") * (numerator + denominator)
            >= F.col("size") * 2 * numerator,
            "asks": F.lit(True),
        }
        return members.withColumns(columns)

    def _search(self, members: DataFrame, owned_only: bool = True) -> DataFrame:
        def count_blocks(role: str) -> Column:
            return F.ceil(
                F.sum(F.when(F.col(role), F.col("weight"))) / self.shingles_per_block
            )

        def get_tile_ids(
            role: str, start: Column, step: Column, count: Column
        ) -> Column:
            return F.when(
                F.col(role), F.sequence(start, start + step * (count - 1), step)
            ).otherwise(F.array())

        grids = members.groupBy("anchor", "part").agg(
            count_blocks("indexed"), count_blocks("asks"), F.count("*")
        )
        grids = (
            grids.toDF("anchor", "part", "high", "wide", "members")
            .dropna()
            .filter("members > 1")
        )
        # The tiles form a grid. Replicate each indexed member across one row, and each query across one column.
        height = F.col("high")
        width = F.col("wide")
        tile = F.col("tile")
        row, column = (
            F.pmod(F.xxhash64("node", "anchor"), count) for count in (height, width)
        )
        row_tiles = get_tile_ids("indexed", row * width, F.lit(1), width)
        column_tiles = get_tile_ids("asks", column, width, height)
        with_grids = lookup_join(members, grids, ["anchor", "part"])
        tiled = with_grids.withColumn(
            "tile", F.explode(F.array_union(row_tiles, column_tiles))
        )
        roles = {
            "indexed": tile - tile % width == row * width,
            "asks": tile % width == column,
        }
        tiled = tiled.select(
            *_TILE_KEY,
            "node",
            *((F.col(role) & in_tile).alias(role) for role, in_tile in roles.items()),
        )
        tiled_sets = tiled.join(self.sets, "node")
        threshold = self.threshold

        def search(rows: pa.Table) -> pa.Table:
            return _search_tile(rows, threshold, owned_only)

        # Tiles are compute-heavy for their size, so Spark must not coalesce the partitions by size.
        by_tile = tiled_sets.repartition(
            get_shuffle_partitions(tiled_sets), *_TILE_KEY
        ).groupBy(_TILE_KEY)
        return by_tile.applyInArrow(
            search, "anchor long, node long, root long, links long"
        )


def _compute_prefix(
    ranks: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix anchors, at least one of which any similar set shares, and the overlap bound at each."""
    prefix = np.sort(ranks)[: int(len(ranks) * (1 - threshold)) + 1]
    unshared_count = np.searchsorted(prefix, 1)
    anchors, positions = np.unique(
        prefix[unshared_count:] & ((1 << ANCHOR_BITS) - 1), return_index=True
    )
    return anchors, len(ranks) - unshared_count - positions


def _search_tile(tile: pa.Table, threshold: Fraction, owned_only: bool) -> pa.Table:
    """Search one tile. With ``owned_only``, queries match only smaller sets, in pairs owned by this neighbourhood."""
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    anchors, nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("anchor", "node", "size", "copies")
    )
    shingles, offsets = unpack(tile["shingles"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])
    indexed = np.flatnonzero(tile["indexed"].to_numpy())
    index, (numerator, denominator) = (
        InvertedIndex([sets[row] for row in indexed]),
        threshold.as_integer_ratio(),
    )
    anchor_bounds = _AnchorBounds(tile, indexed, int(anchors[0]))

    links = np.zeros(len(tile), dtype=np.int64)
    roots = np.arange(len(tile))
    for query in np.flatnonzero(tile["asks"].to_numpy()).tolist():
        min_overlap = -(
            -numerator * (sizes[query] + sizes[indexed]) // (numerator + denominator)
        )
        is_candidate = (
            (indexed < query) & anchor_bounds.first_here(query, min_overlap)
            if owned_only
            else indexed != query
        )
        if is_candidate.any():
            matches = indexed[index.search(sets[query], min_overlap, is_candidate)]
            links[query] += copies[matches].sum()
            links[matches] += copies[query]
            roots[np.bincount(roots[matches], minlength=len(tile))[roots] > 0] = roots[
                query
            ]
    return pa.table(
        {"anchor": anchors, "node": nodes, "root": nodes[roots], "links": links}
    ).filter(links > 0)


class _AnchorBounds:
    """Overlap bounds for a tile's sets, at the tile's anchor and all lower anchors."""

    def __init__(self, tile: pa.Table, indexed: np.ndarray, anchor: int) -> None:
        prefixes = map(zip, tile["anchors"].to_pylist(), tile["rooms"].to_pylist())
        self._anchor = anchor
        self._places = [
            [entry for entry in prefix if entry[0] <= anchor] for prefix in prefixes
        ]
        postings = defaultdict(list)
        for set_id, row in enumerate(indexed):
            for prefix_anchor, overlap_bound in self._places[row]:
                postings[prefix_anchor].append((set_id, overlap_bound))
        self._indexed = {
            prefix_anchor: np.array(entries).T
            for prefix_anchor, entries in postings.items()
        }

    def first_here(self, query: int, min_overlap: np.ndarray) -> np.ndarray:
        """Flag indexed sets if this is the lowest anchor where their bound and the query's reach ``min_overlap``."""
        is_owned = np.zeros(len(min_overlap), dtype=bool)
        for anchor, query_bound in reversed(self._places[query]):
            if anchor in self._indexed:
                set_ids, set_bounds = self._indexed[anchor]
                is_owned[
                    set_ids[min_overlap[set_ids] <= np.minimum(set_bounds, query_bound)]
                ] = (anchor == self._anchor)
        return is_owned
