"""Connected components from a node table (``node``) and an edge table (``source``, ``target``) with non-null ids."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.plans.lineage import materialize
from eventweir.plans.salting import lookup_join
from eventweir.plans.sampling import get_min_split_rows

LINKS_PER_CHUNK = 1_000_000
SPLITS_PER_TASK = 10


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its ``component`` id (the smallest node in it) and component ``size``."""
    node_roots = nodes.select("node", F.col("node").alias("leader")).distinct()
    node_roots = materialize(
        _propagate_roots(node_roots, find_component_roots(links), DataFrame.join)
    )
    components = node_roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(node_roots, components, ["leader"]).drop("leader")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to another node to the root of its component (``leader``).

    The graph is contracted until no edges remain. In each iteration, every task finds the components of its local
    edges, and every node then merges into the lowest-ranked node that any task connected it to. Ranks are randomized
    per iteration, which shrinks any graph, including long chains, by a constant fraction (Bögeholz et al.,
    "In-database connected component analysis", 2020). A node's edges never need to be co-located in one task.

    The number of tasks shrinks with the graph, since sparse partitions allow little local contraction.
    """
    edges_per_task = min(SPLITS_PER_TASK * get_min_split_rows(links), LINKS_PER_CHUNK)
    root_mappings = []
    links = materialize(links.select("source", "target").filter("source != target"))
    while (num_tasks := math.ceil(links.count() / edges_per_task)) > 1:
        local_components = materialize(
            _find_local_components(links.coalesce(num_tasks), seed=len(root_mappings))
        )
        min_rank_root = F.min(F.struct("rank", "centre"))["centre"]
        roots = materialize(
            local_components.groupBy("node").agg(min_rank_root.alias("leader"))
        )
        root_mappings.append(roots)
        source_relabelled = (
            local_components.join(roots, "node")
            .selectExpr("leader AS source", "centre")
            .distinct()
        )
        links = materialize(
            _to_undirected_edges(
                source_relabelled.join(roots.toDF("centre", "target"), "centre")
            )
        )

    # The remaining edges fit in one chunk. Mappings from later iterations are smaller, so resolve them first.
    resolved = materialize(
        _find_local_components(links.coalesce(1), seed=len(root_mappings)).selectExpr(
            "node", "centre AS leader"
        )
    )
    for roots in reversed(root_mappings):
        resolved = _propagate_roots(roots, resolved, lookup_join)
    return resolved


def _propagate_roots(
    roots: DataFrame, next_roots: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Replace each node's root with the root it maps to in ``next_roots``, if any."""
    joined = join_fn(roots, next_roots.toDF("leader", "final"), ["leader"], "left")
    return joined.select("node", F.coalesce("final", "leader").alias("leader"))


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    non_loop_edges = links.filter("source != target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _find_local_components(links: DataFrame, seed: int) -> DataFrame:
    """Per chunk of edges, map each ``node`` to its component's lowest-ranked node (``centre``) and that ``rank``."""
    node_type = links.schema["source"].dataType
    ranks = (
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("source", "target")
    )
    schema = (
        StructType().add("node", node_type).add("centre", node_type).add("rank", "long")
    )
    return links.select("source", "target", *ranks).mapInArrow(_contract_chunks, schema)


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= LINKS_PER_CHUNK:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(links: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*links["source"].chunks, *links["target"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate(
        [links["source_rank"].to_numpy(), links["target_rank"].to_numpy()]
    )

    # Union-find: index nodes by rank, then hook roots onto lower roots and compress paths until no edge spans two trees.
    rank_order = np.argsort(ranks)
    left, right = np.split(np.argsort(rank_order)[codes], 2)
    parent = np.arange(len(ranks))
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent

    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        [nodes, nodes.take(parent), pa.array(ranks[rank_order][parent])],
        ["node", "centre", "rank"],
    )
