"""Cluster-based recommendations. Viewers who view the same items are grouped into clusters (the ``taste`` column).

The model is a mixture of multinomials, fitted by hard expectation maximisation. It covers every viewer and item,
and stores at most one count per item and cluster. Each cluster ranks all items, so a viewer's best unseen items are
near the top of their cluster's ranking, and viewers never have to be scored against the whole catalog.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.operators.keys import top_per_key
from eventweir.operators.running import with_running_aggregates
from eventweir.operators.transforms import explode_range
from eventweir.plans.lineage import materialize, with_unique_id
from eventweir.plans.salting import SaltingPlan, lookup_join
from eventweir.plans.sampling import get_min_split_rows

# Cluster counts are smoothed with a global popularity prior, weighted at this fraction of an average cluster.
PRIOR_SHARE = 0.3


def recommend(views: DataFrame, places: int, tastes: int, passes: int) -> DataFrame:
    """Return the top ``places`` unseen items for each viewer, given rows of ``viewer`` and ``item``.

    Items are ranked by viewer count within the viewer's cluster, then by overall viewer count, so a viewer gets
    fewer recommendations only if no unseen items remain.
    """
    pairs = materialize(views.selectExpr("viewer AS name", "item").distinct())
    # From here on, key items by popularity rank, which is compact and breaks ties, and viewers by a numeric id.
    items = materialize(_rank_by_popularity(pairs))
    viewers = with_unique_id(
        pairs.groupBy("name").agg(F.count("*").alias("seen")), "viewer"
    )
    viewed = lookup_join(pairs, items, ["item"]).select("name", "popularity")
    viewed = materialize(
        SaltingPlan.plan(["name"], pairs)
        .join(viewed, viewers)
        .select("viewer", "popularity")
    )
    viewer_salting = SaltingPlan.plan(["viewer"], viewed)
    item_salting = SaltingPlan.plan(["popularity"], viewed)

    members = viewers.select(
        "viewer", "seen", F.pmod(F.hash("name"), F.lit(tastes)).alias("taste")
    )
    for remaining_passes in range(passes, -1, -1):
        clustered_views = viewer_salting.join(viewed, members)
        counts = clustered_views.groupBy("popularity", "taste").agg(
            F.count("*").alias("alike")
        )
        if remaining_passes:
            enriched_views = item_salting.join(
                clustered_views.withColumnRenamed("taste", "own"),
                _build_item_profiles(counts, tastes),
            )
            members = materialize(_reassign_clusters(enriched_views, members, tastes))

    ranked = _top_unseen_items(
        members, materialize(counts), viewed, places, items.count()
    )
    ranked = materialize(
        ranked.join(viewers, "viewer").selectExpr(
            "name AS viewer", "place", "popularity"
        )
    )
    return lookup_join(ranked, items, ["popularity"]).select("viewer", "place", "item")


def _build_item_profiles(counts: DataFrame, tastes: int) -> DataFrame:
    """Pack each item's cluster counts into a compact ``profile``, so a view joins to one row, not one per cluster."""

    def pack_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["counts"].flatten()
            cluster_counts = np.zeros((len(batch), tastes), dtype=np.int64)
            row_idx = batch["counts"].value_parent_indices().to_numpy()
            cluster_counts[row_idx, entries.field("taste").to_numpy()] = entries.field(
                "alike"
            ).to_numpy()
            yield pa.record_batch(
                {
                    "popularity": batch["popularity"],
                    "profile": _pack_counts(cluster_counts),
                }
            )

    counts_by_item = counts.groupBy("popularity").agg(
        F.collect_list(F.struct("taste", "alike")).alias("counts")
    )
    return counts_by_item.mapInArrow(pack_profiles, "popularity long, profile binary")


def _reassign_clusters(
    enriched_views: DataFrame, members: DataFrame, tastes: int
) -> DataFrame:
    """Assign each viewer to their maximum-likelihood cluster, excluding the viewer's own views from the counts.

    Views are co-located by viewer and pre-aggregated before expanding to one row per cluster. A batch with all of a
    viewer's views emits only the top-scoring clusters. Viewers spanning batches or tasks are rare and emit partial sums.
    """
    totals_by_cluster = dict(members.groupBy("taste").sum("seen").collect())
    totals = [totals_by_cluster.get(cluster, 0) for cluster in range(tastes)]
    prior = PRIOR_SHARE * sum(totals) / tastes

    def aggregate_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, lengths = np.unique(
                batch["viewer"].to_numpy(), return_index=True, return_counts=True
            )
            cluster_counts = _unpack_counts(batch["profile"], tastes)
            is_current = batch["own"].to_numpy()[:, None] == np.arange(tastes)
            ratios = (
                (cluster_counts - is_current)
                * tastes
                / (PRIOR_SHARE * cluster_counts.sum(axis=1, keepdims=True))
            )
            # Use fixed-point gains so that summation order cannot change an assignment.
            gains = np.add.reduceat((1e6 * np.log1p(ratios)).astype(np.int64), starts)
            has_overlap = np.logical_or.reduceat(cluster_counts > 0, starts)
            num_viewed = batch["seen"].to_numpy()[starts, None]
            scores = np.where(
                has_overlap,
                gains
                - 1e6
                * num_viewed
                * np.log(totals - is_current[starts] * num_viewed + prior),
                -np.inf,
            )
            is_top = scores >= scores.max(axis=1, keepdims=True) - 1
            row_idx, cluster_idx = np.nonzero(
                np.where(lengths[:, None] == num_viewed, is_top, has_overlap)
            )
            group_keys = batch.select(["viewer", "seen", "own"]).take(starts[row_idx])
            yield group_keys.append_column(
                "taste", pa.array(cluster_idx, pa.int32())
            ).append_column("gain", gains[row_idx, cluster_idx])

    salt = F.expr(
        f"pmod(hash(popularity), seen DIV {get_min_split_rows(enriched_views)} + 1)"
    )
    partitioned = (
        enriched_views.repartition("viewer", salt)
        .sortWithinPartitions("viewer")
        .drop("popularity")
    )
    partial_gains = partitioned.mapInArrow(
        aggregate_gains, "viewer long, seen long, own int, taste int, gain long"
    )
    total_gains = partial_gains.groupBy("viewer", "seen", "own", "taste").agg(
        F.sum("gain").alias("gain")
    )
    cluster_total = F.lit(totals)[F.col("taste")]
    is_current = F.expr("int(taste = own)")
    cost = (
        1e6 * F.col("seen") * F.log(cluster_total - is_current * F.col("seen") + prior)
    )
    return total_gains.groupBy("viewer", "seen").agg(
        F.max(F.struct(F.col("gain") - cost, "taste"))["taste"].alias("taste")
    )


def _pack_counts(counts: np.ndarray) -> pa.Array:
    """Encode each row of counts as bit planes, least significant first, up to the bit width of its largest count."""
    bit_widths = np.frexp(counts.max(axis=1))[1]
    planes = np.stack(
        [
            np.packbits(counts & 1 << bit != 0, axis=1)
            for bit in range(bit_widths.max())
        ],
        axis=1,
    )
    data = planes[np.arange(bit_widths.max()) < bit_widths[:, None]]
    offsets = np.cumulative_sum(
        bit_widths * planes.shape[2], dtype=np.int32, include_initial=True
    )
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_counts(profiles: pa.Array, tastes: int) -> np.ndarray:
    """Decode the output of ``_pack_counts`` back into a count matrix."""
    profiles = profiles.cast(pa.large_binary())
    plane_bytes = (tastes + 7) // 8
    _, offsets, data = profiles.buffers()
    plane_offsets = (
        np.frombuffer(offsets, np.int64, len(profiles) + 1, 8 * profiles.offset)
        // plane_bytes
    )
    planes = np.frombuffer(data, np.uint8, plane_offsets[-1] * plane_bytes).reshape(
        -1, plane_bytes
    )
    bit_widths = np.diff(plane_offsets)
    counts = np.zeros(
        (len(profiles), tastes), dtype=np.min_scalar_type(2 ** bit_widths.max() - 1)
    )
    for bit in range(bit_widths.max()):
        row_idx = np.flatnonzero(bit_widths > bit)
        counts[row_idx] |= (
            np.unpackbits(
                planes[plane_offsets[row_idx] + bit], axis=1, count=tastes
            ).astype(counts.dtype)
            << bit
        )
    return counts.astype(np.int64)


def _top_unseen_items(
    members: DataFrame,
    counts: DataFrame,
    viewed: DataFrame,
    places: int,
    item_count: int,
) -> DataFrame:
    """Return the top ``places`` unseen items for each viewer.

    At most ``seen`` items are excluded, so only the top ``seen + places`` of the cluster and global rankings are needed.
    """
    counts = counts.withColumn("fewer", -F.col("alike"))
    rankings = with_running_aggregates(
        counts, ["taste"], ["fewer", "popularity"], {"depth": M.count()}
    )
    candidate_ranks = explode_range(
        members, "depth", F.least(F.col("seen") + places, F.lit(item_count))
    )
    candidates = lookup_join(candidate_ranks, rankings, ["taste", "depth"]).selectExpr(
        "viewer", "popularity", "alike", "false AS veto"
    )
    candidates = candidates.union(
        candidate_ranks.selectExpr("viewer", "depth", "0", "false")
    )
    grouped = candidates.union(
        viewed.selectExpr("viewer", "popularity", "0", "true")
    ).groupBy("viewer", "popularity")
    unseen = grouped.agg(
        F.max("alike").alias("alike"), F.bool_or("veto").alias("veto")
    ).filter("NOT veto")
    return top_per_key(unseen, ["viewer"], [F.desc("alike"), "popularity"], places)


def _rank_by_popularity(pairs: DataFrame) -> DataFrame:
    """Return each ``item`` with its count of ``viewers`` and its 1-based ``popularity`` rank by that count."""
    items = pairs.groupBy("item").agg(F.count("*").alias("viewers"))
    items = materialize(
        items.withColumns({"fewer": -F.col("viewers"), "tie": F.xxhash64("item")})
    )
    return with_running_aggregates(
        items, [], ["fewer", "tie"], {"popularity": M.count()}
    ).drop("fewer", "tie")
