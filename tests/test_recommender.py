"""Tests for the recommender's cluster assignments and shuffle volume."""

from __future__ import annotations

import math
import random
from collections import Counter

from eventweir.models import recommender
from eventweir.plans.lineage import materialize
from tests.exchanges import exchange_metrics
from tests.feeds import collect_sorted_rows


def test_no_step_shuffles_viewer_cluster_cross_product(spark, monkeypatch):
    shuffled_rows_per_step = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        shuffled_rows_per_step.append(
            sum(exchange_metrics(df, "shuffleRecordsWritten"))
        )
        return materialized_df

    monkeypatch.setattr(recommender, "materialize", materialize_spy)
    views_df = spark.range(4000).selectExpr("id DIV 2 AS viewer", "id % 5 AS item")
    # Disable automatic broadcast joins to simulate a catalog too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert (
            recommender.recommend(views_df, places=1, tastes=64, passes=1).count()
            == 2000
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 4000 < max(shuffled_rows_per_step) < 10 * 4000


def test_viewers_are_reassigned_to_most_likely_cluster(spark):
    rng, num_clusters = random.Random(0), 11
    viewed_items = [
        {0, *rng.sample(range(60), rng.choice([1, 3, 8, 40]))} for _ in range(150)
    ]
    views_df = spark.createDataFrame(
        [(v, i) for v, items in enumerate(viewed_items) for i in items],
        "viewer int, item int",
    )
    initial_clusters = dict(
        collect_sorted_rows(
            views_df.selectExpr("viewer", f"pmod(hash(viewer), {num_clusters})")
        )
    )
    tiebreakers = dict(
        collect_sorted_rows(views_df.selectExpr("item", "xxhash64(item)"))
    )
    popularity = Counter(item for items in viewed_items for item in items)
    initial_counts = Counter(
        (item, initial_clusters[viewer])
        for viewer in initial_clusters
        for item in viewed_items[viewer]
    )
    cluster_totals = Counter(cluster for _, cluster in initial_counts.elements())

    def score_cluster(viewer, cluster):
        is_member = cluster == initial_clusters[viewer]
        items = viewed_items[viewer]
        prior = recommender.PRIOR_SHARE / num_clusters
        gain = sum(
            int(
                1e6
                * math.log1p(
                    (initial_counts[item, cluster] - is_member)
                    / (prior * popularity[item])
                )
            )
            for item in items
        )
        return (
            gain
            - 1e6
            * len(items)
            * math.log(
                cluster_totals[cluster]
                - is_member * len(items)
                + prior * cluster_totals.total()
            ),
            cluster,
        )

    new_clusters = {
        viewer: max(score_cluster(viewer, cluster) for cluster in cluster_totals)[1]
        for viewer in initial_clusters
    }
    new_counts = Counter(
        (item, new_clusters[viewer])
        for viewer in new_clusters
        for item in viewed_items[viewer]
    )
    expected = []
    for viewer, cluster in new_clusters.items():
        ranked = sorted(
            (-new_counts[item, cluster], -popularity[item], tiebreakers[item], item)
            for item in set(popularity) - viewed_items[viewer]
        )
        expected += [
            (viewer, rank, entry[-1]) for rank, entry in enumerate(ranked[:3], 1)
        ]
    assert (
        collect_sorted_rows(
            recommender.recommend(views_df, places=3, tastes=num_clusters, passes=1)
        )
        == expected
    )
