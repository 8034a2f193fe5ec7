"""PageRank over a node table (non-null ``node``) and a link table (``source``, ``target``, ``weight``).

Dangling nodes, which have no outgoing links, distribute their score across all nodes. A virtual node, the
dangling pool, tracks their total score, so each iteration is a single join and aggregation with nothing
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.plans.lineage import cached, materialize
from eventweir.plans.salting import SaltingPlan, lookup_join

ITERATIONS_PER_CHECKPOINT = 5
MAX_BROADCAST_SCORES = 1_000_000
TRANSITIONS_PER_TASK = 250_000

_DANGLING_POOL_ID = -1


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each distinct ``node`` with its PageRank ``score`` after a fixed number of iterations.

    For up to ``MAX_BROADCAST_SCORES`` nodes, the scores are broadcast and the links stay partitioned by target.
    Larger graphs use a shuffle join with hot nodes salted.
    """
    links = materialize(
        links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    out_weights_df = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = nodes.select("node").distinct().join(out_weights_df, "node", "left")
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    num_nodes, num_dangling = nodes.selectExpr(
        "count(*)", "count_if(outgoing IS NULL)"
    ).first()

    uniform_share = F.expr(
        f"IF(target = {_DANGLING_POOL_ID}, {num_dangling}, 1) / {max(num_nodes, 1)}"
    )
    all_targets_df = (
        nodes.select("id")
        .union(
            nodes.sparkSession.range(
                _DANGLING_POOL_ID, _DANGLING_POOL_ID + 1, numPartitions=1
            )
        )
        .toDF("target")
    )
    pool_transitions_df = all_targets_df.select(
        F.lit(_DANGLING_POOL_ID).alias("source"), "target", uniform_share.alias("share")
    )
    transitions_df = materialize(
        _build_transitions(nodes, links).unionByName(pool_transitions_df)
    )

    initial_scores_df = all_targets_df.select("target", uniform_share)
    new_score = uniform_share * (1 - damping) + F.expr("sum(share * score)") * damping
    if num_nodes <= MAX_BROADCAST_SCORES:
        with cached(
            transitions_df.repartition(
                transitions_df.count() // TRANSITIONS_PER_TASK + 1, "target"
            )
        ) as partitioned_df:
            scores_df = _iterate(
                initial_scores_df,
                lambda df: partitioned_df.join(F.broadcast(df), "source"),
                new_score,
                iterations,
            )
    else:
        salting_plan = SaltingPlan.plan(["source"], transitions_df)
        scores_df = _iterate(
            initial_scores_df,
            lambda df: salting_plan.join(transitions_df, df),
            new_score,
            iterations,
        )
    return nodes.join(scores_df.toDF("id", "score"), "id").select("node", "score")


def _build_transitions(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return transition probabilities (``share``) by node id. Links to dangling nodes also contribute to the pool."""
    sources_df = nodes.selectExpr("node AS source", "id AS source_id", "outgoing")
    targets_df = nodes.selectExpr(
        "node AS target",
        f"explode(IF(outgoing IS NULL, array(id, {_DANGLING_POOL_ID}), array(id))) AS id",
    )
    incoming_df = lookup_join(links, targets_df, ["target"])
    grouped_links = (
        SaltingPlan.plan(["source"], links)
        .join(incoming_df, sources_df)
        .groupBy("source_id", "id")
    )
    return grouped_links.agg(F.expr("sum(weight / outgoing)")).toDF(
        "source", "target", "share"
    )


def _iterate(
    scores_df: DataFrame,
    join_transitions: Callable[[DataFrame], DataFrame],
    new_score: Column,
    iterations: int,
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        scores_df = (
            join_transitions(scores_df.toDF("source", "score"))
            .groupBy("target")
            .agg(new_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores_df = materialize(scores_df)
    return scores_df
