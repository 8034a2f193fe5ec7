"""Frequent item pair mining for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.plans.lineage import materialize, with_unique_id
from eventweir.plans.salting import SaltingPlan, lookup_join
from eventweir.plans.sampling import get_shuffle_partitions

ITEMS_PER_BLOCK = 512


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Find item pairs that co-occur in at least two baskets, given rows of non-null ``basket`` and ``item``.

    Returns ``item_a`` < ``item_b``, the number of ``baskets`` containing both, and their ``lift``.

    Enumerating all pairs would let one huge basket dominate the job with pairs that occur nowhere else. Instead, each
    item is excluded from its largest basket if that exceeds a block. Two items that share two baskets still co-occur
    in the smaller one, and the excluded baskets are then checked for those candidate pairs only. This prefix filter
    (Chaudhuri et al., "A primitive operator for similarity joins in data cleaning", 2006) is lossless.

    Most pairs co-occur only once. They are shuffled once, as two numeric ids, and then pruned unless both items
    belong to a large basket.
    """
    basket_items = materialize(
        basket_items.select("basket", F.col("item").alias("name")).distinct()
    )
    basket_sizes = with_unique_id(
        basket_items.groupBy("basket").agg(F.count("*").alias("size")), "number"
    )
    with_sizes = materialize(
        lookup_join(basket_items, basket_sizes, ["basket"]).selectExpr(
            "number AS basket", "size", "name"
        )
    )
    is_large = F.col("size") > ITEMS_PER_BLOCK
    largest_baskets = (
        with_sizes.filter(is_large)
        .groupBy("name")
        .agg(F.max(F.struct("size", "basket"))["basket"].alias("largest"))
    )
    items = with_unique_id(
        with_sizes.groupBy("name")
        .agg(F.count("*").alias("support"))
        .join(largest_baskets, "name", "left"),
        "item",
    )
    members = lookup_join(with_sizes.filter("size > 1"), items, ["name"])
    members = materialize(members.select("basket", "size", "item", "largest"))

    prefix = members.filter("NOT basket <=> largest").withColumn(
        "aside", F.isnotnull("largest")
    )
    candidates = (
        _generate_basket_pairs(prefix)
        .groupBy("item_a", "item_b", "aside")
        .agg(F.count("*").alias("met"))
    )
    candidates = materialize(candidates.filter("met >= 2 OR aside"))
    salting_plans = {
        side: SaltingPlan.plan([f"item_{side}"], candidates) for side in "ab"
    }

    def join_item_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for side, salting in salting_plans.items():
            pairs = salting.join(
                pairs,
                items.selectExpr(
                    *(f"{name} AS {name}_{side}" for name in ("item", *columns))
                ),
            )
        return pairs

    partial_counts = join_item_columns(candidates.filter("aside"), "largest")
    for side, other_side in ("ab", "ba"):
        membership_exprs = (
            f"basket AS largest_{side}",
            f"item AS item_{other_side}",
            f"1 AS in_largest_{side}",
        )
        partial_counts = partial_counts.join(
            members.filter(is_large).selectExpr(*membership_exprs),
            [f"largest_{side}", f"item_{other_side}"],
            "left",
        )
    excluded_count_expr = "IF(largest_a = largest_b, 1, coalesce(in_largest_a, 0) + coalesce(in_largest_b, 0))"
    pair_counts = candidates.filter("NOT aside").selectExpr(
        "item_a", "item_b", "met AS baskets"
    )
    pair_counts = pair_counts.union(
        partial_counts.selectExpr("item_a", "item_b", f"met + {excluded_count_expr}")
    )

    lift_expr = f"double(baskets) * {basket_sizes.count()} / (double(support_a) * support_b) AS lift"
    name_exprs = "least(name_a, name_b) AS item_a", "greatest(name_a, name_b) AS item_b"
    return join_item_columns(
        pair_counts.filter("baskets >= 2"), "name", "support"
    ).selectExpr(*name_exprs, "baskets", lift_expr)


def _generate_basket_pairs(members: DataFrame) -> DataFrame:
    """Generate the item pairs in each basket, with ``aside`` set if both items have an excluded basket.

    Large baskets are split into blocks, and each pair of blocks is joined separately.
    """
    num_blocks = f"((size - 1) DIV {ITEMS_PER_BLOCK} + 1)"
    item_block = f"pmod(xxhash64(item), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1))"
    left, right = (
        members.selectExpr(
            "basket",
            f"item AS item_{side}",
            f"aside AS aside_{side}",
            f"{a} block_a",
            f"{b} block_b",
        )
        for side, a, b in (("a", item_block, all_blocks), ("b", all_blocks, item_block))
    )
    # The join output is far larger than its input, so the partition count must not be derived from the input size.
    join_keys = ["basket", "block_a", "block_b"]
    left, right = (
        df.repartition(get_shuffle_partitions(members), *join_keys)
        for df in (left, right)
    )
    pairs = left.join(right.hint("merge"), join_keys).filter("item_a < item_b")
    return pairs.withColumn("aside", F.expr("aside_a AND aside_b"))
