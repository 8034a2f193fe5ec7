"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers: about 0.8% standard error in at most 16 KiB. Small sets are nearly exact and use less memory.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.04%, and is exact up to this many values.
QUANTILE_PRECISION = 8192

_MERGE_GROUPS = 256
_MAX_TRACKED = 1_000_000


def distinct_sketch(value_col: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch, for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value_col), F.xxhash64(value_col)), DISTINCT_PRECISION
    )


def integer_quantiles(value_col: Column, ranks: Sequence[float]) -> Column:
    """Aggregate 64-bit integers into an array of approximate quantiles, one per rank from 0 to 1.

    Each quantile is an actual input value. ``percentile_approx`` converts to double, so for large integers it
    can return a value that is not in the input.
    """
    sketch = F.kll_sketch_agg_bigint(value_col, QUANTILE_PRECISION)
    return F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([float(rank) for rank in ranks])
    )


def heavy_hitters(
    df: DataFrame, group_col: str, value_col: str, min_support: float
) -> DataFrame:
    """Return each group's non-null values with relative frequency at least ``min_support``, and estimated ``events``.

    Values below half of ``min_support`` are never reported, and the frequency error is at most a quarter of it.
    Each task builds one frequent-items sketch per group, and the sketches are merged in two stages.
    """
    sketch_size = math.ceil(20 / min_support) if 0 < min_support <= 1 else math.inf
    if sketch_size > _MAX_TRACKED:
        raise ValueError(
            f"the share must lie from {20 / _MAX_TRACKED} to 1, got {min_support}"
        )
    items_df = df.filter(F.isnotnull(value_col)).select(
        group_col,
        F.col(value_col).alias("item"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
    )
    partial_df = items_df.groupBy(group_col, "part").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(item, {sketch_size}) AS sketch"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {math.ceil(2 / min_support)}) AS top"
    merged_df = partial_df.groupBy(group_col).agg(
        F.sum("total").alias("total"), F.expr(top_k_sql)
    )
    frequent_df = merged_df.select(group_col, "total", F.inline("top")).filter(
        F.col("count") >= F.col("total") * (0.75 * min_support)
    )
    return frequent_df.select(
        group_col, F.col("item").alias(value_col), F.col("count").alias("events")
    )
