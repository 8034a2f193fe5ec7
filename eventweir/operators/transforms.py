"""Stateless transformations for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.plans.sampling import get_shuffle_partitions

MAIN_ROUTE = "main"

_RANGE_BLOCK = 65_536


def first_match(
    rules: Mapping[str, Column], otherwise: Column | str = MAIN_ROUTE
) -> Column:
    """Return the label of the first rule whose condition is true. Null conditions are treated as false."""
    fallback = F.lit(otherwise)
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()), fallback
    )


def explode_range_blocks(df: DataFrame, range_end: Column) -> DataFrame:
    """Explode each row into blocks (``block_first`` to ``block_last``) covering 1 to ``range_end``, if at least 1.

    Single-block rows are not shuffled. The blocks of larger ranges are repartitioned across all tasks.
    """
    range_end = range_end.cast("long")
    block_start = F.col("block_first")
    block_starts = F.sequence(
        F.lit(1).cast("long"), range_end, F.lit(_RANGE_BLOCK).cast("long")
    )
    single_block_df = df.filter(range_end.between(1, _RANGE_BLOCK)).withColumn(
        "block_first", F.lit(1).cast("long")
    )
    multi_block_df = df.filter(range_end > _RANGE_BLOCK).withColumn(
        "block_first", F.explode(block_starts)
    )
    blocks_df = single_block_df.unionByName(
        multi_block_df.repartition(get_shuffle_partitions(df))
    )
    return blocks_df.withColumn(
        "block_last", F.least(block_start + (_RANGE_BLOCK - 1), range_end)
    )


def explode_range(df: DataFrame, output_col: str, range_end: Column) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``range_end``. Drop rows where ``range_end`` is null or below 1."""
    range_values = F.explode(F.sequence("block_first", "block_last"))
    return (
        explode_range_blocks(df, range_end)
        .withColumn(output_col, range_values)
        .drop("block_first", "block_last")
    )


def union_feeds(feeds: Mapping[str, DataFrame], tag: str = "feed") -> DataFrame:
    """Union feeds with the same schema, recording each row's feed name in the ``tag`` column."""
    require_same_schema({name: dict(df.dtypes) for name, df in feeds.items()})
    return connect_feeds(feeds, tag)


def require_same_schema(schemas: Mapping[str, Mapping[str, str]]) -> None:
    """Raise ``ValueError`` unless all feed schemas, given as mappings of column name to type, are equal."""
    if any(left != right for left, right in pairwise(schemas.values())):
        raise ValueError(f"feeds with different schemas cannot be merged: {schemas}")


def connect_feeds(feeds: Mapping[str, DataFrame], tag: str = "side") -> DataFrame:
    """Union feeds whose schemas may differ, tagging rows as in ``union_feeds``. Missing columns are null."""
    tagged_dfs = (df.select(F.lit(name).alias(tag), "*") for name, df in feeds.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
