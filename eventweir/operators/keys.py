"""Deduplication, top-N selection and semi joins by key. Null is treated as a regular key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _one_per_key(df, keys, order_by, F.max_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _one_per_key(df, keys, order_by, F.min_by, F.min)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``, using null-safe equality."""
    if not keys:
        return df
    distinct_keys_df = (
        other_df.select(*keys).distinct().toDF(*(f"_other_{key}" for key in keys))
    )
    return df.join(
        distinct_keys_df,
        [F.equal_null(key, f"_other_{key}") for key in keys],
        "left_semi",
    )


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_agg, value_agg
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(value_cols) == 1 and value_cols == list(order_by):
        # A single value can use hash aggregation, whereas a struct requires sort aggregation.
        return (
            df.groupBy(*keys)
            .agg(value_agg(value_cols[0]).alias(value_cols[0]))
            .select(*df.columns)
        )
    deduplicated_df = df.groupBy(*keys).agg(
        row_agg(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)
