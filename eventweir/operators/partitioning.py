"""Expression-based and round-robin repartitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_expression(
    df: DataFrame, num_partitions: int, partition_expr: Column
) -> DataFrame:
    """Assign each row to partition ``partition_expr`` modulo ``num_partitions``. Nulls go to partition 0."""
    return df.repartitionById(
        num_partitions, F.pmod(partition_expr, F.lit(num_partitions)).cast("int")
    )


def partition_spreading_nulls(
    df: DataFrame, num_partitions: int, partition_expr: Column, unique: str
) -> DataFrame:
    """Repartition like ``partition_by_expression``, but distribute rows with a null ``partition_expr`` evenly.

    Those rows are hash-partitioned on the ``unique`` column, so assignment is deterministic across batches and retries.
    """
    return partition_by_expression(
        df, num_partitions, F.coalesce(partition_expr, F.xxhash64(unique))
    )


def skew_to_last_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Move every row to the last partition, creating worst-case skew for testing mitigations."""
    return partition_by_expression(df, num_partitions, F.lit(num_partitions - 1))


def rebalance(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows evenly using round-robin partitioning."""
    return df.repartition(num_partitions)
