"""Bounded sampling to detect hot keys that are too large for a single task."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ROWS_SETTING = "spark.eventweir.minPieceRows"
DEFAULT_MIN_ROWS = 20_000
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 32_768
SAMPLES_PER_SPLIT = 16


def collect_sorted_sample(df: DataFrame) -> list[tuple[int, ...]]:
    """Collect a sorted sample of an all-integer DataFrame, where ``SAMPLES_PER_SPLIT`` rows represent one split.

    A split is a quarter of an average shuffle partition, but at least ``MIN_ROWS_SETTING`` rows. Input that fits in
    one split gives an empty sample. At most ``MAX_SPLITS * SAMPLES_PER_SPLIT`` rows are collected, regardless of input
    size. The input is scanned once, at the sampling rate for the minimum split size, and a few tasks then keep the
    rows with the lowest random values. The sample affects only partitioning, never query results.
    """
    num_partitions = get_shuffle_partitions(df)
    columns = [f"place_{i}" for i in range(len(df.columns))]
    max_samples = SAMPLES_PER_SPLIT * min(
        SPLITS_PER_PARTITION * num_partitions, MAX_SPLITS
    )
    randomized_df = df.toDF(*columns).withColumn("draw", F.rand(seed=0))
    sampled_df = randomized_df.filter(
        F.col("draw") * get_min_split_rows(df) < SAMPLES_PER_SPLIT
    ).repartition(isqrt(num_partitions))
    sample = (
        sampled_df.orderBy("draw")
        .limit(max_samples)
        .drop("draw")
        .orderBy(*columns)
        .collect()
    )
    return [tuple(row) for row in sample] if len(sample) > SAMPLES_PER_SPLIT else []


def get_min_split_rows(df: DataFrame) -> int:
    """Return the configured minimum number of rows per split."""
    return int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def isin_literals(sql_expr: str, literals: Collection[int]) -> Column:
    """Test whether ``sql_expr`` is in the integer ``literals``. SQL text is much faster to build than ``isin``."""
    in_list = ", ".join(f"{literal:d}L" for literal in sorted(literals))
    return F.expr(f"{sql_expr} IN ({in_list})" if literals else "false")


def key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for the 64-bit hash that identifies a key in a sample.

    Hashes depend on data types, so the columns are cast to their types in ``df`` wherever the SQL is evaluated.
    """
    fields = (df.schema[key] for key in keys)
    casts = (
        f"try_cast(`{field.name.replace('`', '``')}` AS {field.dataType.simpleString()})"
        for field in fields
    )
    return f"xxhash64({', '.join(casts)})" if keys else "0L"
