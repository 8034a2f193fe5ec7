"""Replay a stored table through a job in chunks, stopping and restarting the job after each one.

Used to verify on real data that a job recovers from its checkpoint without data loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.folders import make_unique_path
from eventweir.sources.tables import feed_path, read_table
from eventweir.streaming.run import Run

Job = Callable[[SparkSession, str, Run], DataFrame]


def split_into_ranges(
    df: DataFrame, by: Column | str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_ranges`` consecutive ranges of similar size on the numeric or timestamp column ``by``.

    Rows with equal values stay in the same range, and nulls go in the first range.
    """
    if num_ranges < 1:
        raise ValueError(
            f"the number of instalments must be positive, got {num_ranges}"
        )
    if num_ranges == 1:
        return [df]
    split_key = (F.col(by) if isinstance(by, str) else by).cast("double")
    boundaries = df.select(
        F.percentile_approx(
            split_key, [i / num_ranges for i in range(1, num_ranges)], 100
        )
    ).first()[0]
    range_index = sum(
        (F.when(split_key > boundary, 1).otherwise(0) for boundary in boundaries or ()),
        F.lit(0),
    )
    return [df.filter(range_index == i) for i in range(num_ranges)]


def replay(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    job: Job,
    *,
    by: str,
    deliveries: int = 2,
) -> DataFrame:
    """Stage ``feed`` in chunks ordered on ``by``, run ``job`` after each chunk, and return the final result."""
    staging_dir = make_unique_path(spark, "inbox")
    run = Run.scratch(spark)
    for chunk_df in split_into_ranges(
        read_table(spark, data_dir, feed), by, deliveries
    ):
        chunk_df.write.mode("append").parquet(feed_path(staging_dir, feed))
        result_df = job(spark, staging_dir, run)
    return result_df
