"""Materialising intermediate results so that they survive the loss of an executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.folders import get_shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, and return them without their lineage."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number that is unique to each, materialised so that every reader sees the same numbers."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached while several actions use them. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but on the executors' disks, so that the rows take no memory from tasks or other caches."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
