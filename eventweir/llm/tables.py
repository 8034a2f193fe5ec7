"""Column expressions shared by all document operators, and intermediate tables that survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir import folders

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

Materializer = Callable[[DataFrame], DataFrame]

# A row may hold megabytes, so the writer has to check the row group size from the first row on.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def sanitized_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Return the key for joining results back to their rows. It is never null and distinguishes texts sharing an id."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def make_temp_column_names(df: DataFrame, count: int) -> list[str]:
    """Return ``count`` temporary column names that do not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    candidates = (f"_spare{index}" for index in itertools.count())
    return list(
        itertools.islice(
            (name for name in candidates if name not in existing_names), count
        )
    )


def with_row_id(df: DataFrame, row_id_col: str) -> DataFrame:
    """Add a unique row id column. Materialize the result immediately, as a retry may assign different ids."""
    return df.withColumn(row_id_col, F.monotonically_increasing_id())


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default under the shared folder, and read it back."""
    path = path or folders.make_unique_path(df.sparkSession, "corpus")
    df.write.options(**_SMALL_ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    folder = folders.make_unique_path(spark, "scratch")
    table_ids = itertools.count()
    try:
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")
    finally:
        folders.remove(spark, folder)
