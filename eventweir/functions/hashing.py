"""Hash functions for partitioning rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def string_hash(text: Column | str) -> Column:
    """Compute Java's 32-bit string hash, or 0 for null. Unlike ``hash``, it matches JVM producers' partitioners."""
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast(
        "int"
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all hashable columns. Unlike a random number, the result is deterministic across task retries."""
    return F.xxhash64(
        *(name for name, data_type in df.dtypes if "map<" not in data_type)
    )
