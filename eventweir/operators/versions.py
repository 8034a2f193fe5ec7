"""Versioned rules that change over time, such as a threshold set by a control stream.

Each version is a row with a ``valid_from`` timestamp and the rule's columns. It is effective from that
timestamp, inclusive, until the next version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.operators.joins import as_of_join
from eventweir.operators.running import with_running_aggregates
from eventweir.plans.search import long_array_sql, with_boundary_rank

MAX_BROADCAST_VERSIONS = 20_000


def with_valid_to(versions_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``valid_to``, the ``valid_from`` of the key's next version, or null for the latest version."""
    sort_key_df = versions_df.withColumn(
        "_back", F.bitwise_not(F.unix_micros("valid_from"))
    )
    return with_running_aggregates(
        sort_key_df,
        keys,
        ["_back"],
        {"valid_to": M.minimum("valid_from")},
        exclusive=True,
    ).drop("_back")


def with_effective_version(
    df: DataFrame,
    time: str,
    versions_df: DataFrame,
    *,
    max_broadcast: int = MAX_BROADCAST_VERSIONS,
) -> DataFrame:
    """Join each row to the version effective at its ``time``, with nulls before the first version.

    ``versions_df`` must have one row per ``valid_from``. Up to ``max_broadcast`` versions are broadcast to avoid
    shuffling ``df``; longer histories fall back to an as-of join.
    """
    valid_from_rows = (
        versions_df.select(F.unix_micros("valid_from"))
        .limit(max_broadcast + 1)
        .collect()
    )
    if len(valid_from_rows) > max_broadcast:
        return as_of_join(df, versions_df, [], time, "valid_from")
    boundaries = sorted(tuple(row) for row in valid_from_rows)
    versioned_df = with_boundary_rank(df, "_version", [F.unix_micros(time)], boundaries)
    valid_from = F.expr(
        f"timestamp_micros(get({long_array_sql([start_us for start_us, in boundaries])}, _version - 1))"
    )
    versioned_df = versioned_df.withColumn("valid_from", valid_from).drop("_version")
    return versioned_df.join(F.broadcast(versions_df), "valid_from", "left").select(
        *df.columns, *versions_df.columns
    )
