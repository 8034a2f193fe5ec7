"""Bin packing of document pieces into training sequences, using few sequences and never splitting a piece."""

from __future__ import annotations

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.llm.bins import best_fit_decreasing, improve_packing
from eventweir.llm.tables import with_row_id, make_temp_column_names, materialize
from eventweir.operators.running import with_running_aggregates
from eventweir.plans.sampling import get_shuffle_partitions

PIECES_PER_GROUP = 16_384

_LEFTOVER_SEQUENCES = 16


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to each piece. Sequences are filled contiguously from offset 0.

    Each row is a separate piece whose ``length`` must be from 1 to ``capacity``, or ``ValueError`` is raised. A
    full-length piece gets its own sequence. The rest are sorted by length and assigned round-robin to groups of at
    most ``pieces_per_group``, so each group has the corpus's length distribution. Only row ids and lengths are sent
    to the task that packs a group. The least-filled sequences of all groups are then repacked in a second pass.
    """
    row_id_col, sequence_col, offset_col = make_temp_column_names(pieces, 3)
    pieces = materialize(with_row_id(pieces, row_id_col))
    length = F.col("length")
    is_invalid = length.isNull() | ~length.between(1, capacity)
    short_count, invalid_count = pieces.agg(
        F.count_if(length < capacity), F.count_if(is_invalid)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces do not have a length from 1 to {capacity}"
        )

    short_df = pieces.filter(length < capacity).select(
        F.col(row_id_col).alias("number"), length
    )
    packed_df = _assign_sequences(
        short_df, math.ceil(short_count / pieces_per_group), capacity
    )
    if short_count > pieces_per_group:
        packed_df = materialize(packed_df)
        leftover_df = packed_df.filter("left_over")
        repacked_df = _assign_sequences(
            leftover_df, math.ceil(leftover_df.count() / pieces_per_group), capacity
        )
        packed_df = packed_df.filter("NOT left_over").union(repacked_df)

    assignments_df = packed_df.select("number", "sequence", "offset").toDF(
        row_id_col, sequence_col, offset_col
    )
    columns = {
        "sequence_id": F.coalesce(sequence_col, row_id_col),
        "offset": F.coalesce(offset_col, F.lit(0)),
    }
    return (
        pieces.join(assignments_df, row_id_col, "left")
        .withColumns(columns)
        .drop(row_id_col, sequence_col, offset_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id``, collecting ``doc_ids`` and ``lengths`` for the attention mask."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
    }
    return (
        packed_df.groupBy("sequence_id").agg(pieces).withColumns(columns).drop("pieces")
    )


def _assign_sequences(pieces: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Bin-pack rows of ``number`` and ``length`` by group. The ``sequence`` id is the ``number`` of its first piece."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        row_ids = group["number"].to_pylist()
        lengths = group["length"].to_pylist()
        bins = improve_packing(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        bins.sort(key=lambda items: sum(lengths[item] for item in items))
        assignments = [
            (
                row_ids[item],
                lengths[item],
                row_ids[items[0]],
                offset,
                rank < _LEFTOVER_SEQUENCES,
            )
            for rank, items in enumerate(bins)
            for item, offset in zip(
                items, accumulate((lengths[item] for item in items), initial=0)
            )
        ]
        return pa.table(
            list(map(list, zip(*assignments))),
            ["number", "length", "sequence", "offset", "left_over"],
        )

    bucketed_df = pieces.select("number", "length", F.lit(0).alias("group"))
    if num_groups > 1:
        ranked_df = with_running_aggregates(
            bucketed_df, [], ["length", "number"], {"rank": M.count()}
        )
        bucketed_df = ranked_df.select(
            "number", "length", (F.col("rank") % num_groups).alias("group")
        )
    schema = "number long, length long, sequence long, offset long, left_over boolean"
    return (
        bucketed_df.repartition(get_shuffle_partitions(pieces), "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
