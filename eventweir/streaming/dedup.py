"""Streaming deduplication with state that never expires and survives restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.sinks.tables import make_measure_combiner
from eventweir.streaming.run import BatchStep, Run
from eventweir.streaming.state import CrossBatchState


def deduplicate_by_offset(
    run: Run, shard_col: str, offset_col: str, step: BatchStep
) -> BatchStep:
    """Wrap ``step`` so it only receives rows whose integer offset has not been seen in their shard.

    Duplicates must be identical in every column. The state is a bitmap with one bit per offset, packed into 64-bit
    words; the rows themselves are never stored.
    """
    word_keys = [shard_col, "_stretch", "_word"]
    bitmap_cols = {
        "_stretch": F.shiftright(offset_col, 16),
        "_word": F.shiftright(offset_col, 6),
        "_bit": F.expr(f"shiftleft(1L, int(`{offset_col}` & 63))"),
    }
    measures = {"_seen": M.Measure(F.col("_bit"), F.bit_or)}
    seen_offsets = CrossBatchState(
        run, "positions", word_keys[:2], make_measure_combiner(word_keys, measures)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        indexed_df = batch_df.withColumns(bitmap_cols)
        deduped_df = batch_df.distinct()
        if (seen_df := seen_offsets.before(batch_id, keys_of=indexed_df)) is not None:
            deduped_df = (
                deduped_df.withColumns(bitmap_cols)
                .join(seen_df, word_keys, "left")
                .filter("coalesce(_seen, 0) & _bit = 0")
            )
        step(deduped_df.select(*batch_df.columns), batch_id)
        seen_offsets.merge(
            indexed_df.select(*word_keys, *M.input_exprs(measures)), batch_df, batch_id
        )

    return process_batch


def deduplicate_stream(
    stream: DataFrame, dedup_keys: Sequence[str], arrival: str | None = None
) -> DataFrame:
    """Return the first occurrence of each key, as a stream for ``Run.each_update``.

    Rows are compared on ``dedup_keys`` with null-safe equality. The output contains only those columns, plus the
    minimum of the ``arrival`` sequence column if one is given.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of a key to one task, whereas an
    aggregation combines them map-side first. The aggregation re-emits a key whenever a duplicate arrives, so it also
    tracks micro-batch timestamps: a key is new only if all of its rows arrived in the same batch.
    """
    arrival_aggs = [] if arrival is None else [F.min(arrival).alias(arrival)]
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *dedup_keys
    )
    aggregated_df = grouped.agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new"), *arrival_aggs
    )
    return aggregated_df.filter("_is_new").drop("_is_new")
