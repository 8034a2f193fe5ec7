"""Streaming window counts with watermarks that are independent of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import window_start
from eventweir.operators.lateness import (
    is_window_closed,
    max_event_time_measure,
    with_max_event_time,
)
from eventweir.plans.lineage import cached
from eventweir.sinks.tables import KeyedTable
from eventweir.streaming.clock import Instant
from eventweir.streaming.order import BatchOrderValidator
from eventweir.streaming.run import Run, reading_once
from eventweir.streaming.running import RunningTotals


def count_on_time(
    stream: DataFrame,
    run: Run,
    arrival_cols: Sequence[str],
    time: str,
    size: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Maintain the ``events`` count per ``window_start`` in the ``counts`` table, dropping late rows."""
    measures = {"events": M.count()}
    counts_table = KeyedTable.folding(run.table("counts"), ["window_start"], measures)
    with_running_max = RunningTotals(
        run, [], arrival_cols, max_event_time_measure(time), exclusive=True
    )

    @reading_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = with_running_max(batch_df, batch_id).filter(
            ~is_window_closed(time, size, delay)
        )
        counts_table.merge(
            on_time_df.select(
                window_start(time, size).alias("window_start"), *M.input_exprs(measures)
            ),
            batch_id,
        )

    run.each_batch(
        stream.filter(F.isnotnull(time)).select(*arrival_cols, time), process_batch
    )
    return counts_table.read()


def count_with_corrections(
    stream: DataFrame,
    run: Run,
    arrival_cols: Sequence[str],
    time: str,
    size: timedelta,
    delay: timedelta,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Maintain ``on_time``, ``corrections`` and ``too_late`` counts per ``window_start`` in the ``counts`` table.

    A row arriving less than ``allowed_lateness`` after its window closes counts as a correction. Later rows are
    written in full to the ``too_late`` table.
    """
    is_late = is_window_closed(time, size, delay)
    is_too_late = is_window_closed(time, size, delay + allowed_lateness)
    measures = {
        "on_time": M.count(~is_late),
        "corrections": M.count(is_late & ~is_too_late),
        "too_late": M.count(is_too_late),
    }
    counts_table = KeyedTable.folding(run.table("counts"), ["window_start"], measures)
    too_late_table = run.table("too_late")
    with_running_max = RunningTotals(
        run, [], arrival_cols, max_event_time_measure(time), exclusive=True
    )

    @reading_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_running_max(batch_df, batch_id)) as annotated_df:
            window_col = window_start(time, size).alias("window_start")
            counts_table.merge(
                annotated_df.select(window_col, *M.input_exprs(measures)), batch_id
            )
            too_late_table.append(
                annotated_df.filter(is_too_late).drop("progress"), batch_id
            )

    run.each_batch(stream.filter(F.isnotnull(time)), process_batch)
    return counts_table.read()


def count_with_periodic_watermark(
    stream: DataFrame,
    run: Run,
    arrival_time_col: str,
    time: str,
    size: timedelta,
    delay: timedelta,
    period: timedelta,
) -> DataFrame:
    """Like ``count_on_time``, but advance the watermark only once per ``period`` of arrival time.

    Rows in the same period and window are either all on time or all late, so they are pre-aggregated before the
    lateness check. Windows within a period are processed oldest first, so none can make another late.

    A period may continue into the next batch, so the state tracks its maximum event time separately from that of
    all earlier periods.
    """
    counts_table = KeyedTable.folding(
        run.table("counts"), ["window_start"], {"events": M.total("events")}
    )
    state = run.state("progress")
    order_validator = BatchOrderValidator(run, ["tick"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        period_col = window_start(arrival_time_col, period)
        window_col = window_start(time, size)
        grouped = batch_df.groupBy(
            period_col.alias("tick"), window_col.alias("window_start")
        )
        counts_df = grouped.agg(
            F.count("*").alias("events"), F.max(time).alias("reached")
        )
        if (state_df := state.before(batch_id)) is not None:
            counts_df = counts_df.unionByName(state_df, allowMissingColumns=True)
        with cached(counts_df):
            order_validator.due(counts_df.dropna(subset="events"), batch_id)
            annotated_df = with_max_event_time(
                counts_df, ["tick", "reached"], "reached"
            ).dropna(subset="events")
            on_time_df = annotated_df.filter(~is_window_closed("reached", size, delay))
            counts_table.merge(on_time_df.select("window_start", "events"), batch_id)
            by_period_status = counts_df.groupBy(
                Instant.latest(counts_df, "tick").has_passed("tick").alias("is_over")
            )
            state.replace(
                by_period_status.agg(
                    F.max("tick").alias("tick"), F.max("reached").alias("reached")
                ),
                batch_id,
            )

    run.each_batch(
        stream.filter(F.isnotnull(time)).select(arrival_time_col, time), process_batch
    )
    return counts_table.read()
