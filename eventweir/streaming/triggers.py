"""Streaming count triggers that match the batch results regardless of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.operators.keys import latest_per_key
from eventweir.operators.triggers import aggregate_count_windows, filter_firing_rows
from eventweir.plans.lineage import cached
from eventweir.streaming.order import BatchOrderValidator
from eventweir.streaming.run import Run, reading_once
from eventweir.streaming.running import RunningTotals
from eventweir.streaming.state import CrossBatchState, ExpiryPolicy


def stream_count_trigger(
    stream: DataFrame,
    run: Run,
    keys: Sequence[str],
    order: Sequence[str],
    trigger_count: int,
    measures: M.Measures,
    *,
    expiry: ExpiryPolicy | None = None,
) -> DataFrame:
    """Write the result of ``count_trigger`` to the table ``firings``. State holds the running totals per key."""
    totals = RunningTotals(
        run, keys, order, {"events": M.count(), **measures}, expiry=expiry
    )
    return run.append_each(
        stream,
        "firings",
        lambda batch, batch_id: filter_firing_rows(
            totals(batch, batch_id), trigger_count
        ),
    )


def stream_purging_count_trigger(
    stream: DataFrame,
    run: Run,
    keys: Sequence[str],
    order: Sequence[str],
    trigger_count: int,
    measures: M.Measures,
    *,
    expiry: ExpiryPolicy | None = None,
) -> DataFrame:
    """Write the result of ``purging_count_trigger`` to the table ``firings``.

    State holds only the measures of each key's latest count window, not its input rows.
    """

    def get_latest_windows(windows: DataFrame) -> DataFrame:
        return latest_per_key(windows, keys, ["firing", "events"]).dropna(
            subset="firing"
        )

    firings_table = run.table("firings")
    order_validator = BatchOrderValidator(run, order)
    window_state = CrossBatchState(run, "last_groups", keys, get_latest_windows, expiry)

    @reading_once
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        df = order_validator.due(batch, batch_id)
        prior_state = window_state.before(batch_id, keys_of=batch)
        with cached(
            aggregate_count_windows(
                df, keys, order, trigger_count, measures, carried=prior_state
            )
        ) as windows:
            firings_table.append(
                windows.filter(F.col("events") == trigger_count), batch_id
            )
            window_state.merge(windows, batch, batch_id)

    run.each_batch(stream, process_batch)
    return firings_table.read()
