"""Run user-defined keyed processors, aggregates and window transforms on streams. The same logic runs in batch mode."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.custom.aggregates import Aggregate, ColumnAggregate, aggregate_with_state
from eventweir.custom.keyed import (
    ColumnProcessor,
    KeyedProcessor,
    outputs_of,
    scan_keyed,
    extract_states,
)
from eventweir.custom.windows import WindowTransform
from eventweir.functions import measures as M
from eventweir.functions.time import shift
from eventweir.operators.windows import WINDOW_BOUND_COLUMNS, with_window
from eventweir.plans.lineage import cached
from eventweir.plans.pieces import SPLIT_COLUMN
from eventweir.sinks.tables import (
    KeyedTable,
    make_measure_combiner,
    latest,
    with_batch_id,
)
from eventweir.streaming.clock import Watermark
from eventweir.streaming.order import BatchOrderValidator, FeedAligner
from eventweir.streaming.run import BatchStep, Run, reading_once
from eventweir.streaming.state import CrossBatchState, ExpiryPolicy


class KeyedBatchProcessor:
    """Applies ``logic`` to successive micro-batches, maintaining per-key state."""

    def __init__(
        self,
        run: Run,
        keys: Sequence[str],
        order: Sequence[str],
        logic: KeyedProcessor | ColumnProcessor,
        expiry: ExpiryPolicy | None = None,
    ):
        self._keys = keys
        self._order = order
        self._logic = logic
        self._is_columnar = isinstance(logic, ColumnProcessor)
        self._outputs = logic.output if self._is_columnar else outputs_of
        combiner = (
            make_measure_combiner(keys, logic.measures)
            if self._is_columnar
            else latest(keys, ["batch_id", SPLIT_COLUMN])
        )
        self._states = CrossBatchState(run, "keyed", keys, combiner, expiry)

    def advance(
        self, batch_df: DataFrame, batch_id: int, write_output: BatchStep
    ) -> None:
        """Process a batch, pass its output to ``write_output`` and persist the updated state."""
        scanned_df = self._scan(batch_df, batch_id)
        # Single-stage measures depend only on the input rows, so the scan is read once and needs no caching.
        is_single_stage = self._is_columnar and len(self._logic.stages) == 1
        with (
            nullcontext(batch_df) if is_single_stage else cached(scanned_df)
        ) as source_df:
            write_output(self._outputs(scanned_df), batch_id)
            if self._is_columnar:
                updates_df = source_df.select(
                    *self._keys, *M.input_exprs(self._logic.measures)
                )
            else:
                updates_df = with_batch_id(extract_states(source_df), batch_id)
            self._states.merge(updates_df, batch_df, batch_id)

    def preview(self, batch_df: DataFrame) -> DataFrame:
        """Return the output ``batch_df`` would produce as the next batch, without persisting anything."""
        return self._outputs(self._scan(batch_df, None))

    def _scan(self, batch_df: DataFrame, batch_id: int | None) -> DataFrame:
        state_df = self._states.before(batch_id, keys_of=batch_df)
        if self._is_columnar:
            return self._logic.with_state(batch_df, self._keys, self._order, state_df)
        return scan_keyed(
            batch_df, self._keys, self._order, self._logic, carried=state_df
        )


def stream_keyed(
    stream: DataFrame,
    run: Run,
    keys: Sequence[str],
    order: Sequence[str],
    logic: KeyedProcessor | ColumnProcessor,
    *,
    expiry: ExpiryPolicy | None = None,
    in_step: bool = False,
    name: str = "emitted",
) -> DataFrame:
    """Append the output of ``logic`` to the table ``name``, maintaining per-key state across batches.

    The ``expiry`` deadline references fields of the ``state`` struct, or the measures of a ``ColumnProcessor``.

    Set ``in_step`` to align two connected feeds whose ``order`` starts with a timestamp. Rows from the faster feed
    are then buffered until the other catches up, and their provisional output is returned but not persisted.
    """
    output_table = run.table(name)
    processor = KeyedBatchProcessor(run, keys, order, logic, expiry)
    sequencer = (
        FeedAligner(run, order[0]) if in_step else BatchOrderValidator(run, order)
    )

    @reading_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processor.advance(
            sequencer.due(batch_df, batch_id), batch_id, output_table.append
        )

    run.each_batch(stream, process_batch)
    buffered_df = sequencer.held()
    return (
        output_table.read()
        if buffered_df is None
        else output_table.read().unionByName(processor.preview(buffered_df))
    )


def stream_aggregate(
    stream: DataFrame,
    run: Run,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    aggregate: Aggregate | ColumnAggregate,
    *,
    disorder: timedelta | None,
) -> DataFrame:
    """Upsert the result of ``aggregate`` per key and tumbling window into the ``windows`` table.

    Open windows hold partial results. Late rows for windows that the watermark has closed are dropped.
    """
    group_cols = [*keys, "start_us"]
    windows_table = KeyedTable.keeping_latest(
        run.table("windows", lookup_keys=group_cols), group_cols, ["batch_id"]
    )
    watermark = Watermark(run, time, disorder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark, _ = watermark.advance(batch_df, batch_id)
        on_time_df = with_window(batch_df, time, size).filter(
            ~prev_watermark.has_reached("window_end")
        )
        # One integer is much faster to serialize to Python than two timestamps.
        on_time_df = on_time_df.withColumn(
            "start_us", F.unix_micros("window_start")
        ).drop(*WINDOW_BOUND_COLUMNS)
        updates_df = aggregate_with_state(
            on_time_df,
            group_cols,
            aggregate,
            carried=windows_table.before(batch_id, keys_of=on_time_df),
        )
        windows_table.merge(with_batch_id(updates_df, batch_id), batch_id, unique=True)

    run.each_batch(stream, process_batch)
    result_df = windows_table.read().drop("accumulator", "batch_id")
    start = F.timestamp_micros("start_us")
    window_bounds = start.alias("window_start"), shift(start, size).alias("window_end")
    return result_df.select(*keys, *window_bounds, *result_df.drop(*group_cols).columns)


def stream_windows(
    stream: DataFrame,
    run: Run,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    logic: WindowTransform,
    *,
    disorder: timedelta | None,
) -> DataFrame:
    """Buffer each window's rows until the watermark closes it, then append its result to the ``closed`` table.

    Returns those results together with the results of any windows still open when the input ends.
    """
    group_cols = [*keys, *WINDOW_BOUND_COLUMNS]
    closed_table = run.table("closed")
    buffer = run.state("open_rows")
    watermark = Watermark(run, time, disorder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark, new_watermark = watermark.advance(batch_df, batch_id)
        on_time_df = with_window(batch_df, time, size).filter(
            ~prev_watermark.has_reached("window_end")
        )
        if prev_watermark.period(size) == new_watermark.period(size):
            buffer.append(on_time_df, batch_id)
            return
        buffered_df = buffer.before(batch_id)
        is_closed = new_watermark.has_reached("window_end")
        pending_df = (
            on_time_df if buffered_df is None else on_time_df.unionByName(buffered_df)
        )
        closed_table.append(logic(pending_df.filter(is_closed), group_cols), batch_id)
        buffer.replace(pending_df.filter(~is_closed), batch_id)

    run.each_batch(stream, process_batch)
    open_windows_df = logic(buffer.read(), group_cols)
    return (
        open_windows_df
        if closed_table.last_batch is None
        else closed_table.read().unionByName(open_windows_df)
    )
