"""Per-row running aggregates on a stream.

Each instance is called with a micro-batch and its batch ID, returns the batch's result and saves state for the
next batch. Rows may be unordered within a batch, but a batch that is out of order by ``order`` is rejected.

Spark's state store would send all rows for a key to one task. Storing state in a table instead lets each
micro-batch use the batch operators, which split hot keys and stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import shift
from eventweir.operators.running import with_running_aggregates, compute_rolling_sums
from eventweir.operators.tally import running_category_counts
from eventweir.sinks.tables import make_measure_combiner
from eventweir.streaming.order import BatchOrderValidator
from eventweir.streaming.run import Run
from eventweir.streaming.state import CrossBatchState, ExpiryPolicy


class RunningTotals:
    """Streaming ``with_running_aggregates``. Stores one row of measures per key, with optional ``expiry``."""

    def __init__(
        self,
        run: Run,
        keys: Sequence[str],
        order: Sequence[str],
        measures: M.Measures,
        *,
        exclusive: bool = False,
        expiry: ExpiryPolicy | None = None,
        name: str = "totals",
    ):
        self._keys = keys
        self._order = order
        self._measures = measures
        self._exclusive = exclusive
        self._batches = BatchOrderValidator(run, order, f"{name}_order")
        self._totals = CrossBatchState(
            run, name, keys, make_measure_combiner(keys, measures), expiry
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        prior_state = self._totals.before(
            batch_id, keys_of=self._batches.due(batch, batch_id)
        )
        self._totals.merge(
            batch.select(*self._keys, *M.input_exprs(self._measures)), batch, batch_id
        )
        return with_running_aggregates(
            batch,
            self._keys,
            self._order,
            self._measures,
            carried=prior_state,
            exclusive=self._exclusive,
        )


class RunningCategoryCounts:
    """Streaming ``running_category_counts``. Stores one count per key and category."""

    def __init__(
        self,
        run: Run,
        keys: Sequence[str],
        order: Sequence[str],
        category: str,
        *,
        name: str = "tally",
    ):
        self._keys = keys
        self._order = order
        self._category = category
        self._batches = BatchOrderValidator(run, order, f"{name}_order")
        self._counts = CrossBatchState(
            run,
            name,
            keys,
            make_measure_combiner([*keys, category], {"occurrences": M.count()}),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        prior_state = self._counts.before(
            batch_id, keys_of=self._batches.due(batch, batch_id)
        )
        self._counts.merge(
            batch.select(*self._keys, self._category, F.lit(1).alias("occurrences")),
            batch,
            batch_id,
        )
        return running_category_counts(
            batch, self._keys, self._order, self._category, carried=prior_state
        )


class RollingSums:
    """Streaming ``compute_rolling_sums``. Stores input rows until they expire."""

    def __init__(
        self,
        run: Run,
        keys: Sequence[str],
        time: str,
        seq: str,
        span: timedelta,
        sums: Mapping[str, Column],
        *,
        name: str = "live_entries",
    ):
        self._keys = keys
        self._time = time
        self._seq = seq
        self._span = span
        self._sums = sums
        self._batches = BatchOrderValidator(run, [time, seq], f"{name}_order")
        expiry = ExpiryPolicy(clock=time, deadline=shift(time, span), period=span)
        self._entries = CrossBatchState(
            run, name, keys, lambda df: df.hint("rebalance"), expiry
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        prior_state = self._entries.before(
            batch_id, keys_of=self._batches.due(batch, batch_id)
        )
        self._entries.merge(batch, batch, batch_id)
        return compute_rolling_sums(
            batch,
            self._keys,
            self._time,
            self._seq,
            self._span,
            self._sums,
            earlier=prior_state,
        )
