"""Enforce arrival order across micro-batches for order-sensitive operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.plans.pieces import to_sortable_integer
from eventweir.streaming.clock import Watermark
from eventweir.streaming.run import Run


class OutOfOrder(ValueError):
    """Raised when a batch contains rows that sort before rows whose results have already been written."""

    def __init__(self, batch_id: int):
        super().__init__(
            f"batch {batch_id} is out of order: it has rows that belong before those of an earlier batch. "
            "Start afresh, or resume with any_order to take them as having arrived later"
        )


class BatchOrderValidator:
    """Validates that each batch of a single feed starts at or after the end of the previous batch."""

    def __init__(self, run: Run, order: Sequence[str], name: str = "order"):
        self._order = order
        self._is_strict = run.checks_order
        self._reached = run.note(name)

    def due(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch unchanged, or raise ``OutOfOrder`` if it fails the order check."""
        sort_key = F.array(
            *(to_sortable_integer(batch_df, name) for name in self._order)
        )
        high_water_mark = self._reached.before(batch_id) or []
        is_out_of_order = (
            sort_key < F.lit(high_water_mark)
            if self._is_strict and high_water_mark
            else F.lit(False)
        )
        sort_keys_df = batch_df.select(
            is_out_of_order.alias("is_refused"), sort_key.alias("place")
        )
        # Take an out-of-order row if there is one, otherwise the last row. Unlike an aggregate, top-1 needs no shuffle.
        top_row = sort_keys_df.orderBy(F.desc("is_refused"), F.desc("place")).first()
        if top_row and top_row.is_refused:
            raise OutOfOrder(batch_id)
        self._reached.leave(
            max(high_water_mark, top_row.place) if top_row else high_water_mark,
            batch_id,
        )
        return batch_df

    def held(self) -> None:
        """Return ``None``, since this validator never buffers rows."""


class FeedAligner:
    """Aligns two connected feeds by buffering each row until both feeds have passed its timestamp.

    Either feed may lag by any amount. A row from one of the ``ordered`` feeds that arrives behind the watermark
    raises ``OutOfOrder``.
    """

    def __init__(self, run: Run, time: str, ordered: Sequence[int] = (0, 1)):
        self._time, self._ahead = time, run.state("ahead")
        self._slower = Watermark(
            run,
            time,
            timedelta(0),
            [F.col("feed_no") == feed for feed in (0, 1)],
            name="feeds",
        )
        self._is_strict = F.col("feed_no").isin(*ordered) & F.lit(run.checks_order)

    def due(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the new and buffered rows that the watermark has passed, and buffer the rest."""
        prev_watermark, new_watermark = self._slower.advance(batch_df, batch_id)
        if not batch_df.filter(
            self._is_strict & prev_watermark.has_passed(self._time)
        ).isEmpty():
            raise OutOfOrder(batch_id)
        is_ready = new_watermark.has_passed(self._time)
        buffered_df = self._ahead.before(batch_id)
        if buffered_df is None or prev_watermark == new_watermark:
            self._ahead.append(batch_df.filter(~is_ready), batch_id)
            return batch_df.filter(is_ready)
        combined_df = batch_df.unionByName(buffered_df)
        self._ahead.replace(combined_df.filter(~is_ready), batch_id)
        return combined_df.filter(is_ready)

    def held(self) -> DataFrame:
        """Return the buffered rows still waiting for the slower feed. Their results are provisional."""
        return self._ahead.read()
