"""Watermark tracking across micro-batches, used for state eviction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.time import micros
from eventweir.streaming.run import Run


@dataclass(frozen=True)
class Instant:
    """A point in time in epoch microseconds, or ``None`` if not yet known."""

    micros: int | None = None

    @classmethod
    def latest(cls, df: DataFrame, time: Column | str) -> Instant:
        """Return the maximum ``time`` in ``df``."""
        return cls(df.select(F.max(F.unix_micros(time))).first()[0])

    def has_reached(self, time: Column | str) -> Column:
        """Return whether ``time`` is at or before this instant."""
        return (
            F.lit(False) if self.micros is None else F.unix_micros(time) <= self.micros
        )

    def has_passed(self, time: Column | str) -> Column:
        """Return whether ``time`` is strictly before this instant."""
        return (
            F.lit(False) if self.micros is None else F.unix_micros(time) < self.micros
        )

    def period(self, duration: timedelta) -> int | None:
        """Return the index of the epoch-aligned period that contains this instant."""
        return None if self.micros is None else self.micros // micros(duration)


class Watermark:
    """Tracks the maximum event time seen so far, minus the out-of-order tolerance ``disorder``.

    The watermark never advances if ``disorder`` is ``None``. If a stream combines several ``feeds``, each identified
    by a row predicate, the watermark is the minimum across them, but trails the fastest by at most ``run.max_wait``.
    """

    def __init__(
        self,
        run: Run,
        time: Column | str,
        disorder: timedelta | None,
        feeds: Sequence[Column] = (),
        name: str = "watermark",
    ):
        self._marks = run.note(name)
        self._disorder = disorder
        self._max_wait = run.max_wait
        self._times = [F.when(feed, F.unix_micros(time)) for feed in feeds] or [
            F.unix_micros(time)
        ]

    def advance(self, batch_df: DataFrame, batch_id: int) -> tuple[Instant, Instant]:
        """Advance the watermark and return its value before the batch (for late data) and after it (for eviction)."""
        previous = updated = self._marks.before(batch_id) or [None] * len(self._times)
        if self._disorder is not None:
            batch_watermarks = (
                F.max(time) - micros(self._disorder) for time in self._times
            )
            updated = batch_df.select(
                *(
                    F.greatest(new, F.lit(old))
                    for new, old in zip(batch_watermarks, previous)
                )
            ).first()
        self._marks.leave(updated, batch_id)
        return self._pace(previous), self._pace(updated)

    def _pace(self, feed_watermarks: Sequence[int | None]) -> Instant:
        known_watermarks = [
            watermark for watermark in feed_watermarks if watermark is not None
        ]
        lower_bounds = (
            [min(known_watermarks)]
            if len(known_watermarks) == len(feed_watermarks)
            else []
        )
        if known_watermarks and self._max_wait is not None:
            lower_bounds.append(max(known_watermarks) - micros(self._max_wait))
        return Instant(max(lower_bounds, default=None))
