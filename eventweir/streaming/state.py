"""Keyed state persisted across batches, with cost proportional to batch size rather than state size.

A batch writes only its own keys, and a small batch reads only the pages that contain them. Idle keys are evicted
once per period instead of in every batch, so rewriting the state costs about as much as the period's input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from eventweir.sinks.tables import Combiner, KeyedTable
from eventweir.streaming.clock import Watermark
from eventweir.streaming.run import Run


@dataclass(frozen=True)
class ExpiryPolicy:
    """Evicts state whose ``deadline`` has been reached each time ``clock`` enters a new ``period``.

    If ``archived``, evicted state moves to an append-only table, and later rows for the same key resume from
    the archived state.
    """

    clock: Column | str
    deadline: Column | str
    period: timedelta
    archived: bool = False


class CrossBatchState:
    """State rows looked up by ``keys``. ``combine`` merges rows that belong to the same state entry."""

    def __init__(
        self,
        run: Run,
        name: str,
        keys: Sequence[str],
        combine: Combiner,
        expiry: ExpiryPolicy | None = None,
    ):
        self._keys = keys
        self._combine = combine
        self._expiry = expiry
        self._versions = run.state(name, lookup_keys=keys)
        self._working = KeyedTable(self._versions, keys, combine)
        self._clock = expiry and Watermark(
            run, expiry.clock, timedelta(0), name=f"{name}_clock"
        )
        self._archive = (
            run.state(f"{name}_released", lookup_keys=keys)
            if expiry and expiry.archived
            else None
        )

    def before(self, batch_id: int | None, *, keys_of: DataFrame) -> DataFrame | None:
        """Return the current or pre-batch state for the keys in ``keys_of``, or ``None`` before the first merge."""
        active_df = self._working.before(batch_id, keys_of=keys_of)
        archived_df = self._archive and self._archive.before(
            batch_id, keys_of=keys_of.select(*self._keys)
        )
        return (
            active_df
            if archived_df is None
            else self._combine(active_df.unionByName(archived_df))
        )

    def merge(self, changes: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch's changes into the state. Idempotent per batch ID."""
        is_expired = self._sweep(batch, batch_id)
        if is_expired is not None and self._archive:
            prior_state = self._versions.before(batch_id)
            full_state = (
                changes if prior_state is None else changes.unionByName(prior_state)
            )
            self._archive.append(self._combine(full_state).filter(is_expired), batch_id)
        self._working.merge(
            changes, batch_id, retain=None if is_expired is None else ~is_expired
        )

    def _sweep(self, batch: DataFrame, batch_id: int) -> Column | None:
        """Advance the watermark and return the eviction predicate, or ``None`` if no eviction is due."""
        if self._expiry is None:
            return None
        previous_watermark, current_watermark = self._clock.advance(batch, batch_id)
        should_evict = previous_watermark.period(
            self._expiry.period
        ) != current_watermark.period(self._expiry.period)
        return (
            current_watermark.has_reached(self._expiry.deadline)
            if should_evict
            else None
        )
