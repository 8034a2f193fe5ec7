"""Session windows on a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from eventweir.functions import measures as M
from eventweir.functions.time import shift
from eventweir.operators.sessions import sessionize
from eventweir.plans.lineage import cached
from eventweir.streaming.clock import Watermark
from eventweir.streaming.run import Run


@dataclass(frozen=True)
class StreamedSessions:
    """The output for sessions closed by the watermark, and the sessions that are still open."""

    closed: DataFrame
    open: DataFrame

    def all(self) -> DataFrame:
        """Return the union of closed and open sessions as of the end of the input."""
        return self.closed.unionByName(self.open)


def stream_sessions(
    stream: DataFrame,
    run: Run,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    measures: M.Measures,
    *,
    disorder: timedelta | None,
    feeds: Sequence[Column] = (),
    on_close: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamedSessions:
    """Sessionize a stream into the output tables ``open`` and ``closed``.

    Each batch extends and merges the open sessions. Once the watermark passes a session's last event plus ``gap``,
    the session is transformed by ``on_close`` and appended to ``closed``, even if its key never appears again. A row
    is dropped as late only if the session it would join or start has already expired. See ``Watermark`` for ``feeds``.
    """
    closed_table = run.table("closed")
    open_table = run.table("open")
    watermark = Watermark(run, time, disorder, feeds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_watermark, current_watermark = watermark.advance(batch, batch_id)
        sessions = sessionize(
            batch, keys, time, gap, measures, carried=open_table.before(batch_id)
        )
        sessions = sessions.filter(
            ~previous_watermark.has_passed(shift("last_ts", gap))
        )
        if current_watermark.micros is None:
            open_table.replace(sessions, batch_id)
            return
        is_expired = current_watermark.has_passed(shift("last_ts", gap))
        with cached(sessions):
            closed_table.append(on_close(sessions.filter(is_expired)), batch_id)
            open_table.replace(sessions.filter(~is_expired), batch_id)

    run.each_batch(stream, process_batch)
    open_df = open_table.read()
    return StreamedSessions(
        (
            on_close(open_df.limit(0))
            if closed_table.last_batch is None
            else closed_table.read()
        ),
        open_df,
    )
