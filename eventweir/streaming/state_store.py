"""Run a user-defined keyed processor on Spark's state store, for live feeds with very many keys and small batches.

A batch accesses only the state of its own keys, and the result is a regular stream that works with any sink. The
trade-off is that one task sorts all of a key's rows in a micro-batch in memory, so limit the batch size. For a
backlog or a skewed feed, run the same processor with ``stream_keyed``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventweir.custom.keyed import KeyedProcessor
from eventweir.custom.records import as_struct, make_record_factory
from eventweir.functions.time import MILLISECOND


def with_keyed_state(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    logic: KeyedProcessor,
    *,
    time_to_live: timedelta | None = None,
) -> DataFrame:
    """Return the stream of rows emitted by ``logic``. It receives naive timestamps in the executor's time zone.

    ``time_to_live`` sets a processing-time TTL measured from the last state update, and requires a live run.
    """
    processor = _KeyedStateProcessor(logic, stream.columns, order, time_to_live)
    time_mode = "None" if time_to_live is None else "ProcessingTime"
    return stream.groupBy(*keys).transformWithState(
        processor, as_struct(logic.output_schema), "Append", time_mode
    )


class _KeyedStateProcessor(StatefulProcessor):
    def __init__(
        self,
        logic: KeyedProcessor,
        columns: Sequence[str],
        order: Sequence[str],
        time_to_live: timedelta | None,
    ):
        self._logic, self._order = logic, order
        self._time_to_live_ms = (
            None if time_to_live is None else time_to_live // MILLISECOND
        )
        self._state_schema = as_struct(logic.state_schema)
        self._record, self._restore = make_record_factory(columns), make_record_factory(
            self._state_schema.names
        )
        self._output = Row(*as_struct(logic.output_schema).names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._stored = handle.getValueState(
            "state", self._state_schema, self._time_to_live_ms
        )
        self._logic.setup()

    def close(self) -> None:
        self._logic.teardown()

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        stored_state, output_rows = self._stored.get(), []
        state = None if stored_state is None else self._restore(stored_state)
        for row in sorted(map(self._record, rows), key=attrgetter(*self._order)):
            state = self._logic.step(key, state, row, output_rows.append)
        if state is None:
            self._stored.clear()
        else:
            self._stored.update(tuple(state))
        return (self._output(*output) for output in output_rows)
