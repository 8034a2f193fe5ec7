"""Apply dynamic rules from a control stream to events while the job runs.

Each rule change has a ``valid_from`` timestamp and a ``seq`` that breaks ties. An event's result is final once the
control stream has advanced past its event time, so an idle control stream should send no-op heartbeats, or the
run needs a ``max_wait``. Until then, the event is buffered and its result is provisional.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.custom.keyed import KeyedProcessor, connect
from eventweir.operators.versions import with_effective_version
from eventweir.sinks.tables import KeyedTable
from eventweir.streaming.custom import KeyedBatchProcessor
from eventweir.streaming.order import BatchOrderValidator, FeedAligner
from eventweir.streaming.run import BatchStep, Run

Handler = Callable[[DataFrame], DataFrame]


def stream_with_rules(
    events: DataFrame, changes: DataFrame, run: Run, time: str, on_events: Handler
) -> DataFrame:
    """Join each event to the rule in effect at its event time, apply ``on_events`` and append the result.

    Each change replaces the whole rule. A change containing a null is a heartbeat and only advances time.
    """
    versions = _versions(run)

    def update_rules(new_changes: DataFrame, batch_id: int) -> None:
        versions.merge(new_changes.dropna(), batch_id)

    return _apply(events, changes, run, time, versions, update_rules, on_events)


def stream_with_named_rules(
    events: DataFrame,
    changes: DataFrame,
    run: Run,
    time: str,
    value_type: str,
    on_change: Callable[[dict[str, Any], tuple], None],
    on_events: Handler,
) -> DataFrame:
    """Maintain a map of rule names to ``value_type`` values, apply ``on_events`` to events and append the result.

    ``on_change`` is called with the map and each change in order, and may read, set and delete entries.
    ``on_events`` receives events with the map in effect as the read-only column ``rules``.
    """
    versions = _versions(run)
    order_validator = BatchOrderValidator(run, ["valid_from", "seq"])
    rule_processor = KeyedBatchProcessor(
        run, [], ["valid_from", "seq"], _RuleMapProcessor(value_type, on_change)
    )

    def update_rules(new_changes: DataFrame, batch_id: int) -> None:
        rule_processor.advance(
            order_validator.due(new_changes, batch_id), batch_id, versions.merge
        )

    def handle_with_rule_map(df: DataFrame) -> DataFrame:
        return on_events(
            df.withColumn("rules", F.map_from_entries(F.coalesce("rules", F.array())))
        )

    return _apply(
        events, changes, run, time, versions, update_rules, handle_with_rule_map
    )


class _RuleMapProcessor(KeyedProcessor):
    """Emits a full snapshot of the rule map after each change."""

    def __init__(
        self, value_type: str, on_change: Callable[[dict[str, Any], tuple], None]
    ):
        self._on_change = on_change
        self.state_schema = f"rules map<string, {value_type}>"
        self.output_schema = f"valid_from timestamp, seq bigint, rules array<struct<key: string, value: {value_type}>>"

    def step(self, key, state, row, emit):
        rules = dict(state[0]) if state else {}
        self._on_change(rules, row)
        emit((row.valid_from, row.seq, list(rules.items())))
        return (rules,)


def _versions(run: Run) -> KeyedTable:
    return KeyedTable.keeping_latest(run.state("versions"), ["valid_from"], ["seq"])


def _apply(
    events: DataFrame,
    changes: DataFrame,
    run: Run,
    time: str,
    versions: KeyedTable,
    update_rules: BatchStep,
    handler: Handler,
) -> DataFrame:
    # All rule versions are retained, so only the control stream must arrive in order.
    aligner = FeedAligner(run, time, ordered=[0])
    prefixed_columns = [f"_change_{name}" for name in changes.columns]

    def apply_rules(df: DataFrame) -> DataFrame:
        events_df = df.filter("feed_no = 1").select(*events.columns)
        return handler(
            with_effective_version(events_df, time, versions.read().drop("seq"))
        )

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        ready_df = aligner.due(batch, batch_id)
        update_rules(
            batch.filter("feed_no = 0")
            .select(*prefixed_columns)
            .toDF(*changes.columns),
            batch_id,
        )
        return apply_rules(ready_df)

    control_stream = changes.toDF(*prefixed_columns).withColumn(
        time, F.col("_change_valid_from")
    )
    return run.append_each(
        connect(control_stream, events), "applied", transform
    ).unionByName(apply_rules(aligner.held()))
