"""Ingest the game server's mixed event feed and text logs into typed tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.events import is_event_type
from eventweir.schemas import (
    GAME_FINISHED,
    GAME_STARTED,
    PLAYER_LOOKING,
    PLAYER_OFFLINE,
    PLAYER_ONLINE,
    PLAYER_REGISTERED,
)
from eventweir.sinks.fanout import fan_out, filtered_table_sink
from eventweir.streaming.dedup import deduplicate_by_offset
from eventweir.streaming.run import Run, resumable


@dataclass(frozen=True)
class EventSpec:
    """Specification of a server event type: its entity type, the entity's ID fields and the remaining fields."""

    entity: str
    id_fields: tuple[str, ...]
    other_fields: tuple[str, ...] = ()

    def entity_id(self) -> Column:
        """Concatenate the entity type and ID fields with ``|``; the result is null if any ID field is null."""
        return reduce(
            lambda acc, field: F.concat(acc, F.lit("|"), field),
            self.id_fields,
            F.lit(self.entity),
        )


EVENT_SPECS = {
    GAME_STARTED: EventSpec(
        "game", ("game_id",), ("player_ids", "map_id", "region_id", "game_type")
    ),
    GAME_FINISHED: EventSpec("game", ("game_id",)),
    PLAYER_REGISTERED: EventSpec("player", ("player_id", "nickname")),
    PLAYER_ONLINE: EventSpec("player", ("player_id", "nickname")),
    PLAYER_LOOKING: EventSpec("player", ("player_id",), ("game_type",)),
    PLAYER_OFFLINE: EventSpec("player", ("player_id", "nickname")),
}

# Capture groups: timestamp, event type, entity type, entity UUID and an optional ``|nickname`` suffix.
_LOG_LINE_PATTERN = (
    r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?Z)"
    r" ([A-Za-z]+) ([a-z]+)\|([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(\|.*)?\z"
)


@resumable
def server_variant_tables(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Split the server feed into one table per event type, containing only that type's fields and the entity ID.

    Events with an unknown type, a null timestamp or an incomplete ID are written unchanged to the ``quarantine``
    table. Returns a summary of the stored events.
    """
    entity_id = F.coalesce(
        *(
            F.when(is_event_type(name), spec.entity_id())
            for name, spec in EVENT_SPECS.items()
        )
    )
    events = run.stream(data_dir, "server_events").withColumn("entity_id", entity_id)
    is_complete = F.expr("entity_id IS NOT NULL AND ts IS NOT NULL")

    tables = {name: run.table(name) for name in EVENT_SPECS}
    sinks = [
        filtered_table_sink(
            run.table("quarantine"), ~is_complete, events.drop("entity_id").columns
        )
    ]
    for name, spec in EVENT_SPECS.items():
        columns = ["seq", "ts", "entity_id", *spec.id_fields, *spec.other_fields]
        sinks.append(
            filtered_table_sink(
                tables[name], is_complete & is_event_type(name), columns
            )
        )
    run.each_batch(events, fan_out(*sinks))
    return reduce(
        DataFrame.unionByName,
        (_select_event_summary(name, table.read()) for name, table in tables.items()),
    )


@resumable
def server_log_ingest(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Parse server log lines into the ``events`` table and route invalid lines to ``quarantine``.

    Redelivered lines are deduplicated, no matter how late they arrive.
    """
    position_cols = ["file_name", "line_no"]
    events_table = run.table("events")
    is_event = F.col("is_event")
    write_batch = fan_out(
        filtered_table_sink(
            events_table,
            is_event,
            [*position_cols, "ts", "event_type", "entity_uuid", "nickname"],
        ),
        filtered_table_sink(
            run.table("quarantine"), ~is_event, [*position_cols, "line_text"]
        ),
    )
    process_batch = deduplicate_by_offset(
        run,
        *position_cols,
        lambda lines, batch_id: write_batch(parse_log_lines(lines), batch_id),
    )
    run.each_batch(run.stream(data_dir, "server_log_lines"), process_batch)
    return events_table.read()


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into columns and add ``is_event``; parsed values are valid only where it is true."""
    ts_text, event_type, entity_type, uuid, suffix = (
        F.regexp_extract("line_text", _LOG_LINE_PATTERN, group) for group in range(1, 6)
    )
    parsed = lines.withColumns(
        {
            "ts": ts_text.try_cast("timestamp"),
            "event_type": event_type,
            "entity_uuid": uuid,
            "nickname": F.get(F.split(suffix, r"\|", 2), 1),
        }
    )
    signature = F.concat_ws(
        " ", "event_type", entity_type, F.isnotnull("nickname").cast("int")
    )
    valid_signatures = [
        f"{name} {spec.entity} {int('nickname' in spec.id_fields)}"
        for name, spec in EVENT_SPECS.items()
    ]
    return parsed.withColumn(
        "is_event", F.isnotnull("ts") & signature.isin(valid_signatures)
    )


def _select_event_summary(event_type: str, events: DataFrame) -> DataFrame:
    roster_size = (
        "array_size(player_ids)"
        if "player_ids" in events.columns
        else "CAST(NULL AS int)"
    )
    return events.selectExpr(
        "seq",
        f"'{event_type}' AS event_type",
        "entity_id",
        "unix_millis(ts) AS epoch_ms",
        f"{roster_size} AS roster_size",
    )
