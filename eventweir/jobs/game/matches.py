"""Match analytics: game durations, matchmaking wait times and connected player groups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import MINUTE, micros_between, utc_date
from eventweir.operators.components import connected_components
from eventweir.operators.joins import as_of_join
from eventweir.operators.keys import earliest_per_key
from eventweir.operators.transforms import first_match
from eventweir.plans.lineage import materialize
from eventweir.schemas import GAME_FINISHED, GAME_STARTED, PLAYER_LOOKING
from eventweir.sinks.tables import KeyedTable
from eventweir.sources.tables import read_table
from eventweir.streaming.run import Run, resumable

DIMENSIONS = ("region_id", "map_id", "game_type")


@resumable
def game_durations(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Match each game's earliest start to its earliest finish and report its duration or an error status.

    Start and finish events are upserted into the ``games`` table in any arrival order, so games missing either
    event are included.
    """
    measures = {
        "start": M.minimum(
            F.when(
                is_event_type(GAME_STARTED),
                F.struct("ts", "seq", "game_type", "region_id"),
            )
        ),
        "finished_ts": M.minimum(F.when(is_event_type(GAME_FINISHED), F.col("ts"))),
    }
    events = run.stream(data_dir, "server_events").filter(
        is_event_type(GAME_STARTED, GAME_FINISHED)
    )
    games_table = KeyedTable.folding(run.table("games"), ["game_id"], measures)
    run.each_batch(
        events.dropna(subset=["game_id", "ts"]).select(
            "game_id", *M.input_exprs(measures)
        ),
        games_table.merge,
    )

    games = games_table.read().selectExpr(
        "game_id",
        "start.game_type",
        "start.region_id",
        "start.ts AS started_ts",
        "finished_ts",
    )
    duration_us = micros_between("started_ts", "finished_ts")
    error_conditions = {
        "no_start": F.isnull("started_ts"),
        "no_finish": F.isnull("finished_ts"),
        "reversed": duration_us < 0,
    }
    games_with_status = games.withColumn(
        "status", first_match(error_conditions, "complete")
    )
    return games_with_status.withColumn(
        "duration_us", F.when(duration_us >= 0, duration_us)
    )


@resumable
def game_daily_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Write daily game counts, player counts and mean duration to ``report``, overall and by region, map and type.

    A game is attributed to the date of its earliest start, and is complete if its earliest finish is at or after
    that start. Each run overwrites the table, which is partitioned by date.
    """
    events = read_table(spark, data_dir, "server_events").filter(
        is_event_type(GAME_STARTED, GAME_FINISHED)
    )
    start = F.min(
        F.when(
            is_event_type(GAME_STARTED),
            F.struct("ts", "seq", "player_ids", *DIMENSIONS),
        )
    ).alias("start")
    finish = F.min(F.when(is_event_type(GAME_FINISHED), F.col("ts"))).alias(
        "finished_ts"
    )
    games = (
        events.dropna(subset=["game_id", "ts"])
        .groupBy("game_id")
        .agg(start, finish)
        .dropna(subset="start")
    )

    # Explode to one row per player (a single row if there are none). Game-level metrics use only the first row.
    game_players = games.select(
        "start.*",
        "finished_ts",
        F.posexplode_outer("start.player_ids").alias("seat", "player_id"),
    )
    is_first_row = F.expr("coalesce(seat, 0) = 0")
    duration_us = micros_between("ts", "finished_ts")
    duration_seconds = F.when(is_first_row & (duration_us >= 0), duration_us / 1e6)
    stack_args = ", ".join(
        ["'all', NULL", *(f"'{name}', {name}" for name in DIMENSIONS)]
    )
    unpivoted = game_players.selectExpr(
        "*",
        f"stack({len(DIMENSIONS) + 1}, {stack_args}) AS (dimension, dimension_value)",
    )
    report = unpivoted.groupBy(
        utc_date("ts").alias("game_date"), "dimension", "dimension_value"
    ).agg(
        F.count_if(is_first_row).alias("games"),
        F.count(duration_seconds).alias("complete_games"),
        F.count_distinct("player_id").alias("players"),
        F.avg(duration_seconds).alias("mean_seconds"),
    )
    return run.publish(report, "report", partition_by=["game_date"])


def matchmaking_waits(
    spark: SparkSession, data_dir: str, *, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute each player's wait time from their latest search for a game type to the start of their game."""
    events = read_table(spark, data_dir, "server_events")
    starts = events.filter(is_event_type(GAME_STARTED)).dropna(subset=["game_id", "ts"])
    starts = starts.select("game_id", "ts", "seq", "game_type", "player_ids")
    games = earliest_per_key(starts, ["game_id"], ["ts", "seq"])
    game_players = games.selectExpr(
        "game_id",
        "explode(array_distinct(array_compact(player_ids))) AS player_id",
        "game_type",
        "ts AS started_ts",
    )
    searches = events.filter(is_event_type(PLAYER_LOOKING)).selectExpr(
        "player_id", "game_type", "ts AS searched_ts", "seq"
    )
    joined = as_of_join(
        materialize(game_players),
        searches,
        ["player_id", "game_type"],
        "started_ts",
        "searched_ts",
        tolerance=lookback,
    )
    wait_us = micros_between("searched_ts", "started_ts").alias("wait_us")
    return joined.select("game_id", "player_id", "game_type", wait_us)


def player_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of players linked directly or transitively by shared games.

    Linking every player in a game to its minimum player ID gives the same components as linking every pair.
    """
    starts = read_table(spark, data_dir, "server_events").filter(
        is_event_type(GAME_STARTED)
    )
    starts_with_source = starts.withColumn("source", F.array_min("player_ids"))
    edges = starts_with_source.select(
        "source", F.explode("player_ids").alias("target")
    ).dropna()
    components = connected_components(edges.selectExpr("target AS node"), edges)
    return components.selectExpr(
        "node AS player_id", "component AS group_id", "size AS group_size"
    )
