"""Player analytics: current state, online sessions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.custom.keyed import KeyedProcessor, SplittableProcessor
from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import MINUTE, micros_between, utc_date, window_start
from eventweir.operators.funnels import compute_funnel, compute_retention
from eventweir.operators.running import with_running_aggregates, with_previous
from eventweir.operators.versions import with_valid_to
from eventweir.plans.lineage import cached, materialize
from eventweir.schemas import (
    GAME_STARTED,
    PLAYER_LOOKING,
    PLAYER_OFFLINE,
    PLAYER_ONLINE,
    PLAYER_REGISTERED,
)
from eventweir.sinks.tables import KeyedTable, with_batch_id
from eventweir.sources.tables import read_table
from eventweir.streaming.custom import stream_keyed
from eventweir.streaming.replay import replay
from eventweir.streaming.run import Run, reading_once, resumable

PLAYER_KEY = ["player_id"]
PLAYER_EVENTS = (PLAYER_REGISTERED, PLAYER_ONLINE, PLAYER_LOOKING, PLAYER_OFFLINE)


@resumable
def player_latest_state(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Upsert each player's latest status, latest nickname and first registration time into the ``players`` table.

    Each value is stored with its event time, so a late-arriving event never overwrites a newer value.
    """
    measures = {
        "latest": M.maximum(F.struct("ts", "seq", "event_type")),
        "named": M.maximum(
            F.when(F.isnotnull("nickname"), F.struct("ts", "seq", "nickname"))
        ),
        "registered_ts": M.minimum(
            F.when(is_event_type(PLAYER_REGISTERED), F.col("ts"))
        ),
    }
    events = run.stream(data_dir, "server_events").dropna(subset=["player_id", "ts"])
    events = events.filter(is_event_type(*PLAYER_EVENTS))
    players_table = KeyedTable.folding(run.table("players"), PLAYER_KEY, measures)
    run.each_batch(
        events.select("player_id", *M.input_exprs(measures)), players_table.merge
    )
    return players_table.read().selectExpr(
        "player_id",
        "latest.event_type AS last_event_type",
        "latest.ts AS last_ts",
        "named.nickname",
        "registered_ts",
    )


def player_latest_state_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3
) -> DataFrame:
    """Replay the stored feed through ``player_latest_state`` in several deliveries, restarting for each."""
    return replay(
        spark,
        data_dir,
        "server_events",
        player_latest_state,
        by="seq",
        deliveries=deliveries,
    )


@resumable
def player_nickname_history(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain each player's nicknames and their validity intervals (SCD Type 2) in the ``history`` table.

    An arbitrarily late event can split, shift or remove a version, so every nickname observation is kept in state.
    Each batch rebuilds versions only for the players it contains.
    """
    version_key = [*PLAYER_KEY, "valid_from"]
    observations_table = KeyedTable.keeping_latest(
        run.state("sightings", lookup_keys=PLAYER_KEY), version_key, ["seq"]
    )
    history_table = KeyedTable.keeping_latest(
        run.table("history", lookup_keys=PLAYER_KEY), version_key, ["batch_id", "holds"]
    )

    @reading_once
    def update_history(batch: DataFrame, batch_id: int) -> None:
        observations_table.merge(batch, batch_id)
        player_keys = batch.select(*PLAYER_KEY)
        lagged = with_previous(
            observations_table.before(batch_id + 1, keys_of=player_keys),
            PLAYER_KEY,
            ["valid_from"],
            ["nickname"],
        )
        with cached(
            lagged.filter("NOT nickname <=> previous.nickname").select(
                *version_key, "nickname"
            )
        ) as version_starts:
            changes = with_valid_to(version_starts, PLAYER_KEY).withColumn(
                "holds", F.lit(True)
            )
            if (
                existing := history_table.before(batch_id, keys_of=player_keys)
            ) is not None:
                changes = changes.unionByName(
                    existing.filter("holds")
                    .withColumn("holds", F.lit(False))
                    .drop("batch_id")
                )
            history_table.merge(with_batch_id(changes, batch_id), batch_id)

    events = run.stream(data_dir, "server_events").filter(
        is_event_type(PLAYER_REGISTERED, PLAYER_ONLINE, PLAYER_OFFLINE)
    )
    run.each_batch(
        events.selectExpr("player_id", "ts AS valid_from", "seq", "nickname").dropna(),
        update_history,
    )
    return (
        history_table.read()
        .filter("holds")
        .select("player_id", "nickname", "valid_from", "valid_to")
    )


def player_nickname_history_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3
) -> DataFrame:
    """Replay the stored feed through ``player_nickname_history`` in several deliveries, restarting for each."""
    return replay(
        spark,
        data_dir,
        "server_events",
        player_nickname_history,
        by="seq",
        deliveries=deliveries,
    )


class LifecycleValidator(SplittableProcessor):
    """Emit events that are invalid player state transitions. Each task loads the allowed transitions once."""

    state_schema = "previous_type string, violations bigint"
    output_schema = "seq bigint, player_id string, event_type string, previous_type string, violations bigint"

    def setup(self):
        self._may_follow = {
            PLAYER_REGISTERED: {None},
            PLAYER_ONLINE: {PLAYER_REGISTERED, PLAYER_OFFLINE},
            PLAYER_LOOKING: {PLAYER_ONLINE, PLAYER_LOOKING},
            PLAYER_OFFLINE: {PLAYER_ONLINE, PLAYER_LOOKING},
        }

    def teardown(self):
        del self._may_follow

    def step(self, key, state, row, emit):
        previous_type, violations = state or (None, 0)
        if previous_type not in self._may_follow[row.event_type]:
            violations += 1
            emit((row.seq, row.player_id, row.event_type, previous_type, violations))
        return row.event_type, violations

    def summarize(self, key, rows):
        """Return a segment's first and last event types and its internal violation count.

        Only the first event of a segment depends on prior state.
        """
        first_type = next(rows).event_type
        state = first_type, 0
        for row in rows:
            state = self.step(key, state, row, lambda output: None)
        return first_type, *state

    def advance(self, key, state, summary):
        (previous_type, violations), (first_type, last_type, segment_violations) = (
            state or (None, 0),
            summary,
        )
        return (
            last_type,
            violations
            + (previous_type not in self._may_follow[first_type])
            + segment_violations,
        )


@resumable
def player_lifecycle_violations(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    logic: KeyedProcessor | None = None,
) -> DataFrame:
    """Flag invalid player state transitions in arrival order, using a keyed processor with setup and teardown."""
    events = (
        run.stream(data_dir, "server_events")
        .filter(is_event_type(*PLAYER_EVENTS))
        .dropna(subset=PLAYER_KEY)
    )
    return stream_keyed(
        events.select("seq", *PLAYER_KEY, "event_type"),
        run,
        PLAYER_KEY,
        ["seq"],
        logic or LifecycleValidator(),
    )


def player_online_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each player's online sessions from logins and logouts that may be duplicated or missing.

    Each logout ends a segment of the player's events. The segment's first login, if any, opens a session,
    and its logout, if any, closes it.
    """
    prior_logouts = {"stretch": M.count(~F.col("is_online"))}
    segmented = with_running_aggregates(
        _read_presence_events(spark, data_dir),
        PLAYER_KEY,
        ["ts", "seq"],
        prior_logouts,
        exclusive=True,
    )
    segments = segmented.fillna({"stretch": 0}).groupBy("player_id", "stretch")
    sessions = segments.agg(
        F.expr("min(struct(ts, seq)) FILTER (WHERE is_online) AS opening"),
        F.expr("max(ts) FILTER (WHERE NOT is_online) AS offline_ts"),
    )
    return sessions.dropna(subset="opening").select(
        F.col("opening.seq").alias("start_seq"),
        "player_id",
        F.col("opening.ts").alias("online_ts"),
        "offline_ts",
        micros_between("opening.ts", "offline_ts").alias("duration_us"),
    )


def concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and end-of-minute concurrent player counts for each minute with activity."""
    transitions = with_previous(
        _read_presence_events(spark, data_dir), PLAYER_KEY, ["ts", "seq"], ["is_online"]
    )
    net_change = F.expr(
        "sum(int(is_online) - int(coalesce(previous.is_online, false))) AS change"
    )
    deltas = materialize(transitions.groupBy("ts").agg(net_change))
    online_counts = with_running_aggregates(
        deltas, [], ["ts"], {"online": M.total("change")}
    )
    # The peak also considers the count before each change, unless the change is exactly at the start of the minute.
    return (
        online_counts.withColumn("minute_start", window_start("ts", MINUTE))
        .groupBy("minute_start")
        .agg(
            F.expr(
                "max(greatest(online, IF(ts > minute_start, online - change, NULL))) AS peak_online"
            ),
            F.max_by("online", "ts").alias("online_at_end"),
        )
    )


def player_onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players in each daily registration cohort who log in, search for a game and play, in that order."""
    events = read_table(spark, data_dir, "server_events")
    events_by_step = {
        "registered": events.filter(is_event_type(PLAYER_REGISTERED)),
        "came_online": events.filter(is_event_type(PLAYER_ONLINE)),
        "searched": events.filter(is_event_type(PLAYER_LOOKING)),
        "played": events.filter(is_event_type(GAME_STARTED)).withColumn(
            "player_id", F.explode("player_ids")
        ),
    }
    steps = {
        step: df.select("player_id", "ts", "seq") for step, df in events_by_step.items()
    }
    cohorts = compute_funnel(steps, "player_id", "ts").groupBy(
        utc_date("entered").alias("cohort_date")
    )
    return cohorts.agg(
        *(F.count_if(F.col("step") == step).alias(step) for step in steps)
    )


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each daily registration cohort that logs in on that day and on each later day."""
    events = read_table(spark, data_dir, "server_events")
    registrations = events.filter(is_event_type(PLAYER_REGISTERED))
    logins = events.filter(is_event_type(PLAYER_ONLINE))
    retention = compute_retention(registrations, logins, "player_id", "ts")
    return retention.withColumnRenamed("active", "active_players")


def _read_presence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "server_events").filter(
        is_event_type(PLAYER_ONLINE, PLAYER_OFFLINE)
    )
    return events.select(
        "player_id", "ts", "seq", is_event_type(PLAYER_ONLINE).alias("is_online")
    ).dropna()
