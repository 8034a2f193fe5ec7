"""Stream-stream joins. Both inputs feed a single query, so each micro-batch contains new rows from both.

Rows awaiting a match are buffered in time buckets. A batch reads only the buckets its rows can match, and expired
state is evicted whenever the watermark enters a new bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import MINUTE, shift, window_start
from eventweir.operators.joins import flag_follow_ups, build_follow_up_buckets
from eventweir.operators.transforms import connect_feeds
from eventweir.plans.lineage import cached, cached_on_disk
from eventweir.sinks.tables import KeyedTable, make_measure_combiner
from eventweir.streaming.clock import Watermark
from eventweir.streaming.run import Run, reading_once


@dataclass(frozen=True)
class JoinSide:
    """One side of a join: the stream, its ``time`` column, and the latest event time a matching row can have."""

    rows: DataFrame
    time: str
    last_partner: Column


def stream_interval_join(
    left: JoinSide,
    right: JoinSide,
    run: Run,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    reach: timedelta,
    disorder: timedelta | None,
) -> DataFrame:
    """Inner-join two streams with ``join_fn`` and append each match to the ``pairs`` table exactly once.

    Matching rows are at most ``reach`` apart in event time. New rows are joined with each other and with rows
    buffered from earlier batches. A row expires once the watermark passes its latest possible match time.

    The joins in ``operators.joins`` also accept streams directly. That has less per-batch overhead, but it puts
    every row through the state store, which is several times slower on a backlog, and cannot split a hot key.
    """
    buffer = run.state("held_rows", lookup_keys=["_held_slot"])
    bucket_size = max(reach, MINUTE)
    is_left = F.expr("side = 'left'")
    max_match_time = F.when(is_left, left.last_partner).otherwise(right.last_partner)
    watermark = Watermark(run, "_time", disorder, feeds=[is_left, ~is_left])
    candidate_buckets = F.explode(
        F.array(*(shift("_held_slot", offset * bucket_size) for offset in (-1, 0, 1)))
    )

    def join_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return join_fn(
            left_df.filter(is_left).select(*left.rows.columns),
            right_df.filter(~is_left).select(*right.rows.columns),
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        prev_watermark, new_watermark = watermark.advance(batch_df, batch_id)
        is_active = ~prev_watermark.has_passed(max_match_time)
        new_df = (
            batch_df.filter(is_active)
            .withColumn("_held_slot", window_start("_time", bucket_size))
            .drop("_time")
        )
        if prev_watermark.period(bucket_size) == new_watermark.period(bucket_size):
            buffer.append(new_df, batch_id)
        else:
            combined_df = (
                new_df
                if (buffered_df := buffer.before(batch_id)) is None
                else new_df.unionByName(buffered_df)
            )
            buffer.replace(
                combined_df.filter(~new_watermark.has_passed(max_match_time)), batch_id
            )
        if (
            candidates_df := buffer.before(
                batch_id, keys_of=new_df.select(candidate_buckets.alias("_held_slot"))
            )
        ) is None:
            return join_sides(new_df, new_df)
        old_df = candidates_df.filter(is_active)
        return join_sides(new_df, new_df.unionByName(old_df)).unionByName(
            join_sides(old_df, new_df)
        )

    feeds = {
        name: side.rows.withColumn("_time", F.col(side.time))
        for name, side in (("left", left), ("right", right))
    }
    return run.append_each(
        connect_feeds(feeds).dropna(subset="_time"), "pairs", join_batch
    )


def count_follow_ups(
    leads_df: DataFrame,
    follow_ups_df: DataFrame,
    run: Run,
    keys: Sequence[str],
    time: str,
    max_gap: timedelta,
    by: Sequence[str],
    *,
    disorder: timedelta | None,
) -> DataFrame:
    """Maintain ``leads`` and ``followed`` counts in the ``counts`` table, grouped on ``by`` (a subset of ``keys``).

    A lead event is followed if a follow-up with the same key occurs from its ``time`` to ``max_gap`` later,
    regardless of arrival order. Leads are counted immediately, so any still pending when the input ends count as not
    followed. A lead expires, or is dropped as late, once the watermark passes the end of its follow-up interval.
    """

    def make_bucketed_state(
        name: str, key_cols: Sequence[str], measures: M.Measures
    ) -> KeyedTable:
        return KeyedTable(
            run.state(name, lookup_keys=["slot"]),
            ["slot"],
            make_measure_combiner([*key_cols, "slot"], measures),
        )

    measures = {
        "leads": M.total(F.expr("int(is_new) * copies")),
        "followed": M.total(F.expr("int(is_met) * copies")),
    }
    counts_table = KeyedTable.folding(run.table("counts"), by, measures)
    pending_leads = make_bucketed_state(
        "waiting", [*keys, time], {"copies": M.total("copies")}
    )
    bucket_measures = {
        "last_inside": M.maximum("last_inside"),
        "first_after": M.minimum("first_after"),
    }
    follow_up_state = make_bucketed_state("follower_slots", keys, bucket_measures)
    is_lead = F.expr("side = 'lead'")
    watermark = Watermark(run, time, disorder, feeds=[is_lead, ~is_lead])

    @reading_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_wm, new_wm = watermark.advance(batch_df, batch_id)
        # Retain a bucket for 2 * max_gap: its own width plus the follow-up interval of its last lead.
        should_retain = (
            ~new_wm.has_reached(shift("slot", 2 * max_gap))
            if prev_wm.period(max_gap) != new_wm.period(max_gap)
            else None
        )
        lead_cols = {
            "slot": window_start(time, max_gap),
            "copies": F.lit(1).cast("long"),
            "is_new": F.lit(True),
        }
        candidates_df = (
            batch_df.filter(is_lead).select(*keys, time).withColumns(lead_cols)
        )
        with cached_on_disk(
            build_follow_up_buckets(batch_df.filter(~is_lead), keys, time, max_gap)
        ) as new_buckets_df:
            follow_up_state.merge(
                new_buckets_df, batch_id, unique=True, retain=should_retain
            )
            # Only new leads need the stored buckets: pending leads already failed to match every earlier follow-up.
            buckets_df = follow_up_state.with_changes(
                new_buckets_df, batch_id, keys_of=candidates_df
            )
            if (
                pending_df := pending_leads.before(batch_id, keys_of=new_buckets_df)
            ) is not None:
                candidates_df = candidates_df.unionByName(
                    pending_df.filter("copies > 0").withColumn("is_new", F.lit(False))
                )
            active_leads_df = candidates_df.filter(
                ~prev_wm.has_passed(shift(time, max_gap))
            )
            with cached(
                flag_follow_ups(
                    active_leads_df, buckets_df, keys, time, max_gap, "is_met"
                )
            ) as flagged_df:
                counts_table.merge(
                    flagged_df.select(*by, *M.input_exprs(measures)), batch_id
                )
                count_delta = F.expr("(int(is_new) - int(is_met)) * copies AS copies")
                updates_df = flagged_df.select(*keys, time, "slot", count_delta).filter(
                    "copies != 0"
                )
                pending_leads.merge(updates_df, batch_id, retain=should_retain)

    combined_df = connect_feeds(
        {
            "lead": leads_df.select(*keys, time),
            "follower": follow_ups_df.select(*keys, time),
        }
    )
    run.each_batch(combined_df.dropna(), process_batch)
    return counts_table.read()
