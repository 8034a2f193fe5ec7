"""Test jobs with no SQL equivalent against brute-force implementations, error bounds or held-out data."""

from __future__ import annotations

import bisect
import random
import struct
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pandas as pd
import pytest

from eventweir.jobs import get_equivalent_sql
from eventweir.jobs.catalog import JOBS
from eventweir.jobs.game import matches
from eventweir.jobs.shop import audience, feeds, lateness, predictions, users
from eventweir.operators.sketches import integer_quantiles
from eventweir.schemas import CART_ADD, GAME_STARTED
from tests.compare import run_sql
from tests.exchanges import exchange_metrics
from tests.feeds import (
    Inbox,
    at,
    cart,
    delete_last_commit,
    sort_nulls_first,
    collect_sorted_rows,
    view,
)
from tests.odd_feeds import split_into_deliveries, make_edge_case_feeds

JOBS_WITHOUT_SQL = [
    name
    for name in JOBS
    if not get_equivalent_sql(JOBS[name.removesuffix("_resumed")])
    and name not in ("segment_log_ingest", "text_folder_ingest")
]
NON_NULL_VIEWS_SQL = "FROM catalog_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL"


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def query_records(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_row_count_on_empty_tables(spark, empty_tables, ahead, request, job):
    row_count = ahead(
        request.node, lambda job_name: JOBS[job_name](spark, empty_tables).count()
    )
    expected_counts = {
        "cart_traffic_forecast": 72,
        "checkpoint_progress_log": 2,
        "checkpoint_progress_log_resumed": 4,
    }
    assert row_count == expected_counts.get(job, 0)


def test_rows_are_hash_partitioned_by_user(spark, tables):
    def get_partition_id(user: str | None) -> int:
        hash_code = 0
        for (code_unit,) in struct.iter_unpack(">H", (user or "").encode("utf-16-be")):
            hash_code = (31 * hash_code + code_unit + 2**31) % 2**32 - 2**31
        return hash_code % 12

    expected = [
        (row["seq"], row["user_id"], get_partition_id(row["user_id"]))
        for row in query_records(tables, "FROM cart_events")
    ]
    assert collect_sorted_rows(
        feeds.cart_partition_by_user(spark, tables)
    ) == sort_nulls_first(expected)


def test_rebalance_distributes_skewed_feed_evenly(spark, tables):
    rows = collect_sorted_rows(feeds.cart_rebalance(spark, tables))
    skewed_rows = sort_nulls_first(
        (row["seq"], row["user_id"], 11)
        for row in query_records(tables, "FROM cart_events")
    )
    assert [row[:3] for row in rows] == skewed_rows
    partition_sizes = Counter(row[3] for row in rows)
    assert sorted(partition_sizes) == list(range(12))
    assert max(partition_sizes.values()) - min(partition_sizes.values()) <= 1


def test_single_partition_shuffle_does_not_send_user_id_per_event(spark, inbox):
    user_ids = [random.Random(seed).randbytes(32).hex() for seed in range(1000)]
    inbox.deliver("cart_events", [cart(user=user) for user in user_ids * 10])
    result = feeds.cart_rebalance(spark, inbox.path)
    assert sorted(row.user_id for row in result.collect()) == sorted(user_ids * 10)
    shuffle_bytes, _ = exchange_metrics(result, "shuffleBytesWritten")
    assert shuffle_bytes < sum(map(len, user_ids * 10)) / 3


def expected_bounded_histories(
    data_dir: str, limit: int, ttl: timedelta
) -> list[tuple]:
    history_by_user = defaultdict(list)
    output_rows = []
    for row in query_records(data_dir, "FROM cart_events ORDER BY ingest_ts, seq"):
        expiry_cutoff = row["ingest_ts"] - ttl
        history = [
            entry
            for entry in history_by_user[row["user_id"]]
            if entry["ingest_ts"] > expiry_cutoff
        ] + [row]
        output_rows.append(
            (
                row["seq"],
                row["user_id"],
                len(history),
                ",".join(str(entry["seq"]) for entry in history),
            )
        )
        history_by_user[row["user_id"]] = [] if len(history) > limit else history
    return sort_nulls_first(output_rows)


def test_bounded_history_matches_reference(spark, tables):
    result = users.user_history_clear_and_expire(spark, tables)
    assert collect_sorted_rows(result) == expected_bounded_histories(
        tables, 10, timedelta(hours=1)
    )


def test_bounded_history_matches_reference_across_batches_and_replay(spark, inbox, run):
    ttl = timedelta(seconds=60)
    for delivery in split_into_deliveries(make_edge_case_feeds()):
        inbox.deliver("cart_events", delivery["cart_events"])
        delete_last_commit(run.checkpoint)
        result = users.user_history_clear_and_expire(
            spark, inbox.path, run, limit=3, time_to_live=ttl
        )
    assert collect_sorted_rows(result) == expected_bounded_histories(inbox.path, 3, ttl)


def test_player_groups_match_reference(spark, tables):
    group_by_player: dict[str, frozenset] = {}
    for row in query_records(
        tables, f"FROM server_events WHERE event_type = '{GAME_STARTED}'"
    ):
        players = {player for player in row["player_ids"] or () if player is not None}
        merged_group = frozenset(players).union(
            *(group_by_player.get(player, ()) for player in players)
        )
        group_by_player.update(dict.fromkeys(merged_group, merged_group))
    expected = sort_nulls_first(
        (player, min(group), len(group)) for player, group in group_by_player.items()
    )
    assert collect_sorted_rows(matches.player_groups(spark, tables)) == expected


def test_browse_rank_matches_reference(spark, tables):
    views = query_records(tables, f"{NON_NULL_VIEWS_SQL} ORDER BY user_id, ts, seq")
    graph = {row["product_id"]: Counter() for row in views}
    for previous, current in pairwise(views):
        same_session = previous["user_id"] == current["user_id"] and current[
            "ts"
        ] - previous["ts"] <= timedelta(minutes=30)
        if same_session and previous["product_id"] != current["product_id"]:
            graph[previous["product_id"]][current["product_id"]] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contributions = Counter()
        for source, weights in graph.items():
            weights = weights or Counter(list(graph))
            total_weight = weights.total()
            for target, weight in weights.items():
                contributions[target] += scores[source] * weight / total_weight
        scores = {
            product: 0.15 / len(graph) + 0.85 * contributions[product]
            for product in graph
        }
    assert dict(
        collect_sorted_rows(audience.product_browse_rank(spark, tables))
    ) == pytest.approx(scores, rel=1e-11)


def test_approx_active_users_within_tolerance(spark, tables):
    exact_counts = query_records(
        tables,
        """SELECT count(*) AS events, count(DISTINCT user_id) AS users
           FROM (SELECT user_id, ts FROM cart_events UNION ALL SELECT user_id, ts FROM catalog_events)
           WHERE user_id IS NOT NULL AND ts IS NOT NULL
           GROUP BY date_trunc('hour', ts) ORDER BY date_trunc('hour', ts)""",
    )
    for (_, event_count, estimate), expected in zip(
        collect_sorted_rows(audience.approx_active_users(spark, tables)),
        exact_counts,
        strict=True,
    ):
        assert event_count == expected["events"]
        assert estimate == pytest.approx(expected["users"], rel=0.03)


def assert_reach_is_close(result, data_dir: str) -> None:
    viewers = defaultdict(list)
    for row in query_records(data_dir, NON_NULL_VIEWS_SQL):
        viewers[row["product_id"], row["ts"].date()].append(row["user_id"])
    rows = collect_sorted_rows(result)
    assert [row[:3] for row in rows] == sort_nulls_first(
        (*key, len(user_ids)) for key, user_ids in viewers.items()
    )
    for product, day, _, reach in rows:
        weekly_viewers = {
            user
            for days_ago in range(7)
            for user in viewers.get((product, day - timedelta(days=days_ago)), ())
        }
        assert reach == pytest.approx(len(weekly_viewers), rel=0.03)


def test_approx_weekly_reach_within_tolerance(spark, tables):
    assert_reach_is_close(audience.approx_weekly_reach(spark, tables), tables)


def test_large_daily_sketches_are_merged_across_runs(spark, inbox, run):
    for first_user in (0, 15_000):
        viewers = range(first_user, first_user + 30_000)
        inbox.deliver(
            "catalog_events",
            [view(user % 9 * 86_400, f"user{user}") for user in viewers],
        )
        result = audience.approx_weekly_reach(spark, inbox.path, run)
    assert_reach_is_close(result, inbox.path)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    delays = defaultdict(list)
    for feed, table in {
        "cart": "cart_events",
        "catalog": "catalog_events",
        "server": "server_events",
    }.items():
        for row in query_records(
            tables, f"SELECT ts, ingest_ts FROM {table} WHERE ts IS NOT NULL"
        ):
            delay = (row["ingest_ts"] - row["ts"]) // timedelta(microseconds=1)
            bisect.insort(delays[feed, row["ingest_ts"].date()], delay)
    rows = collect_sorted_rows(lateness.approx_arrival_delay_percentiles(spark, tables))
    expected_groups = sort_nulls_first(
        (*key, pct, len(delays[key])) for key in delays for pct in (50, 95, 99)
    )
    assert [row[:4] for row in rows] == expected_groups
    for feed, day, pct, count, delay in rows:
        min_rank = bisect.bisect_left(delays[feed, day], delay) + 1
        max_rank = bisect.bisect_right(delays[feed, day], delay)
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


def test_integer_quantiles_preserve_precision_of_large_values(spark):
    count = 2_000_000
    probabilities = [0.5, 0.95, 0.99]
    odd_numbers_df = spark.range(2**60 + 1, 2**60 + 2 * count, 2, numPartitions=32)
    quantiles = odd_numbers_df.select(
        integer_quantiles(odd_numbers_df.id, probabilities)
    ).first()[0]
    assert all(quantile % 2 for quantile in quantiles)
    assert [
        (quantile - 2**60) / (2 * count) for quantile in quantiles
    ] == pytest.approx(probabilities, abs=0.001)


def assert_hot_keys_are_found(spark, data_dir: str) -> None:
    events = query_records(data_dir, "FROM cart_events")
    rows = collect_sorted_rows(feeds.approx_hot_keys(spark, data_dir))
    for column in ("user_id", "sku"):
        exact_counts = Counter(row[column] for row in events if row[column] is not None)
        estimates, total = {
            value: count for name, value, count in rows if name == column
        }, exact_counts.total()
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert exact_counts[value] >= 0.005 * total
            assert abs(estimate - exact_counts[value]) <= 0.0025 * total


def test_detects_hot_keys(spark, tables):
    assert_hot_keys_are_found(spark, tables)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, inbox):
    for file_index in range(3):
        user_ids = (
            (
                "just enough"
                if row_index % 100 == 0
                else "too few" if row_index % 250 == 1 else f"{file_index}/{row_index}"
            )
            for row_index in range(20_000)
        )
        inbox.deliver("cart_events", [cart(user=user) for user in user_ids])
    assert_hot_keys_are_found(spark, inbox.path)


def test_propensity_meets_auc_threshold_on_held_out_views(spark, medium_tables):
    labels = run_sql(
        medium_tables,
        f"""SELECT seq, EXISTS (
                FROM cart_events c WHERE event_type = '{CART_ADD}' AND c.user_id = v.user_id AND sku = product_id
                    AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 60 SECOND) AS converted
            FROM ({NON_NULL_VIEWS_SQL} AND ts >= '{predictions.CUTOFF}') v ORDER BY seq""",
    ).to_pandas()
    scored = (
        predictions.view_add_propensity(spark, medium_tables)
        .toArrow()
        .sort_by("seq")
        .to_pandas()
    )
    pd.testing.assert_frame_equal(scored[["seq", "converted"]], labels)
    assert scored.score.between(0, 1).all()
    n_positive = scored.converted.sum()
    n_negative = (~scored.converted).sum()
    auc = (
        scored.score.rank()[scored.converted].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc >= 0.7


def test_propensity_scores_ignore_cart_adds_at_or_after_cutoff(spark, tmp_path):
    def score_views(inbox_name: str, held_out_adds: list[dict]) -> list[tuple]:
        inbox = Inbox(tmp_path / inbox_name)
        inbox.deliver(
            "catalog_events",
            [view(0), view(99), view(100), view(101, "stranger", "novelty")],
        )
        inbox.deliver("cart_events", [cart(1), *held_out_adds])
        return collect_sorted_rows(
            predictions.view_add_propensity(spark, inbox.path, cutoff=at(100)),
            "seq",
            "score",
            "converted",
        )

    without_add = score_views("without", [])
    with_add = score_views("with", [cart(100)])
    assert [row[:2] for row in without_add] == [row[:2] for row in with_add]
    assert [row[2] for row in with_add] == [True, False]


def get_validated_recommendations(spark, data_dir: str, cutoff) -> tuple[dict, dict]:
    """Return recommendations and viewed products by user, asserting each list is full and has only unseen products."""
    viewed_by_user = defaultdict(set)
    recommendations = defaultdict(list)
    for row in query_records(data_dir, f"{NON_NULL_VIEWS_SQL} AND ts < '{cutoff}'"):
        viewed_by_user[row["user_id"]].add(row["product_id"])
    for user, rank, product in collect_sorted_rows(
        predictions.product_recommendations(spark, data_dir, cutoff=cutoff)
    ):
        recommendations[user].append(product)
        assert rank == len(recommendations[user]) and user in viewed_by_user
    catalog = set().union(*viewed_by_user.values())
    for user, products in viewed_by_user.items():
        assert set(recommendations[user]) <= catalog - products
        assert (
            len(set(recommendations[user]))
            == len(recommendations[user])
            == min(10, len(catalog - products))
        )
    return recommendations, dict(viewed_by_user)


def test_recommendations_are_below_limit_only_when_catalog_is_exhausted(
    spark, odd_tables
):
    recommendations, _ = get_validated_recommendations(spark, odd_tables, at(600))
    assert any(recommendations.values()) and not all(recommendations.values())


def test_recommendations_beat_popularity_baseline_on_held_out_views(
    spark, medium_tables
):
    recommendations, viewed_by_user = get_validated_recommendations(
        spark, medium_tables, predictions.CUTOFF
    )
    held_out_views = query_records(
        medium_tables, f"{NON_NULL_VIEWS_SQL} AND ts >= '{predictions.CUTOFF}'"
    )
    viewer_counts = Counter(
        product for products in viewed_by_user.values() for product in products
    )
    by_popularity = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    baseline = {
        user: [
            product for product in by_popularity if product not in viewed_by_user[user]
        ][:10]
        for user in viewed_by_user
    }

    def count_users_with_hits(recommended: dict) -> int:
        return len(
            {
                row["user_id"]
                for row in held_out_views
                if row["product_id"] in recommended.get(row["user_id"], ())
            }
        )

    assert count_users_with_hits(recommendations) > 1.3 * count_users_with_hits(
        baseline
    )


def test_forecast_beats_mean_baseline_on_held_out_hours(spark, medium_tables):
    arrivals = run_sql(medium_tables, "SELECT ingest_ts FROM cart_events").to_pandas()
    hourly_counts = arrivals.resample("h", on="ingest_ts").size()
    train = hourly_counts[hourly_counts.index < predictions.CUTOFF]
    held_out = hourly_counts[predictions.CUTOFF :]
    result = (
        predictions.cart_traffic_forecast(spark, medium_tables)
        .toArrow()
        .sort_by("hour_start")
        .to_pandas()
    )
    assert list(result.events) == list(held_out)
    assert (result.forecast - result.events).abs().mean() < 0.9 * (
        held_out - train.mean()
    ).abs().mean()


def test_forecast_counts_empty_hours_and_ignores_future_events(spark, inbox):
    day = 86_400
    inbox.deliver(
        "cart_events",
        [cart(second) for second in (0, 0, 3600, day, day, 3 * day, 3 * day + 7200)],
    )
    result = predictions.cart_traffic_forecast(
        spark, inbox.path, cutoff=at(3 * day), horizon=timedelta(hours=3)
    )
    assert collect_sorted_rows(result) == [
        (3 * day, 1, 2.0),
        (3 * day + 3600, 0, 0.0),
        (3 * day + 7200, 1, 0.0),
    ]
