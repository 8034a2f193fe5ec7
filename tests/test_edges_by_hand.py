"""Job edge cases: boundary values, ties and nulls. All expected rows were computed by hand."""

from __future__ import annotations

from datetime import date

import pytest

from eventweir import schemas
from eventweir.functions.time import HOUR, MINUTE
from eventweir.jobs.catalog import JOBS
from eventweir.schemas import CART_ADD, CART_REMOVE
from tests.feeds import Inbox, at, cart, collect_sorted_rows, view

TICK, DAY = 1e-6, 86_400
FIRST, SECOND = date(2022, 2, 2), date(2022, 2, 3)
JOINS = schemas.PLAYER_REGISTERED
ON = schemas.PLAYER_ONLINE
LOOKS = schemas.PLAYER_LOOKING
OFF = schemas.PLAYER_OFFLINE


def cart_removal(*args, **kwargs) -> dict:
    return cart(*args, event_type=CART_REMOVE, **kwargs)


def player_event(
    seconds: float, event_type: str, player_id: str | None = "p", **fields
) -> dict:
    return {
        "event_type": event_type,
        "ts": at(seconds),
        "player_id": player_id,
        **fields,
    }


def start(
    seconds: float, game_id: str = "g", players: list | None = None, **fields
) -> dict:
    return {
        "event_type": schemas.GAME_STARTED,
        "ts": at(seconds),
        "game_id": game_id,
        "player_ids": players,
        **fields,
    }


def game_finished_event(seconds: float, game_id: str = "g") -> dict:
    return {"event_type": schemas.GAME_FINISHED, "ts": at(seconds), "game_id": game_id}


def change(seconds: float, threshold: int | None) -> dict:
    return {"valid_from": at(seconds), "threshold": threshold}


def message(
    offset: int, payload: bytes | None = None, topic: str = "people", partition: int = 0
) -> dict:
    """Build a topic message row. The malformed payloads in these tests are synthetic."""
    return {
        "topic": topic,
        "partition_id": partition,
        "log_offset": offset,
        "payload": payload,
        "ingest_ts": at(0),
    }


def case(
    expected: list[tuple],
    where: str = "true",
    parameters: dict | None = None,
    **feeds: list[dict],
) -> tuple:
    return feeds, parameters or {}, where, expected


CASES = {
    "cart_event_time_counts": case(
        cart_events=[
            cart(1),
            cart(3.5 - TICK),
            cart(2),
            cart(3.5),
            cart(3 - TICK),
            cart(3),
            cart(ts=None),
        ],
        expected=[(0, 3, 2), (3, 6, 3)],
    ),
    "cart_periodic_watermark_counts": case(
        cart_events=[
            cart(s, ingest_ts=at(arrival))
            for s, arrival in ((3.5, 10), (1, 11 - TICK), (2, 11), (3, 11))
        ],
        expected=[(0, 3, 1), (3, 6, 2)],
    ),
    "user_event_history": case(
        cart_events=[cart(user=user) for user in (None, "", None, None)],
        parameters={"page_size": 2},
        expected=[(None, 1, 2, "1,3"), (None, 2, 1, "4"), ("", 1, 1, "2")],
    ),
    "high_quantity_counts_resumed": case(
        cart_events=[
            cart(0, None, 6),
            cart(0, None, 5),
            cart_removal(0, None, 9),
            cart(0, None, None),
            cart(0, None, 6),
        ],
        expected=[(1, None, 1), (5, None, 2)],
    ),
    "user_largest_add_so_far": case(
        cart_events=[
            cart(0, None, -1),
            cart(0, None, 4, sku=None),
            cart_removal(0, None, 9),
            cart(0, None, 4),
        ],
        expected=[
            (1, None, 1, "boots", -1),
            (2, None, 2, None, 4),
            (4, None, 2, None, 4),
        ],
    ),
    "topic_strings_read": case(
        topic_messages=[
            message(n, text, "events")
            for n, text in ((0, None), (1, b""), (2, b" \xff"), (1, b""))
        ],
        expected=[(0, 0, None), (0, 1, ""), (0, 2, " �")],
    ),
    "topic_people_to_store": case(
        topic_messages=[
            message(9, b"Al,1"),
            message(0, b"Al,+2,x", partition=1),
            message(1, b"Al,2147483648"),
        ],
        expected=[("Al", 2, 0, 2)],
    ),
    "topic_offset_audit": case(
        topic_messages=[message(offset) for offset in (5, 6, 6, 8, 12)],
        expected=[("people", 0, 5, 12, 4, 1, 2, 4, 3)],
    ),
    "line_writer_sink": case(
        server_log_lines=[{"line_text": text} for text in ("é", "", "é\r\nb", "b\r")],
        expected=[("", 1, 0), ("b", 2, 1), ("é", 2, 2)],
    ),
    "registrations_gap_filled": case(
        server_events=[
            player_event(60 - TICK, JOINS),
            player_event(60, ON),
            player_event(3 * DAY - TICK, JOINS),
        ],
        where="date_format(minute_start, 'HHmm') IN ('0000', '0001', '2359')",
        expected=[
            *[(0, 1, 1, 1), (60, 1, 0, 1), (DAY - 60, 0, 0, 1)],
            *[(2 * DAY, 0, 0, 1), (2 * DAY + 60, 0, 0, 1), (3 * DAY - 60, 1, 1, 2)],
        ],
    ),
    "cart_resend_removal": case(
        cart_events=[
            cart(0, None),
            cart(9, None, ts=at(0)),
            cart(ts=None),
            cart(ts=None),
        ],
        expected=[
            (1, CART_ADD, None, "boots", 1, 0),
            *((seq, CART_ADD, "ann", "boots", 1, None) for seq in (3, 4)),
        ],
    ),
    "cart_contents_merge_resumed": case(
        cart_events=[
            cart_removal(quantity=2),
            cart(user="bo"),
            cart(quantity=3),
            cart_removal(user="bo"),
            cart(quantity=0),
        ],
        expected=[("ann", "boots", 1, 3)],
    ),
    "cart_feed_reconciliation": case(
        cart_events=[cart(quantity=2), cart(quantity=None), cart(user=None)],
        cart_file_events=[
            cart(quantity=None, sku="files_boots"),
            cart(),
            cart(0, None),
            cart(sku="files_files_boots"),
        ],
        expected=[
            (1, "matched", 2),
            (2, "quantity_differs", 1),
            (3, "file_only", None),
            (4, "file_only", None),
        ],
    ),
    "player_latest_state_resumed": case(
        server_events=[
            player_event(5, ON, nickname="new"),
            player_event(5, LOOKS),
            player_event(1, JOINS, nickname="old"),
        ],
        expected=[("p", LOOKS, 5, "new", 1)],
    ),
    "threshold_version_impact": case(
        thresholds=[change(1, 9), change(1, 1), change(2, None), change(3, 1)],
        cart_events=[
            cart(0, quantity=9),
            cart(1, None, 2),
            cart(2, quantity=1),
            cart(3 - TICK, quantity=2),
        ],
        expected=[(1, 3, 1, 3, 2, 1), (3, None, 1, 0, 0, 0)],
    ),
    "shopper_sessions": case(
        cart_events=[cart_removal(1800), cart(3600 + TICK), cart(user=None)],
        catalog_events=[view(0)],
        expected=[
            ("ann", 0, 1800, 1, 1, 0),
            ("ann", 3600.000001, 3600.000001, 0, 1, 1),
        ],
    ),
    "add_view_attribution": case(
        catalog_events=[view(0), view(0), view(0, None)],
        cart_events=[cart(0), cart(1800), cart(1800 + TICK), cart(0, None)],
        expected=[
            *[(1, "ann", "boots", 2, 0), (2, "ann", "boots", 2, 1_800_000_000)],
            *[(3, "ann", "boots", None, None), (4, None, "boots", None, None)],
        ],
    ),
    "trending_products": case(
        cart_events=[
            *(cart(0, sku=sku) for sku in "abZ"),
            cart(3600 - TICK, quantity=2, sku="é"),
            cart(3600, sku="b"),
        ],
        where=f"window_start = '{at(0)}'",
        expected=[(0, 1, "é", 2), (0, 2, "Z", 1), (0, 3, "a", 1)],
    ),
    "products_added_together": case(
        cart_events=[
            cart(s, sku=sku) for s, sku in zip((0, 0, 5 - TICK, 5, 5, 5, 10), "aababcc")
        ],
        expected=[("a", "b", 2, 1.5)],
    ),
    "game_durations": case(
        server_events=[
            game_finished_event(1),
            start(1, game_type="A"),
            start(1, game_type="B"),
            start(2, "r"),
            game_finished_event(1, "r"),
        ],
        expected=[
            ("g", "A", None, 1, 1, "complete", 0),
            ("r", None, None, 2, 1, "reversed", None),
        ],
    ),
    "player_online_spells": case(
        server_events=[
            player_event(0, OFF),
            player_event(1, ON),
            player_event(1, OFF),
            player_event(1, ON),
            player_event(2, ON),
        ],
        expected=[(2, "p", 1, 1, 0), (4, "p", 1, None, None)],
    ),
    "concurrent_players": case(
        server_events=[
            player_event(0, ON),
            player_event(9, ON, "q"),
            player_event(9, OFF),
            player_event(60, OFF, "q"),
            player_event(0, ON, None),
        ],
        expected=[(0, 1, 1), (60, 0, 0)],
    ),
    "matchmaking_waits": case(
        server_events=[
            *(
                player_event(s, LOOKS, player, game_type="A")
                for s, player in ((0, "p"), (-TICK, "q"), (600, "r"), (601, "p"))
            ),
            start(600, players=["p", "q", "r", "r", None], game_type="A"),
        ],
        expected=[
            ("g", "p", "A", 600_000_000),
            ("g", "q", "A", None),
            ("g", "r", "A", 0),
        ],
    ),
    "player_onboarding_funnel": case(
        server_events=[
            *[
                start(5, players=["p", "q"]),
                player_event(5, LOOKS),
                player_event(5, ON),
                player_event(5, JOINS),
            ],
            *[
                player_event(0, JOINS, "q"),
                player_event(1, LOOKS, "q"),
                player_event(2, ON, "q"),
                player_event(DAY, JOINS, "r"),
            ],
        ],
        expected=[(FIRST, 2, 2, 1, 1), (SECOND, 1, 0, 0, 0)],
    ),
    "shop_feed_silences": case(
        cart_events=[cart(0), cart(600), cart(1200 + TICK)],
        catalog_events=[view(900)],
        expected=[("cart", 600, 1200.000001, 600_000_001)],
    ),
    # "a" hashes to 97 and "m" to 109, so both map to partition 1 (hash modulo 12).
    "cart_partition_load": case(
        cart_events=[cart(user=user) for user in ("a", "a", "m", None, "")],
        expected=[(0, 2, 2, 1), (1, 3, 2, 2)],
    ),
    "state_lifetime_tradeoff": case(
        cart_events=[cart(0, None), cart(900, None), cart(2700, None), cart(0)],
        parameters={"lifetimes": [30 * MINUTE, HOUR]},
        expected=[(1800, 1, 1, 0.75), (3600, 2, 0, 0.75)],
    ),
    "cart_multi_outputs": case(
        cart_events=[
            cart(0.5, quantity=2, ts=at(0)),
            cart(0.5 + TICK, "guest_checkout", 3, ts=at(0)),
            cart(event_type=""),
        ],
        expected=[
            *[
                ("delayed", 2, "guest_checkout", None, 500_001),
                ("large", 2, "guest_checkout", 3, None),
            ],
            *[
                ("main", 1, "ann", 2, None),
                *((name, 2, "guest_checkout", 3, None) for name in ("main", "watched")),
            ],
        ],
    ),
    "player_lifecycle_violations": case(
        server_events=[
            player_event(0, event_type)
            for event_type in (ON, LOOKS, JOINS, ON, OFF, OFF)
        ],
        expected=[
            (1, "p", ON, None, 1),
            (3, "p", JOINS, LOOKS, 2),
            (6, "p", OFF, OFF, 3),
        ],
    ),
    # Late-arriving events split the first version, then overwrite the middle version on a timestamp tie.
    "player_nickname_history_resumed": case(
        server_events=[
            player_event(s, ON, nickname=name)
            for s, name in zip((1, 9, 5, 12, 5, 11), "aabcac")
        ],
        expected=[("p", "a", 1, 11), ("p", "c", 11, None)],
    ),
    "game_daily_report": case(
        server_events=[
            *[
                start(DAY - 1, players=["p", None, "p"], map_id="m"),
                game_finished_event(DAY + 2),
            ],
            *[start(5, "r"), game_finished_event(4, "r")],
        ],
        where="dimension IN ('all', 'map_id')",
        expected=[
            (FIRST, "all", None, 2, 1, 1, 3),
            (FIRST, "map_id", None, 1, 0, 0, None),
            (FIRST, "map_id", "m", 1, 1, 1, 3),
        ],
    ),
    "shop_daily_product_report": case(
        cart_events=[
            cart(quantity=2),
            cart(quantity=2),
            cart(quantity=3),
            cart_removal(quantity=0),
            cart(1, quantity=-1),
        ],
        cart_file_events=[
            cart(quantity=50, sku="files_boots"),
            cart(1, quantity=10),
            cart(sku="files_"),
        ],
        catalog_events=[view(0, "bo"), view(0, "bo"), view(DAY), view(0, "")],
        expected=[(FIRST, "boots", 1, 15, 0, 2), (SECOND, "boots", 1, 0, 0, 1)],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_job_edge_cases(spark, tmp_path, ahead, request, job):
    def deliver_and_run(job_name):
        (feeds, parameters, where, _), inbox = CASES[job_name], Inbox(
            tmp_path / job_name
        )
        for feed, rows in feeds.items():
            inbox.deliver(feed, rows)
        return collect_sorted_rows(
            JOBS[job_name](spark, inbox.path, **parameters).filter(where)
        )

    assert ahead(request.node, deliver_and_run) == CASES[job][-1]
