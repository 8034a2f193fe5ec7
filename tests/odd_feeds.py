"""Small test feeds full of edge cases. All names, payloads and corrupted bytes are synthetic.

Keys are skewed: a third of the rows share a user, a product or a player. Timestamps are coarse-grained, so ties
and events exactly on a boundary are common, and a few predate the Unix epoch. Numbers reach their type limits.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from eventweir import schemas
from tests.feeds import at

Feeds = dict[str, list[dict]]

# Start times of eight-second bursts, spaced a minute, half an hour, an hour or a day apart.
BURST_SECONDS = (-4, 56, 596, 1796, 3596, 3656, 7196, 86396)
# Cutoffs fall mid-second, so a delivery never ends on a window boundary.
DELIVERY_CUTOFFS = (at(57.3), at(3598.6))

EDGE_CASE_USERS = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "a/b%'\"",
    "\u00e9",
    "e\u0301",
    "\U0001f600",
    "bo",
]
USERS = ["guest_checkout"] * 7 + EDGE_CASE_USERS
PRODUCTS = ["boots"] * 4 + [
    None,
    "",
    "hat",
    "Hat",
    "files_hat",
    "\uff5e",
    "\U0001f460",
    "sock",
    "belt",
]
QUANTITIES = [*range(10), *range(10), None, -3, 250]
THRESHOLDS = [None, -1, 0, 2, 5, 100]
PLAYERS = ["bot"] * 5 + [None, "", "p1", "P1", "p2", "p3", "p4", "\uff5e", "\U0001f600"]
UUID = "0123abcd-0000-4000-8000-00000000beef"

LOG_LINES = [
    f"2025-03-04T19:46:26.273Z PlayerOnline player|{UUID}|nick name|with bar ",
    f"2025-03-04T19:46:26Z PlayerRegistered player|{UUID}|",
    f"2025-03-04T19:46:26Z PlayerOffline player|{UUID}|two\nlines\u2028",
    f"2024-02-29T23:59:59.999Z GameStarted game|{UUID}",
    f"1969-12-31T23:59:59.001Z GameFinished game|{UUID}",
    f"0001-01-01T00:00:00Z PlayerIsLookingForAGame player|{UUID}",
    f"2025-02-29T00:00:00Z GameStarted game|{UUID}",
    f"2025-03-04T24:00:00Z GameStarted game|{UUID}",
    f"2025-03-04T23:59:60Z GameStarted game|{UUID}",
    f"2025-03-04T19:46:26.27Z GameStarted game|{UUID}",
    f"2025-03-04T19:46:26Z GameStarted game|{UUID}\n",
    f"2025-03-04T19:46:26Z GameStarted game|{UUID}|",
    f"2025-03-04T19:46:26Z GameStarted game|{UUID.upper()}",
    f"2025-03-04T19:46:26Z GameStarted player|{UUID}",
    f"2025-03-04T19:46:26Z PlayerOnline player|{UUID}",
    f" 2025-03-04T19:46:26Z GameStarted game|{UUID}",
    f"\u0662025-03-04T19:46:26Z GameStarted game|{UUID}",
    *("", "  ", "a\rb\r\nc", "ends in a return\r", '"quoted", \\ \t', "x" * 70_000),
]
PEOPLE_PAYLOADS = [
    *(
        b"Bob,11",
        b"Bob,12,x",
        b"bob,+7",
        b"Bob ,-0",
        b",5",
        b"Al,-2147483648",
        b"Al,000000000000000000000042",
    ),
    *(
        None,
        b"",
        b"Bob",
        b"Bob,",
        b"Bob,x",
        b"Bob, 11",
        b"Bob,11\n",
        b"Bob,2147483648",
        b"Bob,1.0",
        b"Bob,+",
    ),
    *(
        b"\xff\xfe,3",
        b"\xe2\x82,4",
        b"\xed\xa0\x80,5",
        b"\xef\xbb\xbfAl,6",
        b"A\x00l,7",
        "Al,\u0663".encode(),
    ),
]
CART_PAYLOADS = [
    None,
    b"",
    b"Other,ann,hat,1,5",
    b"RemovedFromShoppingCartEvent,a\xf0\x9f,hat,999999999,9999999999999,more,fields",
    *(
        b"AddToShoppingCartEvent," + suffix
        for suffix in (
            *(
                b"ann,hat,0,0",
                b" , ,007,1741000000000",
                b",hat,1,5",
                b"ann,,1,5",
                b"ann,hat,1",
                b"ann,hat,-1,5",
            ),
            *(
                b"ann,hat,+1,5",
                b"ann,hat,1234567890,5",
                b"ann,hat,1,12345678901234",
                b"ann,hat,1,5\n",
            ),
        )
    ),
]


def make_edge_case_feeds(seed: int = 0) -> Feeds:
    """Generate all edge-case feeds, each in arrival order."""
    rng = random.Random(seed)
    choice = rng.choice
    cart_types = (
        [schemas.CART_ADD] * 12
        + [schemas.CART_REMOVE] * 5
        + ["addtoshoppingcartevent", "Add", "Add!", ""]
    )
    cart_events = _random_events(
        rng,
        600,
        lambda: {
            "event_type": choice(cart_types),
            "user_id": choice(USERS),
            "sku": choice(PRODUCTS),
            "quantity": choice(QUANTITIES),
        },
    )
    file_events = [
        {
            **row,
            "seq": seq,
            "sku": row["sku"] and choice(["files_", "files_", ""]) + row["sku"],
        }
        | choice([{}, {}, {"quantity": choice(QUANTITIES)}, {"user_id": "stranger"}])
        for seq, row in enumerate(cart_events[::6])
    ]
    threshold_updates = [
        {
            "seq": seq,
            "valid_from": at(choice(BURST_SECONDS[1:]) + rng.randrange(4)),
            "threshold": choice(THRESHOLDS),
        }
        for seq in range(40)
    ]
    names = ["Walk-in"] * 5 + [
        None,
        "",
        " ",
        "al",
        "Al",
        "Al ",
        "a,b",
        "'\"\\\t\n",
        "null",
        "\U0001f600",
        "n" * 40_000,
    ]
    ages = [None, 0, -1, 30, 31, 2**31 - 1, -(2**31)]
    return {
        "cart_events": cart_events,
        "cart_file_events": _with_duplicates(rng, file_events),
        "catalog_events": _random_events(
            rng, 400, lambda: {"user_id": choice(USERS), "product_id": choice(PRODUCTS)}
        ),
        "thresholds": threshold_updates,
        "server_events": _random_events(rng, 500, lambda: _random_server_fields(rng)),
        "server_log_lines": _with_duplicates(
            rng,
            [
                {"file_name": choice("aab"), "line_no": i, "line_text": text}
                for i, text in enumerate(LOG_LINES * 2, 1)
            ],
        ),
        "topic_messages": _with_duplicates(rng, _random_messages(rng)),
        "people": _with_duplicates(
            rng,
            [
                {"seq": seq, "name": choice(names), "age": choice(ages)}
                for seq in _random_sequence_numbers(rng, 80)
            ],
        ),
        "number_feed": [
            {
                "seq": seq,
                "n": choice([None, 0, 1, -15, -4, -(2**31), 300, *range(1, 32)]),
            }
            for seq in _random_sequence_numbers(rng, 200)
        ],
    }


def with_out_of_order_arrivals(feeds: Feeds, seed: int = 0) -> Feeds:
    """Return the feeds with shuffled rows and arrival times that are no longer monotonic in ``seq``."""
    rng, shuffled = random.Random(seed), {}
    for feed, rows in feeds.items():
        if feed in ("cart_events", "catalog_events", "server_events"):
            arrival_times = [row["ingest_ts"] for row in rows]
            rows = [
                (
                    {**row, "ingest_ts": rng.choice(arrival_times)}
                    if rng.random() < 0.2
                    else row
                )
                for row in rows
            ]
        shuffled[feed] = rng.sample(rows, len(rows))
    return shuffled


def split_into_deliveries(feeds: Feeds) -> list[Feeds]:
    """Split the feeds into three consecutive deliveries, reversing the row order within each."""

    def get_delivery_index(feed: str, row_index: int, row: dict) -> int:
        if feed in ("cart_events", "catalog_events", "server_events", "thresholds"):
            return sum(
                row.get("ingest_ts", row.get("valid_from")) > cutoff
                for cutoff in DELIVERY_CUTOFFS
            )
        return 3 * row_index // len(feeds[feed])

    return [
        {
            feed: [
                row
                for i, row in enumerate(rows)
                if get_delivery_index(feed, i, row) == delivery_index
            ][::-1]
            for feed, rows in feeds.items()
        }
        for delivery_index in range(3)
    ]


def _random_sequence_numbers(rng: random.Random, count: int) -> list[int]:
    """Generate ascending, tightly clustered sequence numbers spanning the full signed 64-bit range."""
    interior = rng.sample(
        [
            base + step
            for base in (-(2**62), -50, 2**40, 2**62)
            for step in range(count)
        ],
        count - 2,
    )
    return [-(2**63), *sorted(interior), 2**63 - 1]


def _random_events(rng: random.Random, count: int, make_fields) -> list[dict]:
    arrival_times = sorted(
        at(rng.choice(BURST_SECONDS) + rng.randrange(32) / 4) for _ in range(count)
    )
    delays = [0] * 8 + [
        0.25,
        0.5,
        0.5,
        1,
        2,
        3.5,
        -0.25,
        0.000001,
        0.499,
        0.501,
        60,
        63.5,
        3600,
        90_000,
    ]
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 58, 999_999, tzinfo=timezone.utc)
    rows = []
    for seq, ingest_ts in zip(_random_sequence_numbers(rng, count), arrival_times):
        event_ts = rng.choices(
            [ingest_ts - timedelta(seconds=rng.choice(delays)), None, pre_epoch_ts],
            [30, 1, 1],
        )[0]
        event = (
            rng.choice(rows)
            if rows and rng.random() < 0.1
            else {**make_fields(), "ts": event_ts}
        )
        rows.append({**event, "seq": seq, "ingest_ts": ingest_ts})
    return rows


def _random_server_fields(rng: random.Random) -> dict:
    choice = rng.choice
    game_event_types = [schemas.GAME_STARTED, schemas.GAME_FINISHED]
    player_event_types = [
        schemas.PLAYER_REGISTERED,
        *[schemas.PLAYER_ONLINE, schemas.PLAYER_LOOKING, schemas.PLAYER_OFFLINE] * 2,
    ]
    return {
        "event_type": choice(
            [*game_event_types, *player_event_types, "playerregistered"]
        ),
        "player_id": choice([choice(PLAYERS), f"rare{rng.randrange(40)}"]),
        "nickname": choice([None, "", "a|b", "Zoë", "max"]),
        "game_id": choice(
            [None, "", "g", "g", *(f"g{number}" for number in range(25))]
        ),
        "player_ids": choice(
            [None, *([choice(PLAYERS) for _ in range(size)] for size in range(4))]
        ),
        "map_id": choice([None, "dunes"]),
        "region_id": choice([None, "north", "south"]),
        "game_type": choice([None, "OneVsOne", "OneVsOne", "TwoVsTwo"]),
    }


def _random_messages(rng: random.Random) -> list[dict]:
    topic_payloads = [
        ("people", PEOPLE_PAYLOADS * 3),
        ("events", CART_PAYLOADS * 3),
        ("People", PEOPLE_PAYLOADS[:2]),
    ]
    messages = [
        {
            "topic": topic,
            "partition_id": rng.choice([0, 0, 0, 2**40]),
            "log_offset": 2**33 + offset,
            "payload": payload,
            "ingest_ts": at(rng.randrange(6)),
        }
        for topic, payloads in topic_payloads
        for offset, payload in zip(rng.sample(range(100), len(payloads)), payloads)
    ]
    return rng.sample(messages, len(messages))


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows with duplicates inserted at random positions, including many copies of the first row."""
    result = list(rows)
    for row in rng.sample(rows, len(rows) // 4) + rows[:1] * (len(rows) // 2):
        result.insert(rng.randrange(len(result)), row)
    return result
