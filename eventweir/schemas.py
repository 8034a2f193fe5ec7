"""Event types and schemas of the input feeds."""

# Values of ``event_type`` in the cart feeds.
CART_ADD = "AddToShoppingCartEvent"
CART_REMOVE = "RemovedFromShoppingCartEvent"

# Values of ``event_type`` in the game-server feed.
GAME_STARTED = "GameStarted"
GAME_FINISHED = "GameFinished"
PLAYER_REGISTERED = "PlayerRegistered"
PLAYER_ONLINE = "PlayerOnline"
PLAYER_LOOKING = "PlayerIsLookingForAGame"
PLAYER_OFFLINE = "PlayerOffline"

_CART_SCHEMA = "seq bigint, event_type string, user_id string, sku string, quantity int, ts timestamp, ingest_ts timestamp"

# ``seq`` is the arrival sequence number, ``ts`` the event time and ``ingest_ts`` the ingestion time.
SCHEMAS = {
    "cart_events": _CART_SCHEMA,
    "cart_file_events": _CART_SCHEMA,
    "catalog_events": "seq bigint, user_id string, ts timestamp, product_id string, ingest_ts timestamp",
    "thresholds": "seq bigint, valid_from timestamp, threshold int",
    "server_events": (
        "seq bigint, event_type string, ts timestamp, player_id string, nickname string, game_id string, "
        "player_ids array<string>, map_id string, region_id string, game_type string, ingest_ts timestamp"
    ),
    "server_log_lines": "file_name string, line_no bigint, line_text string",
    "topic_messages": "topic string, partition_id bigint, log_offset bigint, payload binary, ingest_ts timestamp",
    "people": "seq bigint, name string, age int",
    "number_feed": "seq bigint, n int",
}
