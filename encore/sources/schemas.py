"""Fixed schemas of the operational tables, the request log and stored search responses.

Timestamps are UTC wall-clock values stored without a zone; they are read as Spark ``timestamp``
values under a UTC session, so no shift happens.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(("user_id", L), ("username", S), ("password_hash", S), ("first_name", S),
                ("last_name", S), ("display_name", S), ("created_at", TS))
LOGINS = _struct(("login_id", L), ("user_id", L), ("token_hash", S), ("created_at", TS),
                 ("expires_at", TS), ("revoked_at", TS))
PROVIDER_TOKENS = _struct(("user_id", L), ("provider_user_id", S), ("access_token", S),
                          ("refresh_token", S), ("expires_at", TS), ("created_at", TS), ("updated_at", TS))
ARTISTS = _struct(("artist_id", L), ("artist_name", S), ("external_artist_id", S), ("created_at", TS))
SONGS = _struct(("song_id", L), ("track_id", S), ("track_uri", S), ("song_name", S), ("artist_id", L),
                ("album_name", S), ("duration_seconds", I), ("is_explicit", B), ("created_at", TS))
SESSIONS = _struct(("session_id", L), ("session_code", S), ("session_name", S), ("created_by_user_id", L),
                   ("created_at", TS), ("started_at", TS), ("ended_at", TS), ("status", S))
PARTICIPANTS = _struct(("participant_id", L), ("session_id", L), ("user_id", L), ("joined_at", TS),
                       ("left_at", TS), ("role", S))
QUEUE_ITEMS = _struct(("queue_item_id", L), ("session_id", L), ("song_id", L), ("added_by_user_id", L),
                      ("position", I), ("queued_at", TS), ("status", S), ("started_at", TS), ("ended_at", TS))
VOTES = _struct(("vote_id", L), ("queue_item_id", L), ("user_id", L), ("vote_type", S),
                ("vote_value", T.ShortType()), ("created_at", TS))

API_REQUESTS = _struct(
    ("request_id", L), ("ts", TS), ("endpoint", S), ("user_id", L), ("token", S), ("session_code", S),
    ("session_name", S), ("username", S), ("password_hash", S), ("track_id", S), ("track_uri", S),
    ("song_name", S), ("artist_name", S), ("album_name", S), ("duration_seconds", S),
    ("queue_item_id", L), ("device_id", S), ("play_ok", B), ("provider_user_id", S),
    ("access_token", S), ("refresh_token", S), ("expires_in", I))
SEARCH_RESPONSES = _struct(("response_id", L), ("ts", TS), ("query_text", S), ("body", S))

# The nine operational tables, in dependency order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "logins": LOGINS,
    "provider_tokens": PROVIDER_TOKENS,
    "artists": ARTISTS,
    "songs": SONGS,
    "sessions": SESSIONS,
    "participants": PARTICIPANTS,
    "queue_items": QUEUE_ITEMS,
    "votes": VOTES,
}
LOG_SCHEMAS: dict[str, T.StructType] = {"api_requests": API_REQUESTS, "search_responses": SEARCH_RESPONSES}
ALL_SCHEMAS: dict[str, T.StructType] = {**TABLE_SCHEMAS, **LOG_SCHEMAS}

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in ALL_SCHEMAS.items()}

# Columns that may not be NULL (the nullable ones are the optional fields of the data model).
REQUIRED = {
    "users": ["user_id", "username", "password_hash", "created_at"],
    "logins": ["login_id", "user_id", "token_hash", "created_at", "expires_at"],
    "provider_tokens": ["user_id", "access_token", "refresh_token", "expires_at", "created_at", "updated_at"],
    "artists": ["artist_id", "artist_name", "created_at"],
    "songs": ["song_id", "song_name", "artist_id", "duration_seconds", "is_explicit", "created_at"],
    "sessions": ["session_id", "session_code", "session_name", "created_by_user_id", "created_at", "status"],
    "participants": ["participant_id", "session_id", "user_id", "joined_at", "role"],
    "queue_items": ["queue_item_id", "session_id", "song_id", "added_by_user_id", "position", "queued_at",
                    "status"],
    "votes": ["vote_id", "queue_item_id", "user_id", "vote_type", "vote_value", "created_at"],
}

# Text length limits in characters.
LENGTH_LIMITS = {
    "users": {"username": 50, "password_hash": 255, "first_name": 100, "last_name": 100, "display_name": 100},
    "logins": {"token_hash": 255},
    "provider_tokens": {"provider_user_id": 255},
    "artists": {"artist_name": 255, "external_artist_id": 64},
    "songs": {"track_id": 64, "track_uri": 255, "song_name": 255, "album_name": 255},
    "sessions": {"session_code": 5, "session_name": 255, "status": 16},
    "participants": {"role": 16},
    "queue_items": {"status": 32},
    "votes": {"vote_type": 16},
}

# Unique keys other than the primary keys: name -> (table, columns).
UNIQUE_KEYS = {
    "uq_users_username": ("users", ["username"]),
    "uq_logins_token_hash": ("logins", ["token_hash"]),
    "uq_artists_external_id": ("artists", ["external_artist_id"]),
    "uq_songs_track_id": ("songs", ["track_id"]),
    "uq_sessions_code": ("sessions", ["session_code"]),
    "uq_participants_session_user": ("participants", ["session_id", "user_id"]),
    "uq_queue_items_session_position": ("queue_items", ["session_id", "position"]),
    "uq_votes_item_user": ("votes", ["queue_item_id", "user_id"]),
}

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("logins", "user_id", "users", "user_id"),
    ("provider_tokens", "user_id", "users", "user_id"),
    ("songs", "artist_id", "artists", "artist_id"),
    ("sessions", "created_by_user_id", "users", "user_id"),
    ("participants", "session_id", "sessions", "session_id"),
    ("participants", "user_id", "users", "user_id"),
    ("queue_items", "session_id", "sessions", "session_id"),
    ("queue_items", "song_id", "songs", "song_id"),
    ("queue_items", "added_by_user_id", "users", "user_id"),
    ("votes", "queue_item_id", "queue_items", "queue_item_id"),
    ("votes", "user_id", "users", "user_id"),
]

# Value domains.
SESSION_STATUSES = ["Pending", "Active", "Paused", "Ended", "Cancelled"]
OPEN_STATUSES = ["Pending", "Active", "Paused"]
JOINABLE_STATUSES = ["Pending", "Active"]
ROLES = ["Host", "Participant", "Guest"]
VOTABLE_ITEM_STATUSES = ["Queued", "Playing"]

# Endpoints of the request log.
ENDPOINTS = ["signup", "login", "whoami", "create_session", "join", "role", "enqueue", "vote", "tick", "sync",
             "token_update"]
