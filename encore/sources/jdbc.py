"""Partitioned reads of the operational tables from a relational database over JDBC.

The operational database names tables and columns in PascalCase; ``read_jdbc`` reads a table in
parallel id ranges and renames its columns to the names used throughout this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.schemas import TABLE_SCHEMAS

# Table and column names of the operational database (its DDL), mapped to ours:
# operational table name -> (our table name, {operational column -> our column}).
JDBC_TABLES = {
    "Users": ("users", {"UserID": "user_id", "Username": "username", "PasswordHash": "password_hash",
                        "FirstName": "first_name", "LastName": "last_name", "DisplayName": "display_name",
                        "CreatedAt": "created_at"}),
    "UserSessions": ("logins", {"UserSessionID": "login_id", "UserID": "user_id", "SessionTokenHash": "token_hash",
                                "CreatedAt": "created_at", "ExpiresAt": "expires_at", "RevokedAt": "revoked_at"}),
    "UserSpotifyTokens": ("provider_tokens", {
        "UserID": "user_id", "SpotifyUserID": "provider_user_id", "AccessToken": "access_token",
        "RefreshToken": "refresh_token", "ExpiresAt": "expires_at", "CreatedAt": "created_at",
        "UpdatedAt": "updated_at"}),
    "Artists": ("artists", {"ArtistID": "artist_id", "ArtistName": "artist_name",
                            "SpotifyArtistID": "external_artist_id", "CreatedAt": "created_at"}),
    "Songs": ("songs", {"SongID": "song_id", "SpotifyTrackID": "track_id", "SpotifyTrackURI": "track_uri",
                        "SongName": "song_name", "ArtistID": "artist_id", "AlbumName": "album_name",
                        "DurationSeconds": "duration_seconds", "IsExplicit": "is_explicit",
                        "CreatedAt": "created_at"}),
    "Sessions": ("sessions", {"SessionID": "session_id", "SessionCode": "session_code",
                              "SessionName": "session_name", "CreatedByUserID": "created_by_user_id",
                              "CreatedAt": "created_at", "StartedAt": "started_at", "EndedAt": "ended_at",
                              "Status": "status"}),
    "SessionParticipants": ("participants", {
        "SessionParticipantID": "participant_id", "SessionID": "session_id", "UserID": "user_id",
        "JoinedAt": "joined_at", "LeftAt": "left_at", "Role": "role"}),
    "QueueItems": ("queue_items", {"QueueItemID": "queue_item_id", "SessionID": "session_id", "SongID": "song_id",
                                   "AddedByUserID": "added_by_user_id", "Position": "position",
                                   "QueuedAt": "queued_at", "Status": "status", "StartedAt": "started_at",
                                   "EndedAt": "ended_at"}),
    "Votes": ("votes", {"VoteID": "vote_id", "QueueItemID": "queue_item_id", "UserID": "user_id",
                        "VoteType": "vote_type", "VoteValue": "vote_value", "CreatedAt": "created_at"}),
}


# Values for columns some database versions lack: every stored vote is one up-vote.
DEFAULTS = {"votes": {"vote_type": "up", "vote_value": 1}}


def rename_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename an operational table's columns to ours and cast them to our fixed schema.

    Columns the database lacks come back as their default (see DEFAULTS) or NULL; for example a
    track URI on an older schema is NULL.
    """
    ours, mapping = JDBC_TABLES[table]
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    renamed = df.select(*[F.col(src).alias(dst) for src, dst in present.items()])
    defaults = DEFAULTS.get(ours, {})
    return renamed.select(*[(F.col(f.name) if f.name in renamed.columns else F.lit(defaults.get(f.name)))
                            .cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[ours].fields])


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read one operational table in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only shape the ranges; rows outside them are still read by the first and last
    partitions. Without bounds they are looked up with one MIN/MAX query.
    """
    properties = dict(properties or {})
    partition_column = partition_column or next(iter(JDBC_TABLES[table][1]))
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                      f"FROM {table}) b", properties=properties).first()
        lower_bound = int(bounds[0] or 0) if lower_bound is None else lower_bound
        upper_bound = int(bounds[1] or 0) + 1 if upper_bound is None else upper_bound
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions, properties=properties)
    return rename_columns(df, table)
