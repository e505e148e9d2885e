"""Request batches applied as deterministic transforms: sign-ups, logins, sessions, enqueues, votes, tokens.

Each transform takes the current ``Tables`` and a request DataFrame (one row per request_id, with
``ts``) and returns ``Applied``: the new tables and one outcome row per request. A batch gives the
same result as applying its requests one at a time in (ts, request_id) order:

* checks that do not depend on other requests are column expressions;
* a unique key is claimed by the first request, in order, that passed every earlier check
  (``first_in_order``), so a rejected request never claims a key;
* new ids continue above the current maximum and follow request order (``sequence``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import coerce_duration
from encore.functions.text import blank_to_null, code_key, fold_name, is_code, normalize_code, strip_space
from encore.operators.lookups import lookup_users, open_sessions, votable_requests
from encore.operators.sequencing import first_in_order, max_value, minute_bucket, sequence, time_bucket
from encore.sources.schemas import (ARTISTS, FOREIGN_KEYS, LOGINS, PARTICIPANTS, PRIMARY_KEYS, PROVIDER_TOKENS,
                                    QUEUE_ITEMS, SESSIONS, SONGS, TABLE_SCHEMAS, USERS, VOTES)
from encore.sources.tables import Tables

REQUEST_ORDER = ["ts", "request_id"]


@dataclass(frozen=True)
class Applied:
    """Result of applying a request batch.

    ``tables`` is the complete new state (lazy); ``changes`` holds, per changed table, only the rows
    the batch added or modified (whole rows, keyed by primary key), which is what a job writes: the
    new version of a table is the stored table overlaid with these rows.
    """

    tables: Tables
    outcomes: DataFrame
    changes: dict = field(default_factory=dict)


def _order() -> list[Column]:
    return [F.col("ts").asc(), F.col("request_id").asc()]


def new_ids(df: DataFrame, start_after: int, out: str, partition: list[str] | None = None) -> DataFrame:
    """Give each row an id start_after + 1, + 2, ... in (ts, request_id) order (per partition).

    Global numbering buckets rows by second, so even a very busy log spreads over many tasks and
    the bucket-count table stays at one row per second of the log.
    """
    numbered = sequence(df, partition or [], _order(), [time_bucket("ts", 1 if not partition else 60)], out="_seq")
    return numbered.withColumn(out, (F.lit(start_after) + F.col("_seq")).cast("long")).drop("_seq")


def highest_ids(t: Tables, requests: DataFrame) -> dict[str, int]:
    """Per table, the highest id that any table or request holds, as a key or as a reference.

    Ids above it are new to everyone: no reference that leads nowhere today can lead to a row made later.
    """
    held = {name: [(name, key)] for name, key in PRIMARY_KEYS.items() if name in TABLE_SCHEMAS}
    for name, column, parent, _ in FOREIGN_KEYS:
        held[name].append((parent, column))

    def highest(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
        found = [F.struct(F.lit(parent).alias("name"), F.max(column).alias("id")) for parent, column in columns]
        return df.agg(F.array(*found).alias("found")).select(F.inline("found"))

    every = reduce(DataFrame.unionByName, [
        highest(requests, [("users", "user_id"), ("queue_items", "queue_item_id")]),
        *[highest(t.stored(name), columns) for name, columns in held.items()]])
    return {row["name"]: row["id"] or 0 for row in every.groupBy("name").agg(F.max("id").alias("id")).collect()}


def last_id(t: Tables, name: str, ids: dict[str, int] | None) -> int:
    """The id after which new rows of a table are numbered: the highest stored one unless ``ids`` gives it."""
    return ids[name] if ids else max_value(t.stored(name), PRIMARY_KEYS[name])


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _first_failing(*checks: tuple[Column, str], otherwise: Column | str) -> Column:
    expr = None
    for cond, name in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    other = F.lit(otherwise) if isinstance(otherwise, str) else otherwise
    return expr.otherwise(other)


# Sign-up.

def register_users(t: Tables, requests: DataFrame, ids: dict[str, int] | None = None) -> Applied:
    """Create accounts; outcomes username_required, password_required, username_taken, created."""
    req = requests.select("request_id", "ts", strip_space("username").alias("username"),
                          strip_space("password_hash").alias("password_hash"))
    stored = t.users.select(fold_name("username").alias("_folded")).distinct().withColumn("_stored", F.lit(True))
    req = req.withColumn("_folded", fold_name("username")).join(stored, "_folded", "left")
    blank_name = F.col("username").isNull() | (F.col("username") == "")
    blank_pw = F.col("password_hash").isNull() | (F.col("password_hash") == "")
    req = req.withColumn("_candidate", ~blank_name & ~blank_pw & F.col("_stored").isNull())
    claim = req.where("_candidate")
    flagged = req.join(first_in_order(claim, ["_folded"], REQUEST_ORDER, "request_id", "_wins")
                       .select("request_id", "_wins"), "request_id", "left")
    outcome = _first_failing((blank_name, "username_required"), (blank_pw, "password_required"),
                             (~F.coalesce(F.col("_wins"), F.lit(False)), "username_taken"), otherwise="created")
    classified = flagged.withColumn("outcome", outcome)
    created = _checkpoint(new_ids(classified.where(F.col("outcome") == "created"), last_id(t, "users", ids),
                                  "user_id"))
    outcomes = (classified.join(created.select("request_id", "user_id"), "request_id", "left")
                .select("request_id", "outcome", "username", "user_id"))
    new_users = _conform(created.withColumn("created_at", F.col("ts")), USERS)
    return Applied(t.with_(users=t.users.unionByName(new_users)), outcomes, {"users": new_users})


# Login.

def record_logins(t: Tables, requests: DataFrame, ids: dict[str, int] | None = None) -> Applied:
    """Append a login (token SHA-256, 7-day expiry) per login request whose username resolves."""
    looked = lookup_users(t, requests).select("request_id", F.col("outcome").alias("_lookup"), "user_id")
    req = requests.select("request_id", "ts", "token").join(looked, "request_id")
    outcome = (F.when(F.col("_lookup") != "found", F.col("_lookup"))
               .when(F.col("token").isNull() | (F.col("token") == ""), F.lit("token_required"))
               .otherwise(F.lit("recorded")))
    classified = req.withColumn("outcome", outcome)
    recorded = _checkpoint(new_ids(classified.where(F.col("outcome") == "recorded"), last_id(t, "logins", ids),
                                   "login_id"))
    recorded = recorded.select("request_id", "login_id", "user_id", F.sha2("token", 256).alias("token_hash"),
                               F.col("ts").alias("created_at"),
                               F.timestamp_add("DAY", F.lit(7), F.col("ts")).alias("expires_at"))
    outcomes = classified.join(recorded.drop("user_id"), "request_id", "left").select(
        "request_id", "outcome", "user_id", "login_id", "token_hash", "created_at", "expires_at")
    new_logins = _conform(recorded, LOGINS)
    return Applied(t.with_(logins=t.logins.unionByName(new_logins)), outcomes, {"logins": new_logins})


# Sessions.

CODE_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ"  # 24 letters: A to Z without I and O.
CODE_ATTEMPTS = 5


def candidate_code(seed: str, request_id: Column, attempt: Column) -> Column:
    """Five letters from CODE_ALPHABET drawn from md5(seed:request_id:attempt); reruns repeat them."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), request_id.cast("string"), attempt.cast("string")))
    number = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
    letters = [F.substring(F.lit(CODE_ALPHABET), (F.floor(number / F.lit(24 ** k)) % 24 + 1).cast("int"), 1)
               for k in range(4, -1, -1)]
    return F.concat(*letters)


def assign_session_codes(t: Tables, requests: DataFrame, seed: str = "encore",
                         named_codes: DataFrame | None = None) -> DataFrame:
    """A free code for each request, trying CODE_ATTEMPTS seeded candidates in order.

    A candidate is free when it is no stored code, no code named by a request of the batch
    (``named_codes``, column ``code``), and not assigned to an earlier request. The "earlier"
    condition is resolved exactly by iterating to a fixpoint: each pass recomputes every request's
    first free candidate given the previous pass's assignments of earlier requests; the earliest
    request of every conflict is settled in the first pass, and each pass settles at least one more,
    so the loop ends. Conflicts between random codes are rare, so one or two passes are typical.

    Output: request_id, outcome ('assigned' or 'code_exhausted'), session_code, attempts.
    """
    spark = requests.sparkSession
    attempts = F.explode(F.sequence(F.lit(1), F.lit(CODE_ATTEMPTS)))
    cands = (requests.select("request_id", "ts").withColumn("attempt", attempts)
             .withColumn("code", candidate_code(seed, F.col("request_id"), F.col("attempt"))))
    blocked = t.sessions.select(F.col("session_code").alias("code"))
    if named_codes is not None:
        blocked = blocked.unionByName(named_codes.select("code"))
    cands = cands.join(blocked.distinct(), "code", "left_anti")
    cands = _checkpoint(cands)

    def choose(taken: DataFrame | None) -> DataFrame:
        free = cands
        if taken is not None:
            # A candidate is lost to an earlier request that holds the same code.
            free = (cands.join(taken, "code", "left")
                    .where(F.col("_holder").isNull()
                           | (F.struct("ts", "request_id") <= F.col("_holder")))
                    .drop("_holder"))
        return free.groupBy("request_id").agg(F.min(F.struct("attempt", "code", "ts")).alias("_c")).select(
            "request_id", F.col("_c.attempt").alias("attempt"), F.col("_c.code").alias("code"),
            F.col("_c.ts").alias("ts"))

    def holders(choice: DataFrame) -> DataFrame:
        return choice.groupBy("code").agg(F.min(F.struct("ts", "request_id")).alias("_holder"))

    choice = _checkpoint(choose(None))
    while True:
        nxt = _checkpoint(choose(holders(choice)))
        changed = (nxt.alias("n").join(choice.alias("c"), "request_id", "full")
                   .where(~F.col("n.code").eqNullSafe(F.col("c.code"))).limit(1).count())
        choice = nxt
        if changed == 0:
            break
    out = requests.select("request_id").join(choice, "request_id", "left")
    return out.select("request_id",
                      F.when(F.col("code").isNull(), F.lit("code_exhausted")).otherwise(F.lit("assigned"))
                      .alias("outcome"),
                      F.col("code").alias("session_code"),
                      F.coalesce(F.col("attempt"), F.lit(CODE_ATTEMPTS)).cast("int").alias("attempts"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage: write df as a Parquet table in the shared work folder and read it back.

    Unlike an RDD checkpoint this computes the plan once, survives executor loss, and gives the
    optimizer real file sizes for the steps that follow (so small intermediate results can be
    broadcast).
    """
    from encore.session import new_run_dir
    from encore.sources.tables import materialize
    return materialize(df, new_run_dir(df.sparkSession, "stage"))


def create_sessions(t: Tables, requests: DataFrame, seed: str = "encore", ids: dict[str, int] | None = None,
                    named_codes: DataFrame | None = None) -> Applied:
    """Create Active sessions and their Host rows.

    Generated codes are none that these requests name, nor any of ``named_codes`` (column ``code``).

    Outcomes: not_logged_in, bad_code, code_in_use, code_exhausted, created.
    """
    users = t.users.select(F.col("user_id").alias("_uid"), F.col("username").alias("_username"))
    req = (requests.select("request_id", "ts", "user_id", "session_code", "session_name")
           .join(users, F.col("user_id") == F.col("_uid"), "left"))
    code = normalize_code("session_code")
    req = req.withColumn("_code", code)
    stored = t.sessions.select(F.col("session_code").alias("_code")).distinct().withColumn("_stored", F.lit(True))
    req = req.join(stored, "_code", "left")
    logged_out = F.col("_uid").isNull()
    has_code = F.col("session_code").isNotNull()
    bad = has_code & ~is_code(F.col("_code"))
    claim = req.where(~logged_out & has_code & ~bad & F.col("_stored").isNull())
    winners = first_in_order(claim, ["_code"], REQUEST_ORDER, "request_id", "_wins").select("request_id", "_wins")
    req = req.join(winners, "request_id", "left")

    wanting = req.where(~logged_out & ~has_code).select("request_id", "ts")
    named = requests.where(F.col("session_code").isNotNull()).select(normalize_code("session_code").alias("code"))
    if named_codes is not None:
        named = named.unionByName(named_codes)
    assigned = assign_session_codes(t, wanting, seed, named).select(
        "request_id", F.col("session_code").alias("_assigned"))
    req = req.join(assigned, "request_id", "left")

    outcome = _first_failing((logged_out, "not_logged_in"), (bad, "bad_code"),
                             (has_code & ~F.coalesce(F.col("_wins"), F.lit(False)), "code_in_use"),
                             (~has_code & F.col("_assigned").isNull(), "code_exhausted"), otherwise="created")
    name = blank_to_null(strip_space("session_name"))
    classified = (req.withColumn("outcome", outcome)
                  .withColumn("_final_code", F.coalesce(F.when(has_code, F.col("_code")), F.col("_assigned")))
                  .withColumn("_final_name", F.coalesce(name, F.concat(F.col("_username"), F.lit("'s Jam")))))
    classified = _checkpoint(classified)
    created = classified.where(F.col("outcome") == "created")
    created = new_ids(created, last_id(t, "sessions", ids), "session_id")
    created = new_ids(created, last_id(t, "participants", ids), "participant_id")
    created = _checkpoint(created)
    new_sessions = _conform(created.select(
        "session_id", F.col("_final_code").alias("session_code"), F.col("_final_name").alias("session_name"),
        F.col("user_id").alias("created_by_user_id"), F.col("ts").alias("created_at"), F.col("ts").alias("started_at"),
        F.lit("Active").alias("status")), SESSIONS)
    hosts = _conform(created.select("participant_id", "session_id", "user_id", F.col("ts").alias("joined_at"),
                                    F.lit("Host").alias("role")), PARTICIPANTS)
    outcomes = classified.join(created.select("request_id", "session_id"), "request_id", "left").select(
        "request_id", "outcome", "session_id",
        F.when(F.col("outcome") == "created", F.col("_final_code")).alias("session_code"),
        F.when(F.col("outcome") == "created", F.col("_final_name")).alias("session_name"))
    tables = t.with_(sessions=t.sessions.unionByName(new_sessions),
                     participants=t.participants.unionByName(hosts))
    return Applied(tables, outcomes, {"sessions": new_sessions, "participants": hosts})


# Enqueue.

def classify_enqueues(t: Tables, requests: DataFrame) -> DataFrame:
    """Enqueue requests with outcome, session_id, the coerced duration and whether the track is stored.

    Outcomes, first failing: not_logged_in, missing_fields, session_not_found, bad_duration, queued.
    A bad duration fails only a request that would create the song: its track is not stored and no
    earlier accepted request (one with a positive duration) has added it.
    """
    sessions = open_sessions(t).select(F.col("session_code").alias("_key"), "session_id")
    stored_tracks = (t.songs.where(F.col("track_id").isNotNull())
                     .groupBy("track_id").agg(F.min("song_id").alias("_stored_song")))
    req = (requests.select("request_id", "ts", "user_id", "session_code", "track_id", "track_uri", "song_name",
                           "artist_name", "album_name", "duration_seconds")
           .withColumn("_key", code_key("session_code"))
           .join(sessions, "_key", "left")
           .join(stored_tracks, "track_id", "left")
           .withColumn("seconds", coerce_duration("duration_seconds")))
    missing = reduce_or([F.col(c).isNull() | (F.col(c) == "") for c in ("track_id", "song_name", "artist_name")])
    pre = _first_failing((F.col("user_id").isNull(), "not_logged_in"), (missing, "missing_fields"),
                         (F.col("session_id").isNull(), "session_not_found"), otherwise=F.lit(None).cast("string"))
    req = req.withColumn("_pre", pre)
    adders = (req.where(F.col("_pre").isNull() & F.col("_stored_song").isNull() & (F.col("seconds") > 0))
              .groupBy("track_id").agg(F.min(F.struct("ts", "request_id")).alias("_first_good")))
    req = req.join(adders, "track_id", "left")
    bad_duration = (F.col("_stored_song").isNull()
                    & (F.col("_first_good").isNull() | (F.struct("ts", "request_id") < F.col("_first_good"))))
    return req.withColumn("outcome", F.coalesce(F.col("_pre"), F.when(bad_duration, F.lit("bad_duration")),
                                                F.lit("queued"))).drop("_pre", "_key")


def reduce_or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def upsert_artists(t: Tables, queued: DataFrame, ids: dict[str, int] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Resolve each queued request's artist name; add names not stored yet.

    Names match ignoring case and trailing spaces; the lowest matching artist_id wins. The first
    request with an unseen folded name adds the artist. Returns (resolution rows: request_id,
    artist_id, created; new artist rows).
    """
    stored = (t.artists.groupBy(fold_name("artist_name").alias("_folded"))
              .agg(F.min("artist_id").alias("_stored_artist")))
    req = queued.select("request_id", "ts", "artist_name").withColumn("_folded", fold_name("artist_name"))
    req = req.join(stored, "_folded", "left")
    unseen = req.where(F.col("_stored_artist").isNull())
    adders = first_in_order(unseen, ["_folded"], REQUEST_ORDER, "request_id", "created").where("created")
    adders = new_ids(adders, last_id(t, "artists", ids), "_new_artist")
    new_by_name = adders.select("_folded", "_new_artist")
    resolved = (req.join(new_by_name, "_folded", "left")
                .join(adders.select("request_id", "created"), "request_id", "left")
                .select("request_id", F.coalesce("_stored_artist", "_new_artist").alias("artist_id"),
                        F.coalesce(F.col("created"), F.lit(False)).alias("created")))
    new_rows = _conform(adders.select(F.col("_new_artist").alias("artist_id"), "artist_name",
                                      F.col("ts").alias("created_at")), ARTISTS)
    return resolved, new_rows


def upsert_songs(t: Tables, queued: DataFrame, artist_ids: DataFrame, ids: dict[str, int] | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """Resolve each queued request's track to a song id; add unseen tracks, never update stored ones.

    Returns (resolution rows: request_id, song_id, created; new song rows).
    """
    req = queued.join(artist_ids.select("request_id", "artist_id"), "request_id")
    unseen = req.where(F.col("_stored_song").isNull())
    adders = first_in_order(unseen, ["track_id"], REQUEST_ORDER, "request_id", "created").where("created")
    adders = new_ids(adders, last_id(t, "songs", ids), "_new_song")
    resolved = (req.join(adders.select("track_id", "_new_song"), "track_id", "left")
                .join(adders.select("request_id", "created"), "request_id", "left")
                .select("request_id", F.coalesce("_stored_song", "_new_song").alias("song_id"),
                        F.coalesce(F.col("created"), F.lit(False)).alias("created")))
    new_rows = _conform(adders.select(
        F.col("_new_song").alias("song_id"), "track_id", "track_uri", "song_name", "artist_id",
        blank_to_null(F.col("album_name")).alias("album_name"), F.col("seconds").alias("duration_seconds"),
        F.lit(False).alias("is_explicit"), F.col("ts").alias("created_at")), SONGS)
    return resolved, new_rows


@dataclass(frozen=True)
class EnqueueResult:
    applied: Applied
    artists: DataFrame
    songs: DataFrame


def enqueue(t: Tables, requests: DataFrame, ids: dict[str, int] | None = None) -> EnqueueResult:
    """Append Queued items at each session's next positions, creating missing artists and songs."""
    classified = _checkpoint(classify_enqueues(t, requests))
    queued = classified.where(F.col("outcome") == "queued")
    artist_ids, new_artists = upsert_artists(t, queued, ids)
    artist_ids = _checkpoint(artist_ids)
    song_ids, new_songs = upsert_songs(t, queued, artist_ids, ids)
    song_ids = _checkpoint(song_ids)
    top = t.stored("queue_items").groupBy("session_id").agg(F.max("position").alias("_top"))
    placed = sequence(queued.select("request_id", "ts", "session_id", "user_id"), ["session_id"], _order(),
                      [minute_bucket("ts")], out="_n")
    placed = (placed.join(top, "session_id", "left")
              .withColumn("position", (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_n")).cast("int")))
    placed = new_ids(placed, last_id(t, "queue_items", ids), "queue_item_id")
    placed = _checkpoint(placed.join(song_ids.select("request_id", "song_id"), "request_id"))
    new_items = _conform(placed.select("queue_item_id", "session_id", "song_id",
                                       F.col("user_id").alias("added_by_user_id"), "position",
                                       F.col("ts").alias("queued_at"), F.lit("Queued").alias("status")), QUEUE_ITEMS)
    outcomes = classified.select("request_id", "outcome").join(
        placed.select("request_id", "session_id", "song_id", "position", "queue_item_id"), "request_id", "left")
    tables = t.with_(artists=t.artists.unionByName(new_artists), songs=t.songs.unionByName(new_songs),
                     queue_items=t.queue_items.unionByName(new_items))
    changes = {"artists": new_artists, "songs": new_songs, "queue_items": new_items}
    return EnqueueResult(Applied(tables, outcomes, changes), artist_ids, song_ids)


# Votes.

def cast_votes(t: Tables, requests: DataFrame, ids: dict[str, int] | None = None) -> Applied:
    """Insert one up-vote per accepted request.

    Outcomes, first failing: not_logged_in, item_required, item_not_found (not votable),
    already_voted (stored, or voted by an earlier request of the batch), voted.
    """
    votable = votable_requests(t, requests).select("request_id", F.lit(True).alias("_votable"))
    asked = requests.select("queue_item_id").distinct()
    stored = (t.stored("votes").select("queue_item_id", "user_id").join(asked, "queue_item_id", "left_semi").distinct()
              .withColumn("_stored", F.lit(True)))
    req = (requests.select("request_id", "ts", "user_id", "queue_item_id")
           .join(votable, "request_id", "left")
           .join(stored, ["queue_item_id", "user_id"], "left"))
    eligible = req.where(F.col("user_id").isNotNull() & F.col("_votable").isNotNull() & F.col("_stored").isNull())
    winners = first_in_order(eligible, ["queue_item_id", "user_id"], REQUEST_ORDER, "request_id", "_wins")
    req = req.join(winners.select("request_id", "_wins"), "request_id", "left")
    outcome = _first_failing((F.col("user_id").isNull(), "not_logged_in"),
                             (F.col("queue_item_id").isNull(), "item_required"),
                             (F.col("_votable").isNull(), "item_not_found"),
                             (~F.coalesce(F.col("_wins"), F.lit(False)), "already_voted"), otherwise="voted")
    classified = _checkpoint(req.withColumn("outcome", outcome))
    voted = _checkpoint(new_ids(classified.where(F.col("outcome") == "voted"), last_id(t, "votes", ids),
                                "vote_id"))
    new_votes = _conform(voted.select("vote_id", "queue_item_id", "user_id", F.lit("up").alias("vote_type"),
                                      F.lit(1).cast("short").alias("vote_value"), F.col("ts").alias("created_at")),
                         VOTES)
    outcomes = classified.join(voted.select("request_id", "vote_id"), "request_id", "left").select(
        "request_id", "outcome", "queue_item_id", "user_id", "vote_id")
    return Applied(t.with_(votes=t.votes.unionByName(new_votes)), outcomes, {"votes": new_votes})


# Provider tokens.

def merge_provider_tokens(t: Tables, requests: DataFrame) -> Applied:
    """Upsert provider tokens by user; the last update per user in (ts, request_id) order wins.

    A winning update overwrites provider id (even with NULL), both tokens, expiry (ts + expires_in
    seconds) and updated_at, and keeps created_at (ts for a new user).
    """
    latest = (requests.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.max(F.struct("ts", "request_id", "provider_user_id", "access_token", "refresh_token",
                                  "expires_in")).alias("_u"))
              .select("user_id", F.col("_u.ts").alias("_ts"), F.col("_u.request_id").alias("_rid"),
                      *[F.col(f"_u.{c}").alias(f"_{c}") for c in ("provider_user_id", "access_token",
                                                                   "refresh_token", "expires_in")]))
    merged = t.provider_tokens.join(latest, "user_id", "full")
    matched = F.col("_rid").isNotNull()

    def pick(column: str, new: Column) -> Column:
        return F.when(matched, new).otherwise(F.col(column)).alias(column)

    table = merged.select(
        "user_id", pick("provider_user_id", F.col("_provider_user_id")),
        pick("access_token", F.col("_access_token")), pick("refresh_token", F.col("_refresh_token")),
        pick("expires_at", F.timestamp_add("SECOND", F.col("_expires_in"), F.col("_ts"))),
        F.coalesce(F.col("created_at"), F.col("_ts")).alias("created_at"),
        pick("updated_at", F.col("_ts")))
    outcomes = latest.select(F.col("_rid").alias("request_id"), "user_id")
    table = _conform(table, PROVIDER_TOKENS)
    upserted = table.join(latest.select("user_id"), "user_id", "left_semi")
    return Applied(t.with_(provider_tokens=table), outcomes, {"provider_tokens": upserted})


# Session replacement.

def replace_sessions(t: Tables, rows: DataFrame) -> Applied:
    """Replace sessions by code with fresh ones whose owners are ensured to exist.

    ``rows``: request_id, ts, session_code, session_name, owner_username, password_hash and an
    optional status (default Active). In (ts, request_id) order: the owner is found by username
    (ignoring case and trailing spaces) or created; then the session holding the code is deleted
    and a fresh one inserted with no Host row. Keys do not cascade, so a stored session that still
    has participants or queue items is refused ('has_dependents') and stays. Outcomes: not_found
    for a blank code, has_dependents, replaced (a session held the code), created.
    Several rows for one code replace each other in turn; the last one's session remains.
    """
    status = F.coalesce(F.col("status"), F.lit("Active")) if "status" in rows.columns else F.lit("Active")
    req = rows.select("request_id", "ts", normalize_code("session_code").alias("_code"), "session_name",
                      strip_space("owner_username").alias("owner_username"), "password_hash",
                      status.alias("_status"))
    users = t.users.groupBy(fold_name("username").alias("_folded")).agg(F.min("user_id").alias("_owner"))
    req = req.withColumn("_folded", fold_name("owner_username")).join(users, "_folded", "left")
    new_owners = first_in_order(req.where(F.col("_owner").isNull() & F.col("owner_username").isNotNull()),
                                ["_folded"], REQUEST_ORDER, "request_id", "_adds").where("_adds")
    new_owners = new_ids(new_owners, max_value(t.users, "user_id"), "_new_owner")
    req = (req.join(new_owners.select("_folded", "_new_owner"), "_folded", "left")
           .withColumn("_owner", F.coalesce("_owner", "_new_owner")))

    stored = t.sessions.select(F.col("session_code").alias("_code"), F.col("session_id").alias("_old"))
    busy = (t.participants.select("session_id").unionByName(t.queue_items.select("session_id")).distinct()
            .select(F.col("session_id").alias("_old"), F.lit(True).alias("_busy")))
    stored = stored.join(busy, "_old", "left")
    req = req.join(stored, "_code", "left")
    blocked = F.coalesce(F.col("_busy"), F.lit(False))
    valid = is_code(F.col("_code")) & F.col("_owner").isNotNull()
    last = first_in_order(req.where(valid & ~blocked).withColumn("_neg_ts", -F.unix_micros("ts"))
                          .withColumn("_neg_id", -F.col("request_id")),
                          ["_code"], ["_neg_ts", "_neg_id"], "request_id", "_last").select("request_id", "_last")
    earlier = first_in_order(req.where(valid & ~blocked), ["_code"], REQUEST_ORDER, "request_id",
                             "_first").select("request_id", "_first")
    req = req.join(last, "request_id", "left").join(earlier, "request_id", "left")
    outcome = _first_failing((~valid, "not_found"), (blocked, "has_dependents"),
                             (F.col("_old").isNotNull() | ~F.coalesce(F.col("_first"), F.lit(False)), "replaced"),
                             otherwise="created")
    classified = _checkpoint(req.withColumn("outcome", outcome))
    winners = classified.where(F.coalesce(F.col("_last"), F.lit(False)))
    winners = new_ids(winners, max_value(t.sessions, "session_id"), "session_id")
    fresh = _conform(winners.select("session_id", F.col("_code").alias("session_code"), "session_name",
                                    F.col("_owner").alias("created_by_user_id"), F.col("ts").alias("created_at"),
                                    F.col("_status").alias("status")), SESSIONS)
    deleted = classified.where(F.col("outcome") == "replaced").select(F.col("_old").alias("session_id")).distinct()
    sessions = t.sessions.join(deleted, "session_id", "left_anti").unionByName(fresh)
    owners = _conform(new_owners.select(F.col("_new_owner").alias("user_id"), F.col("owner_username").alias("username"),
                                        "password_hash", F.col("ts").alias("created_at")), USERS)
    outcomes = classified.join(winners.select("request_id", "session_id"), "request_id", "left").select(
        "request_id", "outcome", F.col("_code").alias("session_code"), F.col("_owner").alias("owner_user_id"),
        "session_id")
    # Replacing deletes sessions, so the sessions table is written whole; owners are appended.
    return Applied(t.with_(users=t.users.unionByName(owners), sessions=sessions), outcomes, {"users": owners})
