"""Filters and lookups: open and joinable sessions, users, logins, hosts, roles and votable items.

Requests are DataFrames with one row per request (``request_id``, ``ts`` and endpoint fields); every
lookup resolves all requests at once with joins instead of one query per request.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import blank_to_null, code_key, fold_name, normalize_code, strip_space
from encore.sources.schemas import JOINABLE_STATUSES, OPEN_STATUSES, VOTABLE_ITEM_STATUSES
from encore.sources.tables import Tables


def _as_datetime(value: date | datetime | str | None, end_of_range: bool = False) -> datetime | None:
    if value is None or value == "":
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value)  # refuses text that is no date, or more than one
    if isinstance(value, datetime):
        value = value.date()
    start = datetime(value.year, value.month, value.day)
    return start + timedelta(days=1) if end_of_range else start


def queued_window(start: date | str | None = None, end: date | str | None = None):
    """Condition start <= queued_at < end + 1 day (both days in full); None when unbounded.

    A missing or empty bound adds no term, so the filter that reaches the scan holds only the
    bounds given.
    """
    lo, hi = _as_datetime(start), _as_datetime(end, end_of_range=True)
    terms = []
    if lo is not None:
        terms.append(F.col("queued_at") >= F.lit(lo))
    if hi is not None:
        terms.append(F.col("queued_at") < F.lit(hi))
    if not terms:
        return None
    return terms[0] if len(terms) == 1 else terms[0] & terms[1]


def queued_between(items: DataFrame | Tables, start: date | str | None = None,
                   end: date | str | None = None) -> DataFrame:
    """Items (a DataFrame, or the queue of a Tables bundle) queued between two dates, inclusive."""
    cond = queued_window(start, end)
    if isinstance(items, Tables):
        return items.queue_items if cond is None else items.where("queue_items", cond)
    return items if cond is None else items.where(cond)


def open_sessions(t: Tables) -> DataFrame:
    """Sessions that accept songs, votes and playback: status exactly Pending, Active or Paused."""
    return t.sessions.where(F.col("status").isin(OPEN_STATUSES)).select("session_id", "session_code", "status")


def joinable_sessions(t: Tables, requests: DataFrame) -> DataFrame:
    """Resolve join requests to Pending or Active sessions, with an outcome per request."""
    joinable = (t.sessions.where(F.col("status").isin(JOINABLE_STATUSES))
                .select(F.col("session_code").alias("_code"), "session_id", "session_name", "status"))
    req = requests.select("request_id", normalize_code("session_code").alias("session_code"))
    joined = req.join(joinable, req.session_code == joinable._code, "left")
    outcome = (F.when(F.col("session_code").isNull() | (F.col("session_code") == ""), F.lit("code_required"))
               .when(F.col("_code").isNull(), F.lit("invalid_code"))
               .otherwise(F.lit("ok")))
    return joined.select("request_id", outcome.alias("outcome"), "session_code", "session_id", "session_name",
                         "status")


def lookup_users(t: Tables, requests: DataFrame) -> DataFrame:
    """Typed username to the stored account, ignoring case, surrounding and trailing spaces."""
    users = t.users.select(fold_name("username").alias("_folded"), "user_id", "username", "password_hash",
                           "created_at")
    typed = blank_to_null(strip_space("username"))
    req = requests.select("request_id", typed.alias("_typed"), fold_name(typed).alias("_key"))
    joined = req.join(users, req._key == users._folded, "left")
    outcome = (F.when(F.col("_typed").isNull(), F.lit("username_required"))
               .when(F.col("user_id").isNull(), F.lit("not_found"))
               .otherwise(F.lit("found")))
    return joined.select("request_id", outcome.alias("outcome"), "user_id", "username", "password_hash",
                         "created_at")


def valid_provider_tokens(t: Tables, as_of: datetime) -> DataFrame:
    """Provider tokens with expires_at strictly later than as_of."""
    return (t.provider_tokens.where(F.col("expires_at") > F.lit(as_of))
            .select("user_id", "provider_user_id", "access_token", "expires_at"))


def participant_roles(t: Tables, requests: DataFrame) -> DataFrame:
    """Caller's current role (left_at IS NULL) in the named session of any status, else NULL."""
    sessions = t.sessions.select(F.col("session_code").alias("_code"), "session_id")
    current = (t.participants.where(F.col("left_at").isNull())
               .select("session_id", F.col("user_id").alias("_uid"), "role"))
    req = requests.select("request_id", "user_id", code_key("session_code").alias("_key"))
    with_session = req.join(sessions, req._key == sessions._code, "left")
    joined = with_session.join(current, (with_session.session_id == current.session_id)
                               & (with_session.user_id == current._uid), "left")
    return joined.select("request_id", with_session.session_id, "role")


def authorized_hosts(t: Tables, requests: DataFrame) -> DataFrame:
    """Requests by the Host of an open session; a host who has left is still authorized."""
    sessions = open_sessions(t).select(F.col("session_code").alias("_code"), "session_id")
    hosts = t.participants.where(F.col("role") == "Host").select("session_id", "user_id")
    req = (requests.where(F.col("user_id").isNotNull())
           .select("request_id", "user_id", code_key("session_code").alias("_key")))
    with_session = req.join(sessions, req._key == sessions._code, "inner")
    return (with_session.join(hosts, ["session_id", "user_id"], "left_semi")
            .select("request_id", "session_id", "user_id"))


def resolve_logins(t: Tables, requests: DataFrame) -> DataFrame:
    """Attribute token-bearing requests to users: SHA-256 match, unexpired at ts, never revoked."""
    logins = (t.logins.where(F.col("revoked_at").isNull())
              .select("token_hash", "expires_at", "login_id", F.col("user_id").alias("_uid")))
    req = requests.select("request_id", "ts", F.sha2(F.col("token"), 256).alias("_hash"))
    joined = req.join(logins, (req._hash == logins.token_hash) & (logins.expires_at > req.ts), "left")
    return joined.select("request_id", "ts", F.col("_uid").alias("user_id"), "login_id")


def votable_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """Vote requests whose item is Queued or Playing in the named, open session."""
    sessions = open_sessions(t).select(F.col("session_code").alias("_code"), "session_id")
    items = (t.where("queue_items", F.col("status").isin(VOTABLE_ITEM_STATUSES))
             .select("queue_item_id", "session_id"))
    req = (requests.where(F.col("queue_item_id").isNotNull())
           .select("request_id", "queue_item_id", code_key("session_code").alias("_key")))
    with_session = req.join(sessions, req._key == sessions._code, "inner")
    return (with_session.join(items, ["queue_item_id", "session_id"], "inner")
            .select("request_id", "queue_item_id", "session_id"))
