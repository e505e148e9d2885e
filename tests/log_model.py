"""The request log applied one request at a time in plain Python: what the Spark job must equal."""

from __future__ import annotations

import hashlib
import re
from datetime import timedelta

OPEN = ("Pending", "Active", "Paused")


def fold(text: str | None) -> str | None:
    return None if text is None else text.rstrip(" ").lower()


def key(code: str | None) -> str | None:
    return None if code is None else code.rstrip(" ").upper()


class Model:
    """Tables as lists of dicts. ``generated`` gives the codes that the job drew for sessions without one."""

    def __init__(self, tables: dict[str, list[dict]], generated: dict[int, str]):
        self.t = {name: [dict(r) for r in rows] for name, rows in tables.items()}
        self.generated = generated
        self.items = {r["queue_item_id"]: r for r in self.t["queue_items"]}
        self.songs = {r["song_id"]: r for r in self.t["songs"]}
        self.artists = {r["artist_id"] for r in self.t["artists"]}
        self.tracks = {r["track_id"]: r["song_id"] for r in self.t["songs"] if r["track_id"] is not None}
        self.tokens = {r["user_id"]: r["expires_at"] for r in self.t["provider_tokens"]}
        self.names = {fold(r["username"]) for r in self.t["users"]}
        self.users = {r["user_id"] for r in self.t["users"]}
        self.ballots = {(r["queue_item_id"], r["user_id"]) for r in self.t["votes"]}
        self.new = 10 ** 12  # made-up ids for new rows, above all others

    def fresh(self) -> int:
        self.new += 1
        return self.new

    def session(self, code: str | None, statuses: tuple = OPEN) -> dict | None:
        return next((s for s in self.t["sessions"] if code is not None and s["session_code"] == code
                     and (not statuses or s["status"] in statuses)), None)

    def apply(self, r: dict) -> tuple[str, int | None]:
        """Outcome and queue position of one request."""
        found = getattr(self, r["endpoint"])(r) if r["endpoint"] else "unknown_endpoint"
        return found if isinstance(found, tuple) else (found, None)

    def signup(self, r):
        name, password = (v and v.strip() for v in (r["username"], r["password_hash"]))
        if not name or not password:
            return "password_required" if name else "username_required"
        if fold(name) in self.names:
            return "username_taken"
        self.names.add(fold(name))
        return "created"

    def login(self, r):
        name = (r["username"] or "").strip()
        if not name or fold(name) not in self.names:
            return "not_found" if name else "username_required"
        if not r["token"]:
            return "token_required"
        self.t["logins"].append(dict(token_hash=hashlib.sha256(r["token"].encode()).hexdigest(), revoked_at=None,
                                     expires_at=r["ts"] + timedelta(days=7)))
        return "recorded"

    def whoami(self, r):
        token = None if r["token"] is None else hashlib.sha256(r["token"].encode()).hexdigest()
        return "known" if any(x["token_hash"] == token and x["revoked_at"] is None and x["expires_at"] > r["ts"]
                              for x in self.t["logins"]) else "unknown"

    def token_update(self, r):
        if r["user_id"] is None:
            return "not_logged_in"
        self.tokens[r["user_id"]] = None if r["expires_in"] is None else r["ts"] + timedelta(seconds=r["expires_in"])
        return "merged"

    def create_session(self, r):
        if r["user_id"] not in self.users:
            return "not_logged_in"
        code = self.generated.get(r["request_id"]) if r["session_code"] is None else r["session_code"].strip().upper()
        if not re.fullmatch("[A-Z]{5}", code or ""):
            return "bad_code"
        if self.session(code, ()):
            return "code_in_use"
        made = dict(session_id=self.fresh(), session_code=code, status="Active")
        self.t["sessions"].append(made)
        self.t["participants"].append(dict(session_id=made["session_id"], user_id=r["user_id"], left_at=None, role="Host"))
        return "created"

    def join(self, r):
        code = (r["session_code"] or "").strip().upper()
        return "code_required" if not code else "ok" if self.session(code, OPEN[:2]) else "invalid_code"

    def role(self, r):
        s = self.session(key(r["session_code"]), ())
        return next((p["role"] for p in self.t["participants"] if s and r["user_id"] is not None and p["left_at"] is None
                     and (p["session_id"], p["user_id"]) == (s["session_id"], r["user_id"])), "none")

    def enqueue(self, r):
        s = self.session(key(r["session_code"]))
        if r["user_id"] is None:
            return "not_logged_in"
        if not (r["track_id"] and r["song_name"] and r["artist_name"]):
            return "missing_fields"
        if not s:
            return "session_not_found"
        if r["track_id"] not in self.tracks:
            if r["seconds"] is None or r["seconds"] <= 0:
                return "bad_duration"
            song = self.tracks[r["track_id"]] = self.fresh()
            self.songs[song] = dict(track_uri=r["track_uri"], duration_seconds=r["seconds"], artist_id=0)
            self.artists.add(0)
        place = 1 + max((i["position"] for i in self.items.values() if i["session_id"] == s["session_id"]), default=0)
        item = self.fresh()
        self.items[item] = dict(queue_item_id=item, session_id=s["session_id"], song_id=self.tracks[r["track_id"]],
                                position=place, queued_at=r["ts"], status="Queued", started_at=None, ended_at=None)
        return "queued", place

    def vote(self, r):
        if r["user_id"] is None or r["queue_item_id"] is None:
            return "not_logged_in" if r["user_id"] is None else "item_required"
        s, item = self.session(key(r["session_code"])), self.items.get(r["queue_item_id"])
        if not s or not item or item["session_id"] != s["session_id"] or item["status"] not in ("Queued", "Playing"):
            return "item_not_found"
        if (r["queue_item_id"], r["user_id"]) in self.ballots:
            return "already_voted"
        self.ballots.add((r["queue_item_id"], r["user_id"]))
        return "voted", item["position"]

    def tick(self, r):
        if r["user_id"] is None or not r["device_id"]:
            return "not_logged_in" if r["user_id"] is None else "device_required"
        s = self.session(key(r["session_code"]))
        if not self.has_token(r) or not s:
            return "session_not_found" if self.has_token(r) else "no_provider_token"
        return self.play(s["session_id"], r["ts"], r["play_ok"] is not False, inclusive=False)

    def sync(self, r):
        s = self.session(key(r["session_code"]))
        if r["user_id"] is None:
            return "not_logged_in"
        if not s or not any((p["session_id"], p["user_id"], p["role"]) == (s["session_id"], r["user_id"], "Host")
                            for p in self.t["participants"]):
            return "not_host"
        return self.play(s["session_id"], r["ts"], True, inclusive=True) if self.has_token(r) else "no_provider_token"

    def has_token(self, r) -> bool:
        until = self.tokens.get(r["user_id"])
        return until is not None and until > r["ts"]

    def play(self, session_id, now, play_ok, inclusive):
        queue = [i for i in self.items.values() if i["session_id"] == session_id]
        for i in (i for i in queue if i["status"] == "Playing" and i["started_at"] and i["song_id"] in self.songs):
            end = i["started_at"] + timedelta(seconds=self.songs[i["song_id"]]["duration_seconds"])
            if end < now or (inclusive and end == now):
                i.update(status="Played", ended_at=now)
        playing = [i for i in queue if i["status"] == "Playing"]
        if playing:
            return "still_playing", min(playing, key=lambda i: i["queue_item_id"])["position"]
        votes = {i["queue_item_id"]: 0 for i in queue}
        for item, _ in self.ballots:
            if item in votes:
                votes[item] += 1
        ready = [i for i in queue if i["status"] == "Queued" and i["song_id"] in self.songs
                 and self.songs[i["song_id"]]["track_uri"] is not None
                 and self.songs[i["song_id"]]["artist_id"] in self.artists]
        if not ready:
            return "nothing_to_play"
        if not play_ok:
            return "play_failed"
        first = min(ready, key=lambda i: (-votes[i["queue_item_id"]], i["queued_at"], i["queue_item_id"]))
        first.update(status="Playing", started_at=now, ended_at=None)
        return "started", first["position"]
