"""Batch transforms equal applying their requests one at a time, plus the documented edge cases."""

from __future__ import annotations

import random

from encore.operators import ingest
from tests.helpers import artist, at, by_id, item, requests, session, song, tables, user, vote


def sequential_signups(stored: list[str], reqs: list[dict]) -> dict[int, str]:
    taken = {n.rstrip(" ").lower() for n in stored}
    out = {}
    for r in sorted(reqs, key=lambda r: (r["ts"], r["request_id"])):
        name = (r["username"] or "").strip()
        pw = (r["password_hash"] or "").strip()
        if not name:
            out[r["request_id"]] = "username_required"
        elif not pw:
            out[r["request_id"]] = "password_required"
        elif name.rstrip(" ").lower() in taken:
            out[r["request_id"]] = "username_taken"
        else:
            taken.add(name.rstrip(" ").lower())
            out[r["request_id"]] = "created"
    return out


def test_register_users_equals_sequential(spark):
    rng = random.Random(7)
    names = ["ana", "Ana ", "bo", " bo", "cy", "", "  ", None, "Dee", "dee"]
    # Made-up sign-up requests; the password values are not real hashes.
    reqs = [dict(request_id=i, ts=at(rng.randint(0, 20)), endpoint="signup", username=rng.choice(names),
                 password_hash=rng.choice(["h", " ", None, "x"])) for i in range(1, 80)]
    t = tables(spark, users=[user(1, "Ana"), user(5, "zed")])
    applied = ingest.register_users(t, requests(spark, reqs))
    got = by_id(applied.outcomes)
    assert {k: v["outcome"] for k, v in got.items()} == sequential_signups(["Ana", "zed"], reqs)
    created = sorted((r["ts"], r["request_id"]) for r in reqs if got[r["request_id"]]["outcome"] == "created")
    ids = [got[rid]["user_id"] for _, rid in created]
    assert ids == list(range(6, 6 + len(ids)))
    assert applied.tables.users.count() == 2 + len(ids)


def sequential_votes(items: dict[int, tuple[str, str]], open_codes: set[str], stored: set[tuple[int, int]],
                     reqs: list[dict]) -> dict[int, str]:
    voted = set(stored)
    out = {}
    for r in sorted(reqs, key=lambda r: (r["ts"], r["request_id"])):
        code = (r["session_code"] or "").rstrip(" ").upper()
        it = items.get(r["queue_item_id"])
        if r["user_id"] is None:
            out[r["request_id"]] = "not_logged_in"
        elif r["queue_item_id"] is None:
            out[r["request_id"]] = "item_required"
        elif it is None or it[0] != code or code not in open_codes or it[1] not in ("Queued", "Playing"):
            out[r["request_id"]] = "item_not_found"
        elif (r["queue_item_id"], r["user_id"]) in voted:
            out[r["request_id"]] = "already_voted"
        else:
            voted.add((r["queue_item_id"], r["user_id"]))
            out[r["request_id"]] = "voted"
    return out


def test_cast_votes_equals_sequential(spark):
    rng = random.Random(11)
    sessions = [session(1, "AAAAA"), session(2, "BBBBB", "Ended"), session(3, "CCCCC", "Paused")]
    items = [item(10, 1, 1, 1), item(11, 1, 1, 2, "Played"), item(12, 1, 1, 3, "Playing"),
             item(20, 2, 1, 1), item(30, 3, 1, 1, "Skipped"), item(31, 3, 1, 2)]
    t = tables(spark, sessions=sessions, queue_items=items, votes=[vote(1, 10, 2), vote(2, 11, 3)],
               users=[user(u, f"u{u}") for u in range(1, 5)], songs=[song(1, 1)], artists=[artist(1, "a")])
    reqs = [dict(request_id=i, ts=at(rng.randint(0, 10)), endpoint="vote", user_id=rng.choice([None, 1, 2, 3]),
                 session_code=rng.choice(["aaaaa", "AAAAA ", " AAAAA", "BBBBB", "ccccc", None]),
                 queue_item_id=rng.choice([None, 10, 11, 12, 20, 30, 31, 99])) for i in range(1, 120)]
    applied = ingest.cast_votes(t, requests(spark, reqs))
    got = by_id(applied.outcomes)
    item_index = {10: ("AAAAA", "Queued"), 11: ("AAAAA", "Played"), 12: ("AAAAA", "Playing"), 20: ("BBBBB", "Queued"),
                  30: ("CCCCC", "Skipped"), 31: ("CCCCC", "Queued")}
    expected = sequential_votes(item_index, {"AAAAA", "CCCCC"}, {(10, 2), (11, 3)}, reqs)
    assert {k: v["outcome"] for k, v in got.items()} == expected
    new_ids = sorted(v["vote_id"] for v in got.values() if v["outcome"] == "voted")
    assert new_ids == list(range(3, 3 + len(new_ids)))
    assert applied.tables.votes.count() == 2 + len(new_ids)


def sequential_enqueue(stored_tracks: dict[str, int], artists: dict[str, int], top: dict[int, int], max_ids: dict,
                       open_codes: dict[str, int], reqs: list[dict]):
    tracks, names, pos = dict(stored_tracks), dict(artists), dict(top)
    next_song, next_artist, next_item = max_ids["song"], max_ids["artist"], max_ids["item"]
    out = {}
    for r in sorted(reqs, key=lambda r: (r["ts"], r["request_id"])):
        rid = r["request_id"]
        sid = open_codes.get((r["session_code"] or "").rstrip(" ").upper())
        raw = (r["duration_seconds"] or "").strip()
        try:
            n = float(raw)
        except ValueError:
            n = 0.0
        seconds = 1 if n == 0 else int(n)
        if r["user_id"] is None:
            out[rid] = ("not_logged_in",)
        elif not r["track_id"] or not r["song_name"] or not r["artist_name"]:
            out[rid] = ("missing_fields",)
        elif sid is None:
            out[rid] = ("session_not_found",)
        elif r["track_id"] not in tracks and seconds <= 0:
            out[rid] = ("bad_duration",)
        else:
            folded = r["artist_name"].rstrip(" ").lower()
            if folded not in names:
                next_artist += 1
                names[folded] = next_artist
            if r["track_id"] not in tracks:
                next_song += 1
                tracks[r["track_id"]] = next_song
            pos[sid] = pos.get(sid, 0) + 1
            next_item += 1
            out[rid] = ("queued", sid, tracks[r["track_id"]], pos[sid], next_item, names[folded])
    return out


def test_enqueue_equals_sequential(spark):
    rng = random.Random(3)
    t = tables(spark, sessions=[session(1, "AAAAA"), session(2, "BBBBB", "Paused"), session(3, "CCCCC", "Ended")],
               artists=[artist(1, "Tame"), artist(2, "tame "), artist(3, "Jungle")],
               songs=[song(1, 1, track="known")], queue_items=[item(5, 1, 1, 4), item(6, 2, 1, 2, "Played")])
    reqs = [dict(request_id=i, ts=at(rng.randint(0, 15)), endpoint="enqueue", user_id=rng.choice([None, 1, 2, 2]),
                 session_code=rng.choice(["aaaaa", "BBBBB ", "CCCCC", " AAAAA", "DDDDD"]),
                 track_id=rng.choice(["known", "n1", "n2", "n3", "", None]),
                 song_name=rng.choice(["x", "y", None]),
                 artist_name=rng.choice(["TAME", "Jungle ", "New One", "new one", "A, B"]),
                 album_name=rng.choice(["", "alb", None]),
                 duration_seconds=rng.choice(["", "abc", "0", "-200", "215.5", " 215 ", None]))
            for i in range(1, 150)]
    result = ingest.enqueue(t, requests(spark, reqs))
    got = by_id(result.applied.outcomes)
    artists = by_id(result.artists)
    expected = sequential_enqueue({"known": 1}, {"tame": 1, "jungle": 3}, {1: 4, 2: 2},
                                  {"song": 1, "artist": 3, "item": 6}, {"AAAAA": 1, "BBBBB": 2}, reqs)
    for rid, exp in expected.items():
        g = got[rid]
        if exp[0] != "queued":
            assert (g["outcome"], g["queue_item_id"]) == (exp[0], None), rid
        else:
            assert (g["outcome"], g["session_id"], g["song_id"], g["position"], g["queue_item_id"]) == exp[:5], rid
            assert artists[rid]["artist_id"] == exp[5], rid
    songs = {r.song_id: r for r in result.applied.tables.songs.collect()}
    assert songs[1].song_name == "song 1"
    assert all(s.duration_seconds > 0 for s in songs.values())
    assert all(s.album_name != "" for s in songs.values())


def test_create_sessions_codes_names_and_hosts(spark):
    t = tables(spark, users=[user(1, "ana "), user(2, "bo")], sessions=[session(7, "TAKEN", "Ended")],
               participants=[dict(participant_id=70, session_id=7, user_id=1, joined_at=at(-10), role="Host")])
    reqs = [dict(request_id=1, ts=at(1), endpoint="create_session", user_id=1, session_code=" party ",
                 session_name="  "),
            dict(request_id=2, ts=at(2), endpoint="create_session", user_id=2, session_code="PARTY",
                 session_name="x"),
            dict(request_id=3, ts=at(3), endpoint="create_session", user_id=2, session_code="taken"),
            dict(request_id=4, ts=at(4), endpoint="create_session", user_id=2, session_code="AB1CD"),
            dict(request_id=5, ts=at(5), endpoint="create_session", user_id=None, session_code="QQQQQ"),
            dict(request_id=6, ts=at(6), endpoint="create_session", user_id=9, session_code=None),
            dict(request_id=7, ts=at(7), endpoint="create_session", user_id=2, session_code=None,
                 session_name=" Late Night "),
            dict(request_id=8, ts=at(8), endpoint="create_session", user_id=1, session_code=None)]
    applied = ingest.create_sessions(t, requests(spark, reqs))
    got = by_id(applied.outcomes)
    assert {k: v["outcome"] for k, v in got.items()} == {
        1: "created", 2: "code_in_use", 3: "code_in_use", 4: "bad_code", 5: "not_logged_in", 6: "not_logged_in",
        7: "created", 8: "created"}
    assert got[1]["session_code"] == "PARTY" and got[1]["session_name"] == "ana 's Jam"
    assert got[7]["session_name"] == "Late Night"
    generated = {got[7]["session_code"], got[8]["session_code"]}
    assert len(generated) == 2 and all(len(c) == 5 and not set(c) & set("IO") for c in generated)
    assert [got[i]["session_id"] for i in (1, 7, 8)] == [8, 9, 10]
    hosts = applied.tables.participants.where("role = 'Host' and session_id > 7").collect()
    assert sorted((h.session_id, h.user_id, h.participant_id) for h in hosts) == [(8, 1, 71), (9, 2, 72), (10, 1, 73)]
    again = by_id(ingest.assign_session_codes(t, requests(spark, reqs).where("request_id in (7, 8)")))
    assert {again[7]["session_code"], again[8]["session_code"]} == generated


def test_merge_provider_tokens_last_update_wins(spark):
    # Made-up provider tokens for the test.
    stored = [dict(user_id=1, provider_user_id="p1", access_token="a", refresh_token="r", expires_at=at(10),
                   created_at=at(-100), updated_at=at(-50)),
              dict(user_id=2, provider_user_id="p2", access_token="b", refresh_token="s", expires_at=at(10),
                   created_at=at(-100), updated_at=at(-50))]
    t = tables(spark, provider_tokens=stored)
    reqs = [dict(request_id=1, ts=at(5), endpoint="token_update", user_id=1, provider_user_id="x",
                 access_token="a1", refresh_token="r1", expires_in=60),
            dict(request_id=2, ts=at(6), endpoint="token_update", user_id=1, provider_user_id=None,
                 access_token="a2", refresh_token="r2", expires_in=3600),
            dict(request_id=3, ts=at(7), endpoint="token_update", user_id=3, provider_user_id="p3",
                 access_token="c", refresh_token="t", expires_in=10),
            dict(request_id=4, ts=at(8), endpoint="token_update", user_id=None, access_token="z")]
    table = by_id(ingest.merge_provider_tokens(t, requests(spark, reqs)).tables.provider_tokens, "user_id")
    assert table[1]["provider_user_id"] is None and table[1]["access_token"] == "a2"
    assert table[1]["expires_at"] == at(3606) and table[1]["created_at"] == at(-100)
    assert table[1]["updated_at"] == at(6)
    assert table[2] == stored[1]
    assert table[3]["created_at"] == at(7) and table[3]["expires_at"] == at(17)
    assert set(table) == {1, 2, 3}


def test_replace_sessions(spark):
    t = tables(spark, users=[user(1, "Ada ")],
               sessions=[session(1, "FIRST", owner=1), session(2, "BUSYY", owner=1)],
               participants=[dict(participant_id=1, session_id=2, user_id=1, joined_at=at(-9), role="Host")])
    # Made-up owner credentials for the test.
    rows = [dict(request_id=1, ts=at(1), session_code="first", session_name="Fresh", owner_username="ada",
                 password_hash="h"),
            dict(request_id=2, ts=at(2), session_code="BUSYY", session_name="Fresh", owner_username="ada",
                 password_hash="h"),
            dict(request_id=3, ts=at(3), session_code="NEWCO", session_name="Other", owner_username="other",
                 password_hash="h"),
            dict(request_id=4, ts=at(4), session_code="NEWCO", session_name="Again", owner_username="Other ",
                 password_hash="h")]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, session_code string, session_name string, "
                                     "owner_username string, password_hash string")
    applied = ingest.replace_sessions(t, df)
    got = by_id(applied.outcomes)
    assert {k: v["outcome"] for k, v in got.items()} == {1: "replaced", 2: "has_dependents", 3: "created",
                                                          4: "replaced"}
    assert got[1]["owner_user_id"] == 1 and got[3]["owner_user_id"] == got[4]["owner_user_id"] == 2
    sessions = {r.session_code: r for r in applied.tables.sessions.collect()}
    assert sorted(sessions) == ["BUSYY", "FIRST", "NEWCO"]
    assert sessions["FIRST"].session_id == 3 and sessions["NEWCO"].session_name == "Again"
    assert sessions["BUSYY"].session_id == 2
    assert applied.tables.users.count() == 2


def sequential_sessions(stored_codes: set[str], users: dict[int, str], reqs: list[dict], assigned: dict[int, str]):
    used = set(stored_codes)
    out = {}
    for r in sorted(reqs, key=lambda r: (r["ts"], r["request_id"])):
        rid, code = r["request_id"], r["session_code"]
        if r["user_id"] not in users:
            out[rid] = ("not_logged_in", None)
            continue
        if code is None:
            got = assigned.get(rid)
            out[rid] = ("created", got) if got else ("code_exhausted", None)
            continue
        norm = code.strip().upper()
        if len(norm) != 5 or not all("A" <= ch <= "Z" for ch in norm):
            out[rid] = ("bad_code", None)
        elif norm in used:
            out[rid] = ("code_in_use", None)
        else:
            used.add(norm)
            out[rid] = ("created", norm)
    return out


def test_create_sessions_equals_sequential(spark):
    rng = random.Random(5)
    users = {1: "ana", 2: "bo", 3: "cy"}
    stored = {"AAAAA", "BBBBB"}
    t = tables(spark, users=[user(k, v) for k, v in users.items()],
               sessions=[session(i + 1, c, "Ended") for i, c in enumerate(sorted(stored))])
    codes = ["aaaaa", " CCCCC", "ccccc ", "DDDDD", "dd1dd", "", None, None, "EEEE", "\tEEEEE"]
    reqs = [dict(request_id=i, ts=at(rng.randint(0, 12)), endpoint="create_session", user_id=rng.choice([1, 2, 3, 4, None]),
                 session_code=rng.choice(codes), session_name=rng.choice([None, "", " x "])) for i in range(1, 60)]
    applied = ingest.create_sessions(t, requests(spark, reqs))
    got = by_id(applied.outcomes)
    assigned = {rid: v["session_code"] for rid, v in got.items()
                if v["outcome"] == "created" and next(r for r in reqs if r["request_id"] == rid)["session_code"] is None}
    named = {r["session_code"].strip().upper() for r in reqs if r["session_code"] is not None}
    assert not set(assigned.values()) & (named | stored)
    assert len(set(assigned.values())) == len(assigned)
    expected = sequential_sessions(stored, users, reqs, assigned)
    assert {k: (v["outcome"], v["session_code"]) for k, v in got.items()} == expected
    created = sorted((r["ts"], r["request_id"]) for r in reqs if got[r["request_id"]]["outcome"] == "created")
    assert [got[rid]["session_id"] for _, rid in created] == list(range(3, 3 + len(created)))
