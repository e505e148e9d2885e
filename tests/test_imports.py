"""Bulk imports against a model that takes one row after another."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from encore.operators.imports import _key
from encore.plans import transforms
from encore.sources.schemas import (FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED, ROLES, SESSION_STATUSES,
                                    TABLE_SCHEMAS)
from encore.sources.tables import load_tables

DEFAULTS = {"is_explicit": False, "vote_type": "up", "vote_value": 1}
TIMES = ("created_at", "joined_at", "queued_at", "updated_at")


def in_domain(table: str, r: dict) -> bool:
    def after(a: str, b: str) -> bool:
        return r[a] is None or r[b] is None or r[a] >= r[b]

    if table == "songs":
        return r["duration_seconds"] > 0
    if table == "sessions":
        return (r["status"] in SESSION_STATUSES and bool(re.fullmatch("[A-Z]{5}", r["session_code"]))
                and after("ended_at", "started_at"))
    if table == "participants":
        return r["role"] in ROLES and after("left_at", "joined_at")
    return table != "queue_items" or after("ended_at", "started_at")


def test_bulk_load_equals_one_row_after_another(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/import_rows.parquet").orderBy("import_id").collect()
    t = load_tables(spark, sf001)
    ids = {n: {r[0] for r in t.stored(n).select(PRIMARY_KEYS[n]).collect()} for n in TABLE_SCHEMAS}

    def key_of(table: str, r: dict) -> tuple | None:
        values = tuple(r[c].rstrip(" ").lower() if c == "username" else r[c] for c in _key(table))
        return None if None in values else values

    keys = {n: {key_of(n, r.asDict()) for r in t.stored(n).select(*_key(n)).collect()} for n in TABLE_SCHEMAS}
    top = {n: max(i, default=0) for n, i in ids.items()}
    expected = {}
    for row in rows:
        r, table = row.asDict(), row["table_name"]
        if table not in TABLE_SCHEMAS:
            expected[row["import_id"]] = ("unknown_table", None)
            continue
        for c in TABLE_SCHEMAS[table].fieldNames():
            if r.get(c) is None:
                r[c] = DEFAULTS.get(c, transforms.SNAPSHOT_AS_OF if c in TIMES else None)
        given = table == "provider_tokens"
        if any(r[c] is None for c in REQUIRED[table] if given or c != PRIMARY_KEYS[table]):
            outcome = "required"
        elif any(r[c] is not None and len(r[c]) > n for c, n in LENGTH_LIMITS[table].items()):
            outcome = "length"
        elif not in_domain(table, r):
            outcome = "domain"
        elif any(r[c] is not None and r[c] not in ids[p] for n, c, p, _ in FOREIGN_KEYS if n == table):
            outcome = "reference"
        elif key_of(table, r) is not None and key_of(table, r) in keys[table]:
            outcome = "duplicate"
        else:
            outcome = "loaded"
            keys[table].add(key_of(table, r))
            top[table] += 1
        expected[row["import_id"]] = (outcome, (r["user_id"] if given else top[table]) if outcome == "loaded" else None)
    found = transforms.bulk_load(spark, sf001).collect()
    assert {r["import_id"]: (r["outcome"], r["new_id"]) for r in found} == expected and len(found) == len(rows)
    assert len(Counter(o for o, _ in expected.values())) >= 5
    whole = {n for n in TABLE_SCHEMAS if all(r["outcome"] == "loaded" for r in found if r["table_name"] == n)}
    assert all(r["batch_ok"] == (r["table_name"] in whole) for r in found)


def test_status_filter_reaches_the_scan(spark, sf001):
    items = load_tables(spark, sf001).where("queue_items", F.col("status") == "Queued")
    assert "EqualTo(status,Queued)" in items._jdf.queryExecution().executedPlan().toString()
