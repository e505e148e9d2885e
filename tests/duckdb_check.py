"""Compare a Spark result with DuckDB SQL run over the raw Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "encore" / "plans" / "sql"
TABLES = ["users", "logins", "provider_tokens", "artists", "songs", "sessions", "participants", "queue_items",
          "votes", "api_requests", "search_responses"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, decimal.Decimal):
        return (2, f"{v:.2f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, round(v, 3))
    if isinstance(v, int):
        return (4, v)
    if isinstance(v, dt.datetime):
        return (5, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def _close(a: tuple, b: tuple) -> bool:
    for (ka, va), (kb, vb) in zip(a, b):
        if isinstance(va, float) and isinstance(vb, float):
            if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=2e-3):
                return False
        elif (ka, va) != (kb, vb):
            return False
    return True


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duck(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    n_got, n_exp = normalized(got), normalized(expected)
    assert len(n_got) == len(n_exp), f"{len(n_got)} rows != {len(n_exp)} expected"
    diff = [(a, b) for a, b in zip(n_got, n_exp) if not _close(a, b)]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
