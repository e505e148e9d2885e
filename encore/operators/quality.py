"""Data-quality jobs: the table constraints re-expressed as violation reports, and vote loading.

Parquet does not enforce keys, so each constraint becomes a job that lists violating rows as
(table_name, constraint_name, row_key ...) records. All checks run over distinct rows: an exact
repeat is one row, not a key violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import fold_name, is_code
from encore.sources.schemas import (FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED, ROLES, SESSION_STATUSES,
                                    TABLE_SCHEMAS, UNIQUE_KEYS)
from encore.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_key(name: str) -> F.Column:
    return F.col(PRIMARY_KEYS[name]).cast("string")


def check_required(t: Tables) -> DataFrame:
    """NOT NULL and text-length violations, one pass per table: table_name, constraint_name, row_key."""
    frames = []
    for name, df in t.items():
        rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[name]]
        rules += [F.when(F.length(c) > limit, F.lit(f"length:{c}")) for c, limit in LENGTH_LIMITS[name].items()]
        broken = F.filter(F.array(*rules), lambda x: x.isNotNull())
        frames.append(df.select(F.lit(name).alias("table_name"), F.explode(broken).alias("constraint_name"),
                              _row_key(name).alias("row_key")))
    return _union(frames).distinct()


def _key_text(columns: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def check_unique(t: Tables, rows_in_task: int = 500_000) -> DataFrame:
    """Key values held by two or more distinct rows: table_name, constraint_name, key_value, row_count.

    Hardly any row or key repeats, so nothing is summed up before a shuffle. Rows are dealt out by their content, then
    keys by their value, into as many tasks as it takes for ``rows_in_task`` rows each.
    """
    tables = dict(t.items())
    sizes = _union([df.agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()])
    tasks = {name: 1 + n // rows_in_task for name, n in sizes.collect()}
    distinct = {name: df.repartition(tasks[name], *df.columns).distinct() for name, df in tables.items()}
    checks = [(name, f"pk_{name}", [PRIMARY_KEYS[name]], {}) for name in TABLE_SCHEMAS]
    checks += [(table, constraint, cols, {"username": fold_name("username")} if constraint == "uq_users_username"
                else {}) for constraint, (table, cols) in UNIQUE_KEYS.items()]
    frames = []
    for table, constraint, cols, folded in checks:
        df = distinct[table].select(*[folded.get(c, F.col(c)).alias(c) for c in cols])
        df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).repartition(tasks[table], *cols)
        frames.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
                      .where(F.col("row_count") > 1)
                      .select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                              _key_text(cols).alias("key_value"), "row_count"))
    return _union(frames)


def check_foreign_keys(t: Tables) -> DataFrame:
    """References that find no row: table_name, constraint_name, row_key, missing_value."""
    tables = dict(t.items())
    frames = []
    for table, column, parent, parent_column in FOREIGN_KEYS:
        child = tables[table].where(F.col(column).isNotNull()).select(
            _row_key(table).alias("row_key"), F.col(column).alias("missing_value"))
        keys = tables[parent].select(F.col(parent_column).alias("missing_value"))
        frames.append(child.join(keys, "missing_value", "left_anti")
                      .groupBy("row_key").agg(F.min("missing_value").alias("missing_value"))
                      .select(F.lit(table).alias("table_name"), F.lit(f"fk_{table}_{column}").alias("constraint_name"),
                              "row_key", F.col("missing_value").cast("long")))
    return _union(frames)


def domain_checks() -> list[tuple[str, str, F.Column]]:
    """Table, constraint name and condition of each value check."""
    return [
        ("songs", "ck_songs_duration", F.col("duration_seconds") > 0),
        ("sessions", "ck_sessions_status", F.col("status").isin(SESSION_STATUSES)),
        ("sessions", "ck_sessions_code", is_code("session_code")),
        ("participants", "ck_participants_role", F.col("role").isin(ROLES)),
        ("sessions", "ck_sessions_end", F.col("ended_at") >= F.col("started_at")),
        ("participants", "ck_participants_end", F.col("left_at") >= F.col("joined_at")),
        ("queue_items", "ck_queue_items_end", F.col("ended_at") >= F.col("started_at")),
    ]


def check_domains(t: Tables) -> DataFrame:
    """The seven value checks; only a check that is FALSE is a violation (NULL passes)."""
    checks = domain_checks()
    tables = dict(t.items())
    frames = []
    for table in dict.fromkeys(c[0] for c in checks):
        rules = [F.when(~cond, F.lit(name)) for tbl, name, cond in checks if tbl == table]
        broken = F.filter(F.array(*rules), lambda x: x.isNotNull())
        frames.append(tables[table].select(F.lit(table).alias("table_name"), F.explode(broken).alias("constraint_name"),
                              _row_key(table).alias("row_key")))
    return _union(frames).distinct()


VOTE_COLUMNS = ["vote_id", "queue_item_id", "user_id", "vote_type", "vote_value", "created_at"]


def classify_votes(votes: DataFrame, t: Tables) -> DataFrame:
    """Each distinct vote row with its load outcome, the first that applies.

    orphan_item, orphan_user, duplicate_id (another distinct row has the vote_id; all are rejected),
    duplicate_key (an earlier distinct row by (created_at, vote_id) has the same item and user, even
    if that row is rejected itself), else loaded.
    """
    rows = votes.select(*VOTE_COLUMNS).distinct()
    items = t.queue_items.select("queue_item_id").distinct().withColumn("_item_ok", F.lit(True))
    users = t.users.select("user_id").distinct().withColumn("_user_ok", F.lit(True))
    id_counts = rows.groupBy("vote_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    firsts = (rows.groupBy("queue_item_id", "user_id")
              .agg(F.min(F.struct("created_at", "vote_id")).alias("_first")))
    joined = (rows.join(items, "queue_item_id", "left").join(users, "user_id", "left")
              .join(id_counts, "vote_id", "left").join(firsts, ["queue_item_id", "user_id"], "left"))
    later = F.struct("created_at", "vote_id") > F.col("_first")
    outcome = (F.when(F.col("_item_ok").isNull(), F.lit("orphan_item"))
               .when(F.col("_user_ok").isNull(), F.lit("orphan_user"))
               .when(F.col("_id_rows") > 1, F.lit("duplicate_id"))
               .when(F.coalesce(later, F.lit(False)), F.lit("duplicate_key"))
               .otherwise(F.lit("loaded")))
    return joined.select(*VOTE_COLUMNS, outcome.alias("outcome"))


# Defaults filled in for new rows: creation-time columns take the load time; flags take false.
DEFAULT_TIMES = {"users": ["created_at"], "logins": ["created_at"], "provider_tokens": ["created_at", "updated_at"],
                 "artists": ["created_at"], "songs": ["created_at"], "sessions": ["created_at"],
                 "participants": ["joined_at"], "queue_items": ["queued_at"], "votes": ["created_at"]}
DEFAULT_VALUES = {"songs": {"is_explicit": False}, "votes": {"vote_type": "up", "vote_value": 1}}
