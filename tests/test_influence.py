"""Scores of users from votes against a plain matrix version."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from encore.operators.influence import taste_makers
from encore.plans import reports
from encore.sources.tables import load_tables
from tests.helpers import item, tables, vote


def scores_by_matrix(votes: set[tuple], items: dict) -> dict:
    """user -> (votes received, score), by solving the equations of all scores at once."""
    links = [(voter, items[i]) for _, i, voter in votes if i in items and items[i] != voter]
    users = sorted({u for link in links for u in link})
    place = {u: k for k, u in enumerate(users)}
    m = np.zeros((len(users), len(users)))
    for voter, user in links:
        m[place[user], place[voter]] += 1
    received, cast = m.sum(1), m.sum(0)
    m = np.where(cast > 0, m / np.maximum(cast, 1), 1 / max(1, len(users)))
    score = np.linalg.solve(np.eye(len(users)) - 0.85 * m, np.full(len(users), 0.15 / max(1, len(users))))
    return {u: (received[k], score[k]) for u, k in place.items()}


def check(found, t) -> None:
    votes = {(r["vote_id"], r["queue_item_id"], r["user_id"]) for r in t.votes.collect()}
    expected = scores_by_matrix(votes, {r["queue_item_id"]: r["added_by_user_id"] for r in t.queue_items.collect()})
    rows = found.collect()
    assert len(rows) == len(expected)
    for r in rows:
        received, score = expected[r["user_id"]]
        assert r["votes_received"] == received and abs(r["score"] - score) <= 1e-4 * score


def test_scores_equal_the_solved_equations(spark, sf001, odd):
    for folder in (sf001, odd):
        check(reports.taste_makers(spark, folder), load_tables(spark, folder))


def test_scores_of_few_users(spark):
    out = tempfile.mkdtemp(prefix="run-")
    # 2 and 3 vote for songs of 1, 3 for one of 2, 1 only for the own song; one vote is for an item that isn't stored.
    few = tables(spark, queue_items=[item(1, 1, 1, 1, by=1), item(2, 1, 1, 2, by=2)],
                 votes=[vote(1, 1, 2), vote(2, 1, 3), vote(3, 2, 3), vote(4, 1, 1), vote(5, 9, 3)])
    check(taste_makers(few, f"{out}/few"), few)
    assert taste_makers(tables(spark), f"{out}/none").count() == 0


def test_only_scores_that_moved_are_handed_on_again(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-") + "/scores"
    taste_makers(load_tables(spark, sf001), out, tolerance=0.01)
    steps = spark.read.option("basePath", out).parquet(f"{out}/step=*")
    n_steps, voters, passed = steps.agg(F.count_distinct("step"), F.count("handed"), F.count("change")).first()
    assert n_steps > 10 and passed < voters / 2
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()  # the links kept for the steps are let go
