"""Key checks on small made-up tables."""

from __future__ import annotations

from encore.operators.quality import check_unique
from tests.helpers import tables, vote


def test_unique_checks_take_more_tasks_for_more_rows(spark):
    votes = [vote(i, i, 1) for i in range(100)]
    # A copy, another row with the id of a stored one, a second vote by the same user, and two without an id.
    votes += [vote(1, 1, 1), vote(2, 200, 1), vote(300, 3, 1), vote(None, 301, 1), vote(None, 302, 1)]
    found = check_unique(tables(spark, votes=votes), rows_in_task=10)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("votes", "pk_votes", "2", 2), ("votes", "uq_votes_item_user", "3|1", 2)]
    assert found.rdd.getNumPartitions() >= 2 * len(votes) // 10
