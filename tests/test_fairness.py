"""How the audit of the play order is spread over tasks; its rows are compared with SQL in test_oracles."""

from __future__ import annotations

from encore.operators.fairness import play_order_audit
from encore.sources.tables import load_tables


def test_tasks_of_the_audit_grow_with_the_rows(spark, sf001):
    t = load_tables(spark, sf001)
    rows = t.stored("queue_items").count() + t.stored("votes").count()
    audit = play_order_audit(t, rows_in_task=rows // 9)
    assert audit.rdd.getNumPartitions() > 8 > int(spark.conf.get("spark.sql.shuffle.partitions"))
