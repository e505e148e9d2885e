"""Column expressions: codes, durations, rounding and clock labels."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from encore.functions.text import code_key, fold_name, normalize_code, sanitize_code
from encore.operators.lookups import queued_between


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_and_sanitize(spark):
    raw = ["  abcde ", "\tAbCdE\n", "ab cd", "", "a1b2c3d4e5f", "ÅBCDEF"]
    assert one_column(spark, raw, normalize_code) == ["ABCDE", "ABCDE", "AB CD", "", "A1B2C3D4E5F", "ÅBCDEF"]
    assert one_column(spark, raw, sanitize_code) == ["ABCDE", "ABCDE", "ABCD", "", "ABCDE", "BCDEF"]
    assert one_column(spark, ["abcde  ", " abcde"], code_key) == ["ABCDE", " ABCDE"]
    assert one_column(spark, ["Kendrick ", "kendrick", " Kendrick"], fold_name) == ["kendrick", "kendrick",
                                                                                      " kendrick"]


def test_queued_between_bounds(spark):
    stamps = [datetime(2026, 5, 31, 23, 59, 59, 999000), datetime(2026, 6, 1), datetime(2026, 6, 30, 23, 59, 59, 999000),
              datetime(2026, 7, 1)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id int, queued_at timestamp")
    assert sorted(r.id for r in queued_between(df, "2026-06-01", "2026-06-30").collect()) == [1, 2]
    assert sorted(r.id for r in queued_between(df, None, "2026-06-30").collect()) == [0, 1, 2]
    assert sorted(r.id for r in queued_between(df, "2026-06-01", "").collect()) == [1, 2, 3]
