"""Ranks over range partitions against sorting in Python."""

from __future__ import annotations

import random

from boldframe.operators.ranking import with_ranks


def test_ranks_follow_the_order_over_many_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *"abcdeéÄz"]), rng.randint(0, 99), i) for i in range(2000)]
    table = spark.createDataFrame(rows, "part string, at int, own int").repartition(13)
    found = with_ranks(table, table["part"].asc_nulls_last(), table["at"].desc(), "own").collect()
    expected = sorted(rows, key=lambda row: (row[0] is None, (row[0] or "").encode(), -row[1], row[2]))
    assert [(r.part, r.at, r.own) for r in sorted(found, key=lambda r: r.rank)] == expected
    assert sorted(r.rank for r in found) == list(range(1, 2001))


def test_no_rows_have_no_ranks(spark):
    assert with_ranks(spark.createDataFrame([], "a int"), "a").count() == 0
