"""Lookup rows for players, and the refresh of stored neighbours."""

from __future__ import annotations

import os
from recallspark.operators.index import with_nearest


def test_rows_get_their_nearest_clubs_in_place(spark):
    rows = spark.createDataFrame([("a", [0.0, 0.0]), ("a", [0.0, 0.0]), ("b", [3.0, 0.0])], "roleid string, vector array<float>")
    clubs = spark.createDataFrame([(1, [0.0, 1.0]), (2, [2.0, 0.0]), (3, [9.0, 9.0])], "clubid long, vector array<float>")
    near = [(1.0, 1), (4.0, 2)], [(1.0, 2), (10.0, 1)]
    for size in (1 << 20, 1):  # the second is too small for the clubs
        found = with_nearest(rows, clubs, "clubid", 2, broadcast_bytes=size, dim=2)
        assert sorted((r.roleid, [tuple(c) for c in r.near]) for r in found.collect()) == [("a", near[0]), ("a", near[0]), ("b", near[1])]
    assert [r.near for r in with_nearest(rows, clubs.limit(0), "clubid", 2, dim=2).collect()] == [[]] * 3


def test_rows_are_not_shuffled_for_their_nearest_clubs(spark):
    rows = spark.range(64).selectExpr("id", "array_repeat(float(1), 64) as vector")
    clubs = spark.createDataFrame([(1, [1.0] * 64)], "clubid long, vector array<float>")
    plan = with_nearest(rows, clubs, "clubid", 2)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Window" not in plan
