"""IDs and coordinates that plain defaults would change: outer spaces, line breaks, very small and very large numbers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallspark.functions.ids import role_num
from recallspark.operators.training import train_centroids
from recallspark.sources.vector_csv import parse_lines


def test_line_breaks_make_no_number(spark):
    ids = spark.createDataFrame([("7",), ("7\n",), ("7.0\n",), ("7.0",)], "id string")
    assert [r[0] for r in ids.select(role_num(F.col("id"))).collect()] == [7, None, None, 7]
    lines = spark.createDataFrame([("a,1.0,2.0\r",), ("b,1.0,2.0\r\r",)], "line string")
    assert [r.reason for r in parse_lines(lines, dim=2).orderBy("id").collect()].count(None) == 1


@pytest.mark.parametrize("size", [1e-7, 1.0, 1e13])
def test_centres_are_means_at_any_size(spark, size):
    points = np.random.default_rng(4).normal(size=(300, 8)) * size
    items = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "id long, vector array<double>")
    trained = train_centroids(items, 5)
    points = points.astype(np.float32).astype(float)
    nearest = ((points[:, None] - trained.centroids.matrix[None]) ** 2).sum(-1).argmin(1)
    for cell in range(5):
        assert np.abs(points[nearest == cell].mean(0) - trained.centroids.matrix[cell]).max() <= 1e-5 * size
    assert trained.members.sum() == 300


def test_reached_round_limit_fails(spark):
    points = np.random.default_rng(4).normal(size=(300, 8))
    items = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "id long, vector array<double>")
    with pytest.raises(RuntimeError):
        train_centroids(items, 5, max_rounds=1)
