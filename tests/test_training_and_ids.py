"""Centre training, ID normalisation and the validation reports."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from recallspark.functions.ids import id_digits, role_num
from recallspark.operators.cells import CentroidSet
from recallspark.operators.training import LloydRounds, train_centroids


def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_role_num_is_exact_and_strict(spark):
    texts = ["7", "007", "7.0", "7.", "7.00", "9007199254740993", "9223372036854775807", "9223372036854775808",
             "0000000000000000000000012", "abc", "-7", " 7", "7.5", "1e3", "npc_7", ""]
    df = spark.createDataFrame([(t,) for t in texts], "roleid string")
    got = {r["roleid"]: (r["n"], r["d"]) for r in df.select(
        "roleid", role_num(F.col("roleid")).alias("n"), id_digits(F.col("roleid")).alias("d")).collect()}
    assert got["7"] == got["007"] == got["7.0"] == got["7."] == got["7.00"] == (7, "7")
    assert got["9007199254740993"] == (9007199254740993, "9007199254740993")
    assert got["9223372036854775807"][0] == 9223372036854775807
    assert got["9223372036854775808"] == (None, "9223372036854775808")
    assert got["0000000000000000000000012"] == (12, "12")
    for bad in ("abc", "-7", " 7", "7.5", "1e3", "npc_7", ""):
        assert got[bad] == (None, None)


def test_training_needs_enough_items(spark):
    items = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0])], "id bigint, vector array<float>")
    with pytest.raises(ValueError, match="nlist"):
        train_centroids(items, 3, id_col="id")


def test_rounds_skip_settled_points_and_stay_exact(spark):
    """Twelve made-up crowds of points, one of them twice as a centre: each round gives the plain means."""
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(12, 8))[rng.integers(0, 12, 3000)] * 4 + rng.normal(size=(3000, 8)) * 0.5).round(3)
    df = spark.createDataFrame([(row.tolist(),) for row in points], "vector array<double>").repartition(5)
    centres = CentroidSet(np.arange(9), points[[0, 0, *range(1, 8)]].copy())
    rounds = LloydRounds(df, float(1 << 30), len(points))
    for _ in range(12):
        nearest = ((points[:, None] - centres.matrix) ** 2).sum(2).argmin(1)
        means, members = rounds.run(centres)
        assert members.tolist() == np.bincount(nearest, minlength=9).tolist()
        for cell in np.flatnonzero(members):
            assert np.allclose(means[cell], points[nearest == cell].mean(0), atol=1e-6)
        centres = CentroidSet(centres.cells, means)
    rounds.close()
    assert rounds.work[0] == 3000 and min(rounds.work) < 300


def test_training_without_items_has_no_centres(spark):
    assert len(train_centroids(spark.createDataFrame([], "id bigint, vector array<float>"), 0).centroids) == 0
