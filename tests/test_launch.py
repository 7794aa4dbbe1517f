"""Jobs started from options, with players and clubs in unrelated folders, and what their files hold."""

from __future__ import annotations

import os

import numpy as np
import pytest
from recallspark.launch import launch
from recallspark.operators.index import exact_knn

DIM = 4


def export(root):
    """Made-up player and club files: numeric players, clubs with spaces and other letters in their IDs, faulty lines."""
    rng = np.random.default_rng(8)
    vectors = {}

    def lines(ids):
        for ident in ids:
            vectors[ident] = rng.normal(size=DIM).round(3)
            yield ",".join([ident, *map(str, vectors[ident])])

    files = {
        "in/players of may/part-9-x.csv": lines(f"00{i}" for i in range(9)),
        "in/players of may/part-10-x.csv": [*lines(f"{i}.0" for i in range(20, 25)), "npc,1,2,3,4", "7,1"],
        "in/players of may/old/part-1-x.csv": lines(["666"]),
        "elsewhere/part-0.csv": lines([" é club", "é club", "É club ", "0107", *map(str, range(30, 60))]),
    }
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as file:
            file.write("\n".join(text) + "\n")
    return vectors


def csv_sizes(folder):
    return [os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names if name.endswith(".csv")]


def test_by_file_job_from_options(spark, scratch):
    vectors = export(scratch)
    options = ["--nlist=6", "--nprobe=6", "--k_vectors=5", f"--dim={DIM}", "--file_max_num=7", f"--report={scratch}/report"]
    where = [f"--data_input={scratch}/in/players of may,{scratch}/elsewhere", f"--data_output={scratch}/out"]
    run = launch(spark, ["by-file", *where, *options])
    got = {}
    for row in run.neighbors.orderBy("ranking").collect():
        got.setdefault((row.batch, row.roleid), []).append((row.clubid, round(row.distance, 4)))
    clubs = [" é club", "é club", "É club ", "0107", *map(str, range(30, 60))]
    players = [(1, f"{i}.0") for i in range(20, 25)] + [(2, f"00{i}") for i in range(9)]
    assert len(got) == len(players)
    for batch, player in players:
        apart = sorted((round(float(((vectors[player] - vectors[club]) ** 2).sum()), 4), club) for club in clubs)
        assert got[batch, str(int(float(player)))] == [(club, distance) for distance, club in apart[:5]]
    assert run.centroids.count() == 6 and min(csv_sizes(f"{scratch}/out")) > 0
    assert spark.read.parquet(run.quarantine_path).count() == 2


def test_exhaustive_search_in_cells_gives_the_same_rows(spark, monkeypatch):
    """Made-up items with many ties; with cells, most items are not scored."""
    from recallspark.operators import index

    rng = np.random.default_rng(2)
    points = rng.integers(-2, 3, (900, 3)) + rng.integers(0, 9, (900, 1)) * 20
    items = spark.createDataFrame([(i, row.astype(float).tolist()) for i, row in enumerate(points)], "id long, vector array<float>")
    queries = items.where("id % 7 = 0").repartition(3)
    for k, ties in ((1, True), (20, False), (20, True), (1000, False)):
        rows = []
        for fewest in (10_000, 100):
            monkeypatch.setattr(index, "FEWEST_IN_CELLS", fewest)
            rows.append(sorted(exact_knn(queries, items, "id", "id", k, with_ties=ties, dim=3).collect()))
        assert rows[0] == rows[1] and rows[0]


