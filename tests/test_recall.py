"""Recall counted inside the search agrees with a plain count, whatever the plan, also with many tied rows."""

from __future__ import annotations

import os

import numpy as np
from recallspark.operators.cells import CentroidSet
from recallspark.plans import reports
from recallspark.plans.reports import recall_by_nprobe

NPROBES = (1, 3, 8, 40)


def _vectors(spark, rows):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id long, vector array<float>")


def _plain(queries, items, centres, k):
    """Mean and minimum recall for each number of cells, from full distance matrices."""

    def apart(a, b):
        return ((a[:, None].astype(float) - b[None].astype(float)) ** 2).sum(-1)

    cell, order = apart(items, centres).argmin(1), apart(queries, centres).argsort(1, kind="stable")
    distance, most = apart(queries, items), min(k, len(items))
    near = distance <= np.sort(distance, 1)[:, [most - 1]]
    out = {}
    for p in {min(p, len(centres)) for p in NPROBES}:
        probed = (cell[None, :, None] == order[:, None, :p]).any(-1)
        share = np.minimum((near & probed).sum(1), most) / most
        out[p] = (len(queries), round(share.mean(), 9), round(share.min(), 9))
    return out


def test_recall_with_ties_and_skipped_cells(spark):
    random = np.random.default_rng(3)
    centres = random.integers(-40, 40, (9, 6)).astype(float)
    items = (centres[random.integers(0, 8, 400)] + random.integers(-2, 3, (400, 6))).astype(np.float32)
    queries = (centres[random.integers(0, 9, 90)] + random.integers(-3, 4, (90, 6))).astype(np.float32)
    items[:60], queries[:30] = 0, 0  # made-up accounts without a vector of their own
    cells = CentroidSet(np.arange(9), centres)
    for k in (7, 500):
        expected = _plain(queries, items, centres, k)
        for limit in (1 << 20, 1):
            rows = recall_by_nprobe(
                _vectors(spark, queries), _vectors(spark, items), cells, k, NPROBES, "id", "id", broadcast_bytes=limit
            ).collect()
            assert {r[0]: (r[1], round(r[2], 9), round(r[3], 9)) for r in rows} == expected, (k, limit)


def test_several_indexes_share_one_search(spark, monkeypatch):
    random = np.random.default_rng(8)
    items, queries = random.normal(size=(300, 6)).astype(np.float32), random.normal(size=(50, 6)).astype(np.float32)
    indexes = [(CentroidSet(np.arange(n), random.normal(size=(n, 6))), probes) for n, probes in ((4, 1), (12, 3))]
    count, searches = reports.count_probe_hits, []
    monkeypatch.setattr(reports, "count_probe_hits", lambda *args: searches.append(1) or count(*args))
    for limit, expected in ((1 << 20, 1), (1, 0)):
        searches.clear()
        found = reports.recall_by_index(_vectors(spark, queries), _vectors(spark, items), indexes, 7, "id", "id", broadcast_bytes=limit)
        rows = {r.nlist: (r.players, round(r.mean_recall, 9), round(r.min_recall, 9)) for r in found.collect()}
        assert len(searches) == expected
        for centres, probes in indexes:
            alone = recall_by_nprobe(_vectors(spark, queries), _vectors(spark, items), centres, 7, (probes,), "id", "id").first()
            assert rows[len(centres)] == (alone.players, round(alone.mean_recall, 9), round(alone.min_recall, 9))
