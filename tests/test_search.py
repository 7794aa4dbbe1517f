"""The k-nearest-neighbour joins on a hand-checked example, under every physical plan."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from recallspark.operators import knn
from recallspark.operators.cells import CentroidSet, assign_cells, probe_cells
from recallspark.operators.index import IvfIndex, exact_knn
from recallspark.plans.reports import check_same_distances

ITEMS = [(10, [0.0, 0.0]), (11, [1.0, 0.0]), (12, [0.0, 1.0]), (13, [10.0, 10.0]), (14, [11.0, 10.0]), (15, [10.0, 11.0])]
QUERIES = [(1, [0.0, 0.0]), (2, [10.0, 12.0]), (3, [5.0, 5.5])]
CENTRES = CentroidSet(cells=np.array([0, 1]), matrix=np.array([[0.0, 0.0], [10.0, 10.0]]))

EXACT = {
    1: [(10, 0.0), (11, 1.0), (12, 1.0), (13, 200.0)],
    2: [(15, 1.0), (13, 4.0), (14, 5.0), (12, 221.0)],
    3: [(12, 45.25), (13, 45.25), (11, 46.25), (10, 55.25)],
}
IVF_ONE_PROBE = {
    1: [(10, 0.0), (11, 1.0), (12, 1.0)],
    2: [(15, 1.0), (13, 4.0), (14, 5.0)],
    3: [(13, 45.25), (15, 55.25), (14, 56.25)],
}
PLANS = ["broadcast", "sql", "partitioned"]


def frame(spark, rows, name):
    return spark.createDataFrame(rows, f"{name} bigint, vector array<float>")


def blocks(df):
    out = {}
    for r in df.orderBy("query_id", "ranking").collect():
        out.setdefault(r["query_id"], []).append((r["item_id"], r["distance"], r["ranking"]))
    return out


def as_expected(expected):
    return {q: [(i, d, rank) for rank, (i, d) in enumerate(v)] for q, v in expected.items()}


@pytest.fixture()
def small_blocks(monkeypatch):
    # Force many cogroup groups per cell in the partitioned plan.
    monkeypatch.setattr(knn, "ITEM_BLOCK_ROWS", 2)
    monkeypatch.setattr(knn, "QUERY_BLOCK_ROWS", 1)


@pytest.mark.parametrize("plan", PLANS)
def test_exact_search(spark, plan, small_blocks):
    res = exact_knn(frame(spark, QUERIES, "qid"), frame(spark, ITEMS, "iid"), "qid", "iid", 4, plan=plan, dim=2)
    assert blocks(res) == as_expected(EXACT)


@pytest.mark.parametrize("plan", PLANS)
def test_ivf_search_one_probe(spark, plan, small_blocks):
    index = IvfIndex.build(frame(spark, ITEMS, "iid"), CENTRES, "iid")
    res = index.search(frame(spark, QUERIES, "qid"), "qid", k=4, nprobe=1, plan=plan)
    assert blocks(res) == as_expected(IVF_ONE_PROBE)


@pytest.mark.parametrize("plan", PLANS)
def test_padding_adds_empty_ranks(spark, plan, small_blocks):
    index = IvfIndex.build(frame(spark, ITEMS, "iid"), CENTRES, "iid")
    res = index.search(frame(spark, QUERIES, "qid"), "qid", k=4, nprobe=1, pad=True, plan=plan)
    want = as_expected(IVF_ONE_PROBE)
    for q in want:
        want[q].append((None, None, 3))
    assert blocks(res) == want


@pytest.mark.parametrize("plan", PLANS)
def test_all_probes_equal_exact(spark, plan):
    index = IvfIndex.build(frame(spark, ITEMS, "iid"), CENTRES, "iid")
    res = index.search(frame(spark, QUERIES, "qid"), "qid", k=4, nprobe=5, plan=plan)
    assert blocks(res) == as_expected(EXACT)


@pytest.mark.parametrize("plan", PLANS)
def test_repeated_queries_and_items_count_separately(spark, plan, small_blocks):
    queries = frame(spark, QUERIES + [QUERIES[0]], "qid")
    items = frame(spark, ITEMS + [ITEMS[0]], "iid")
    res = exact_knn(queries, items, "qid", "iid", 2, plan=plan, dim=2)
    rows = sorted((r["query_id"], r["item_id"], r["ranking"], r["distance"]) for r in res.collect())
    # Query 1 appears twice: two blocks, each with both copies of item 10 at distance 0.
    assert rows.count((1, 10, 0, 0.0)) == 2
    assert rows.count((1, 10, 1, 0.0)) == 2
    assert len(rows) == 8


@pytest.mark.parametrize("plan", PLANS)
def test_self_join_finds_itself(spark, plan):
    items = frame(spark, ITEMS, "iid")
    res = exact_knn(items, items, "iid", "iid", 1, plan=plan, dim=2).collect()
    assert sorted((r["query_id"], r["item_id"], r["distance"]) for r in res) == [(i, i, 0.0) for i, _ in ITEMS]


@pytest.mark.parametrize("plan", PLANS)
def test_no_queries_gives_empty_result(spark, plan):
    empty = spark.createDataFrame([], "qid bigint, vector array<float>")
    res = exact_knn(empty, frame(spark, ITEMS, "iid"), "qid", "iid", 3, plan=plan, dim=2)
    assert res.count() == 0
    assert res.columns == ["query_id", "item_id", "ranking", "distance"]


def test_with_ties_keeps_every_tied_item(spark):
    res = exact_knn(frame(spark, QUERIES, "qid"), frame(spark, ITEMS, "iid"), "qid", "iid", 2, with_ties=True, dim=2)
    got = sorted((r["query_id"], r["item_id"]) for r in res.collect())
    # Query 1: 10 at 0, then 11 and 12 tied at 1; query 3: 12 and 13 tied first.
    assert [i for q, i in got if q == 1] == [10, 11, 12]
    assert [i for q, i in got if q == 3] == [12, 13]


def test_assignment_and_probes_break_ties_to_lower_cell(spark):
    # Cell 2 copies cell 0: it never wins and always follows it in probe order.
    centres = CentroidSet(cells=np.array([0, 1, 2]), matrix=np.array([[0.0, 0.0], [10.0, 10.0], [0.0, 0.0]]))
    cells = {r["iid"]: r["cell"] for r in assign_cells(frame(spark, ITEMS, "iid"), centres).collect()}
    assert cells == {10: 0, 11: 0, 12: 0, 13: 1, 14: 1, 15: 1}
    probes = probe_cells(frame(spark, QUERIES[:1], "qid"), centres, 3).orderBy("probe").collect()
    assert [r["cell"] for r in probes] == [0, 2, 1]


def test_a_forced_broadcast_is_refused_before_rows_are_collected(spark, monkeypatch):
    monkeypatch.setattr(knn, "collect_lists", lambda *a, **b: pytest.fail("collected"))
    items = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(10)], "item_id long, vector array<float>")
    queries = items.withColumnRenamed("item_id", "query_id")
    with pytest.raises(ValueError, match="broadcast limit"):
        knn.knn_search(queries, items, k=1, plan="broadcast", broadcast_bytes=50, dim=2)


def test_tasks_search_few_queries_at_a_time():
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(2 * knn.QUERIES_AT_ONCE + 1))], names=["id"])
    slices = list(knn._slices(iter([batch, batch.slice(0, 0)])))
    assert [s.num_rows for s in slices] == [knn.QUERIES_AT_ONCE, knn.QUERIES_AT_ONCE, 1]
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))


@pytest.mark.parametrize("look", [3, 100])
def test_groups_send_on_only_what_can_be_among_the_nearest(spark, small_blocks, monkeypatch, look):
    monkeypatch.setattr(knn, "FIRST_LOOK_ROWS", look)
    finish, sent = knn._finish, []

    def counted(parts, *args):
        sent.append(parts.count())
        return finish(parts, *args)

    monkeypatch.setattr(knn, "_finish", counted)
    index = IvfIndex.build(frame(spark, ITEMS, "iid"), CENTRES, "iid")
    found = index.search(frame(spark, QUERIES, "qid"), "qid", k=1, nprobe=2, plan="partitioned")
    assert blocks(found) == {1: [(10, 0.0, 0)], 2: [(15, 1.0, 0)], 3: [(12, 45.25, 0)]}
    # Query 3 has two items at the same distance; each of the four blocks has items.
    assert look == 3 or sent == [4]


def test_other_distances_are_noticed(spark):
    found = spark.createDataFrame([(1, 0, 0.5), (1, 0, 0.5), (2, 0, 1.0)], "query_id int, ranking int, distance double")
    check_same_distances(found, found)
    for wrong in (found.distinct(), found.withColumn("distance", found.distance + found.query_id - 1)):
        with pytest.raises(RuntimeError, match="differs"):
            check_same_distances(wrong, found)
