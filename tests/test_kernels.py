"""The NumPy kernels against brute force: exact distances, ranking, ties and padding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recallspark.operators import kernels, knn
from recallspark.operators.kernels import all_pairs_ordered, exact_topk, pad_ranks, pair_distances, topk_over_blocks


def ordered(q, x):
    """Reference distance: position by position, left to right, in double."""
    out = np.zeros((len(q), len(x)))
    for i in range(len(q)):
        for j in range(len(x)):
            s = 0.0
            for a, b in zip(q[i], x[j]):
                s = s + (float(a) - float(b)) * (float(a) - float(b))
            out[i, j] = s
    return out


def brute_topk(q, x, k, tie, with_ties=False):
    d = ordered(q, x)
    rows, cols, dist = [], [], []
    for i in range(len(q)):
        order = sorted(range(len(x)), key=lambda j: (d[i, j], tie[j]))
        kk = min(k, len(x))
        keep = order[:kk]
        if with_ties and kk:
            keep = [j for j in order if d[i, j] <= d[i, order[kk - 1]]]
        for j in keep:
            rows.append(i)
            cols.append(j)
            dist.append(d[i, j])
    return np.array(rows, dtype=np.int64), np.array(cols, dtype=np.int64), np.array(dist)


def clustered(rng, n, dim, dup=0):
    """Float32 points around a few centres, with some exact repeats."""
    centres = rng.normal(size=(3, dim)) * 2
    pts = centres[rng.integers(0, 3, n)] + rng.normal(size=(n, dim)) * 0.05
    pts = pts.astype(np.float32).astype(np.float64)
    if dup and n > 1:
        pts[-dup:] = pts[:dup]
    return pts


def test_exact_topk_matches_brute_force_with_ties_and_repeats():
    rng = np.random.default_rng(1)
    q = clustered(rng, 37, 8)
    x = clustered(rng, 150, 8, dup=20)
    tie = rng.permutation(len(x))
    for k in (1, 5, 40, 150, 200):
        for with_ties in (False, True):
            got = exact_topk(q, x, k, tie=tie, with_ties=with_ties)
            want = brute_topk(q, x, k, tie, with_ties)
            for a, b in zip(got, want):
                assert np.array_equal(a, b)


def test_tiling_does_not_change_the_answer(monkeypatch):
    rng = np.random.default_rng(2)
    q = clustered(rng, 50, 16)
    x = clustered(rng, 300, 16, dup=30)
    tie = np.arange(len(x))
    whole = exact_topk(q, x, 25, tie=tie)
    monkeypatch.setattr(kernels, "X_TILE", 37)
    monkeypatch.setattr(kernels, "Q_TILE", 7)
    tiled = exact_topk(q, x, 25, tie=tie)
    for a, b in zip(whole, tiled):
        assert np.array_equal(a, b)


def test_blocks_restrict_candidates_to_their_rows():
    rng = np.random.default_rng(3)
    q = clustered(rng, 6, 4)
    x = clustered(rng, 80, 4)
    qn, xn = np.einsum("ij,ij->i", q, q), np.einsum("ij,ij->i", x, x)
    # Rows 0-2 see items 0..39, rows 3-5 see items 40..79, row 5 also 0..39.
    blocks = [
        (np.array([0, 1, 2, 5]), 0, 40, np.array([0, 0, 0, 1])),
        (np.array([3, 4, 5]), 40, 80, np.array([0, 0, 0])),
    ]
    r, c, d = topk_over_blocks(q, x, blocks, 2, 10, np.arange(80), qn, xn)
    full = ordered(q, x)
    for row in range(6):
        allowed = list(range(0, 40)) if row < 3 else list(range(40, 80))
        if row == 5:
            allowed = list(range(80))
        want = sorted(allowed, key=lambda j: (full[row, j], j))[:10]
        assert list(c[r == row]) == want
        assert np.array_equal(d[r == row], full[row, want])


def test_pad_ranks_fills_every_row_to_k():
    rows = np.array([0, 0, 2])
    pad_r, pad_rank = pad_ranks(rows, 3, 3)
    assert list(zip(pad_r, pad_rank)) == [(0, 2), (1, 0), (1, 1), (1, 2), (2, 1), (2, 2)]


@settings(max_examples=40, deadline=None)
@given(
    n=st.integers(1, 60),
    m=st.integers(1, 8),
    k=st.integers(1, 70),
    scale=st.sampled_from([1e-3, 1.0, 1e3]),
    seed=st.integers(0, 10_000),
)
def test_exact_topk_property(n, m, k, scale, seed):
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(n, 5)) * scale).astype(np.float32).astype(np.float64)
    # Repeat some points so that exact ties occur.
    x[rng.integers(0, n, n // 3)] = x[0]
    q = (rng.normal(size=(m, 5)) * scale).astype(np.float32).astype(np.float64)
    tie = np.arange(n)
    got = exact_topk(q, x, k, tie=tie)
    want = brute_topk(q, x, k, tie)
    for a, b in zip(got, want):
        assert np.array_equal(a, b)


def test_probed_cells_are_searched_without_scoring_each_item_exactly(monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16)) * 3
    cell = np.sort(rng.integers(0, 6, 9000))
    for shift in (0, 1000):  # long vectors need double precision
        x = (centres[cell] + rng.normal(size=(9000, 16)) + shift).astype(np.float32)
        x[5:9] = x[4]
        offsets = np.searchsorted(cell, np.arange(7))
        lists = knn.ItemLists(np.arange(6), centres + shift, offsets, x, pa.array(np.arange(9000)), np.arange(9000)[::-1])
        q = x[::45].astype(np.float64)
        scored = []
        monkeypatch.setattr(knn, "pair_distances", lambda q, x, r, c: scored.append(len(r)) or pair_distances(q, x, r, c))
        parts = list(knn.nearest_of_all(q, lists, 20, nprobe=3))
        found = [(q0 + r, c, d) for q0, r, c, d, _ in parts]
        r, c, d = (np.concatenate(part) for part in zip(*found, strict=True))
        plain = all_pairs_ordered(q, x.astype(np.float64))
        probed = np.argsort(all_pairs_ordered(q, centres + shift), axis=1)[:, :3]
        for row in range(len(q)):
            near = np.where(np.isin(cell, probed[row]), plain[row], np.inf)
            order = np.lexsort((lists.tie, near))[:20]
            assert np.array_equal(c[r == row], order) and np.array_equal(d[r == row], near[order])
        assert sum(scored) < 2 * 20 * len(q)
        assert lists._x64 is None and lists._xT is None


def test_items_too_near_another_centre_are_skipped(monkeypatch):
    """Most items lie near their centre and one far away, so the farthest item alone would not rule a cell out."""
    rng = np.random.default_rng(9)
    centres = np.zeros((4, 8))
    centres[:, 0] = np.arange(4) * 10
    cell = np.repeat(np.arange(4), 2000)
    x = (centres[cell] + rng.normal(size=(8000, 8)) * 0.3).astype(np.float32)
    x[1999::2000, 1] += 30
    offsets = np.arange(5) * 2000
    lists = knn.ItemLists(np.arange(4), centres, offsets, x, pa.array(np.arange(8000)), np.arange(8000))
    q, searched = x[:300].astype(np.float64), []
    flatnonzero = np.flatnonzero
    monkeypatch.setattr(knn.np, "flatnonzero", lambda a: (searched.append(a.size) if a.ndim == 2 else None, flatnonzero(a))[1])
    parts = list(knn.nearest_of_all(q, lists, 5))
    monkeypatch.undo()
    r, c, d = (np.concatenate([part[i] for part in parts]) for i in (1, 2, 3))
    want = exact_topk(q, x.astype(np.float64), 5)
    assert np.array_equal(c, want[1]) and np.array_equal(d, want[2]) and len(r) == 1500
    # The whole first cell, and of each other cell one group of items.
    assert sum(searched) <= 300 * (2000 + 3 * knn.ITEMS_AT_ONCE)
