"""Vectorised nearest-neighbour kernels that run inside Spark tasks.

They work on NumPy blocks that Spark hands over as Arrow batches and never see
more than one batch (or one bounded group) at a time.

Exactness.  The library's distance is the sum over positions of the squared
difference, widened to double and added *in position order*
(:func:`recallspark.functions.vectors.squared_l2`).  A matrix product is far
faster but adds in another order, so the kernels use it only to shortlist:
``|q|^2 + |x|^2 - 2 q.x`` differs from the ordered sum by at most
``ERR_FACTOR * (|q| + |x|)^2`` (a bound about 60 times wider than the
worst-case rounding error of a 64-term double dot product).  Every candidate
whose approximate distance is within twice that bound of the k-th smallest is
kept and rescored with the ordered sum, so the final top-k and its distances
are exactly those of the SQL definition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ERR_FACTOR = 1e-12
Q_TILE = 512
X_TILE = 4096
# Approximate-distance matrices kept between the two passes; beyond this they are recomputed.
CACHE_BYTES = 64 << 20
# Pairs whose coordinates are compared together, so that they stay in the processor's cache.
PAIRS_AT_ONCE = 1024


def vectors_to_matrix(arr: pa.Array | pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """A list<float> Arrow column as a float64 matrix, one row per vector."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks() if arr.num_chunks != 1 else arr.chunk(0)
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim or 0), dtype=np.float64)
    offsets = np.asarray(arr.offsets)
    lengths = np.diff(offsets)
    width = int(lengths[0]) if dim is None else dim
    if not np.all(lengths == width):
        raise ValueError(f"vectors of different lengths in one batch; expected {width}")
    values = arr.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    flat = values.to_numpy(zero_copy_only=False)
    return flat.astype(np.float64, copy=False).reshape(n, width)


def all_pairs_ordered(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Full ``len(q) x len(x)`` matrix of ordered squared distances (for small ``x``)."""
    out = np.zeros((q.shape[0], x.shape[0]))
    for j in range(q.shape[1]):
        d = q[:, j, None] - x[None, :, j]
        out += d * d
    return out


def ordered_distances(qT: np.ndarray, xT: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Ordered squared distances of the pairs ``(q[rows], x[cols])``, from transposed matrices.

    One position at a time, added left to right: the same order (and the same
    bits) as the SQL definition, with only pair-length temporaries.
    """
    acc = np.zeros(len(rows))
    for j in range(qT.shape[0]):
        d = qT[j][rows] - xT[j][cols]
        d *= d
        acc += d
    return acc


def pair_distances(q: np.ndarray, x: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """:func:`ordered_distances` from matrices as they are, with no transposed or widened copy of ``x``."""
    out = np.zeros(len(rows))
    for lo in range(0, len(rows), PAIRS_AT_ONCE):
        part = slice(lo, lo + PAIRS_AT_ONCE)
        apart = q[rows[part]] - x[cols[part]].astype(np.float64, copy=False)
        apart *= apart
        for j in range(apart.shape[1]):
            out[part] += apart[:, j]
    return out


def first_k_per_row(
    rows: np.ndarray, k: int, n_rows: int, dist: np.ndarray | None = None, with_ties: bool = False
) -> np.ndarray:
    """For entries sorted by row (then distance), a mask of the first ``k`` of every row.

    With ``with_ties`` every entry at the ``k``-th distance is kept as well.
    """
    counts = np.bincount(rows, minlength=n_rows)
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    rank = np.arange(len(rows)) - starts[rows]
    if not with_ties or len(rows) == 0:
        return rank < k
    last = starts + np.minimum(counts, k) - 1
    kth = np.where(counts > 0, dist[np.maximum(last, 0)], np.inf)
    return dist <= kth[rows]


def topk_over_blocks(
    q: np.ndarray,
    x: np.ndarray,
    blocks: list[tuple[np.ndarray, int, int, np.ndarray]],
    n_slots: int,
    k: int,
    tie: np.ndarray,
    qnorm: np.ndarray,
    xnorm: np.ndarray,
    with_ties: bool = False,
    xT: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact top-``k`` of every query row over the item ranges that are its candidates.

    ``blocks`` lists ``(rows, lo, hi, slot)``: the query rows ``rows`` have
    the items ``x[lo:hi]`` as candidates, and ``slot`` numbers the block for
    each of those rows (a row's blocks use distinct slots below ``n_slots``).

    Pass 1 scores every block with a matrix product and keeps the ``k``
    smallest approximate distances per row and slot, which gives each row's
    ``k``-th smallest approximate distance over all its candidates.  Pass 2
    keeps every candidate within the error margin of it; only those (about
    ``k`` per row) are rescored with the ordered sum, sorted by
    ``(distance, tie)`` and cut to ``k`` (or to the ``k``-th distance with
    ``with_ties``).
    """
    m = q.shape[0]
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    if m == 0 or k <= 0 or not blocks:
        return empty
    slab = np.full((m, n_slots * k), np.inf)
    scored = []
    xmax = 0.0
    cached = 0

    def approximate(rows, lo, hi):
        return qnorm[rows, None] + xnorm[None, lo:hi] - 2.0 * (q[rows] @ x[lo:hi].T)

    for rows, lo, hi, slot in blocks:
        if hi <= lo:
            continue
        xmax = max(xmax, float(np.sqrt(xnorm[lo:hi].max())))
        approx = approximate(rows, lo, hi)
        kk = min(k, hi - lo)
        best = np.partition(approx, kk - 1, axis=1)[:, :kk] if hi - lo > kk else approx
        cols = slot[:, None] * k + np.arange(kk)[None, :]
        slab[rows[:, None], cols] = best
        keep = cached + approx.nbytes <= CACHE_BYTES
        cached += approx.nbytes if keep else 0
        scored.append((rows, lo, hi, approx if keep else None))
    if not scored:
        return empty
    width = slab.shape[1]
    kth = np.partition(slab, k - 1, axis=1)[:, k - 1] if width > k else slab.max(axis=1)
    thr = kth + 2.0 * ERR_FACTOR * (np.sqrt(qnorm) + xmax) ** 2
    cand_r, cand_c = [], []
    for rows, lo, hi, approx in scored:
        if approx is None:
            approx = approximate(rows, lo, hi)
        r, c = np.nonzero(approx <= thr[rows, None])
        cand_r.append(rows[r])
        cand_c.append(c + lo)
    r = np.concatenate(cand_r)
    c = np.concatenate(cand_c)
    if xT is None:
        xT = np.ascontiguousarray(x.T)
    d = ordered_distances(np.ascontiguousarray(q.T), xT, r, c)
    order = np.lexsort((tie[c], d, r))
    r, c, d = r[order], c[order], d[order]
    keep = first_k_per_row(r, k, m, d, with_ties)
    return r[keep], c[keep], d[keep]


def exact_topk(
    q: np.ndarray,
    x: np.ndarray,
    k: int,
    tie: np.ndarray | None = None,
    qnorm: np.ndarray | None = None,
    xnorm: np.ndarray | None = None,
    with_ties: bool = False,
    xT: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of ``x`` nearest to each row of ``q``.

    Returns flat arrays ``(row, col, distance)`` sorted by row and then by
    ``(distance, tie[col])``; every row gets ``min(k, len(x))`` entries, or
    more with ``with_ties`` (everything at the ``k``-th distance is kept).
    ``tie`` orders equal distances (by default the column position).
    """
    m, n = q.shape[0], x.shape[0]
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    if m == 0 or n == 0 or k <= 0:
        return empty
    if tie is None:
        tie = np.arange(n)
    kk = min(k, n)
    if n <= 32:
        # Few candidates (centres, tiny lists): score every pair exactly.
        d = all_pairs_ordered(q, x)
        rows = np.repeat(np.arange(m), n)
        cols = np.tile(np.arange(n), m)
        dist = d.ravel()
        order = np.lexsort((tie[cols], dist, rows))
        rows, cols, dist = rows[order], cols[order], dist[order]
        keep = first_k_per_row(rows, kk, m, dist, with_ties)
        return rows[keep], cols[keep], dist[keep]
    if qnorm is None:
        qnorm = np.einsum("ij,ij->i", q, q)
    if xnorm is None:
        xnorm = np.einsum("ij,ij->i", x, x)
    if xT is None:
        xT = np.ascontiguousarray(x.T)
    out_r, out_c, out_d = [], [], []
    tiles = [(x0, min(n, x0 + X_TILE)) for x0 in range(0, n, X_TILE)]
    for q0 in range(0, m, Q_TILE):
        q1 = min(m, q0 + Q_TILE)
        rows = np.arange(q1 - q0)
        blocks = [(rows, lo, hi, np.full(len(rows), i)) for i, (lo, hi) in enumerate(tiles)]
        r, c, d = topk_over_blocks(
            q[q0:q1], x, blocks, len(tiles), kk, tie, qnorm[q0:q1], xnorm, with_ties, xT
        )
        out_r.append(r + q0)
        out_c.append(c)
        out_d.append(d)
    return np.concatenate(out_r), np.concatenate(out_c), np.concatenate(out_d)


def pad_ranks(rows: np.ndarray, n_rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and rank of the empty slots that give every row exactly ``k`` ranks."""
    found = np.bincount(rows, minlength=n_rows)
    missing = np.maximum(k - found, 0)
    pad_rows = np.repeat(np.arange(n_rows), missing)
    starts = np.concatenate(([0], np.cumsum(missing)[:-1]))
    pad_rank = np.arange(len(pad_rows)) - starts[pad_rows] + found[pad_rows]
    return pad_rows, pad_rank
