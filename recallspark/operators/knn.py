"""k-nearest-neighbour joins: inverted-file (IVF) search and exhaustive search.

One meaning, three physical plans:

``broadcast``
    The item lists fit a checked byte limit.  They are sent once to every
    executor and a ``mapInArrow`` over the query partitions probes, scores and
    keeps the top ``k``; the queries are never shuffled.
``partitioned``
    The lists are too large to broadcast.  Identical query rows are collapsed
    first (with their multiplicity), probes are cut into bounded
    ``(cell, item block, query block)`` groups so that a hot cell is spread
    over many tasks, each group keeps a local top ``k`` with the same kernel
    (``cogroup(...).applyInArrow``), and a row-number window merges them.
``sql``
    Plain Spark SQL (equi-join on the cell, the distance expression and a
    row-number window).  All JVM-side; used for checking the other two.

Every plan returns ``query_id, item_id, ranking, distance`` with the same rows:
each query row gets its own block of at most ``k`` ranks (from 0), ordered by
distance and then by item ID, so results never depend on the plan or the
partitioning.  With ``pad=True`` every query row gets exactly ``k`` rows and
the empty ranks carry a null item and distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark.functions.vectors import squared_l2
from recallspark.operators.cells import CentroidSet, _arrow_schema, probe_cells
from recallspark.operators.kernels import (
    CACHE_BYTES,
    ERR_FACTOR,
    Q_TILE,
    X_TILE,
    exact_topk,
    first_k_per_row,
    pad_ranks,
    pair_distances,
    vectors_to_matrix,
)
from recallspark.session import ship_package

# Item lists up to this size are broadcast (200,000 x 64 floats is 51 MB).
DEFAULT_BROADCAST_BYTES = 256 << 20
# Bounds of one cogroup group in the partitioned plan.
ITEM_BLOCK_ROWS = 50_000
QUERY_BLOCK_ROWS = 20_000
# Query rows that a task of the broadcast plan searches at a time; their results are held together.
QUERIES_AT_ONCE = 2048
# Items of the nearest cells that give the first bound on the k-th distance.
START_ITEMS = 1024
# Items whose distances to a group of queries are estimated together, so that these stay in the processor's cache.
ITEMS_AT_ONCE = 512
# As ERR_FACTOR, for products in single precision.
SINGLE_ERR_FACTOR = 1e-5
# Items that the partitioned plan searches first, to learn how near each query's k nearest must be.
FIRST_LOOK_ROWS = 1 << 16


@dataclass
class ItemLists:
    """Inverted lists shipped to executors: vectors sorted by cell, with offsets.

    In a cell, items near the centre should come first, as searches then skip many of them.
    """

    cells: np.ndarray
    centroids: np.ndarray | None
    offsets: np.ndarray
    vectors: np.ndarray
    ids: pa.Array
    tie: np.ndarray
    _x64: np.ndarray | None = field(default=None, repr=False)
    _xnorm: np.ndarray | None = field(default=None, repr=False)
    _xT: np.ndarray | None = field(default=None, repr=False)
    _radius: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_x64"] = state["_xnorm"] = state["_xT"] = state["_radius"] = None
        return state

    @property
    def dim(self) -> int:
        return int(self.vectors.shape[1])

    @property
    def x64(self) -> np.ndarray:
        if self._x64 is None:
            self._x64 = self.vectors.astype(np.float64)
        return self._x64

    @property
    def xT(self) -> np.ndarray:
        if self._xT is None:
            self._xT = np.ascontiguousarray(self.x64.T)
        return self._xT

    @property
    def xnorm(self) -> np.ndarray:
        if self._xnorm is None:
            self._xnorm = np.einsum("ij,ij->i", self.vectors, self.vectors, dtype=np.float64)
        return self._xnorm

    @property
    def radius(self) -> np.ndarray:
        """Distance of each item from the centre of its cell."""
        if self._radius is None:
            self._radius = centre_distances(self.vectors, self.centroids, self.offsets)
        return self._radius

    @property
    def reach(self) -> np.ndarray:
        """Distance from each centre to the farthest item of its cell; 0 for an empty cell."""
        reach, filled = np.zeros(len(self.cells)), np.diff(self.offsets) > 0
        if filled.any():
            reach[filled] = np.maximum.reduceat(self.radius, self.offsets[:-1][filled])
        return reach


def centre_distances(vectors: np.ndarray, centroids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How far each vector is from its cell's centre; ``offsets`` tell where each cell begins."""
    far = np.zeros(len(vectors))
    for cell, (start, end) in enumerate(zip(offsets, offsets[1:], strict=False)):
        for lo in range(start, end, X_TILE):
            apart = vectors[lo : min(lo + X_TILE, end)] - centroids[cell]
            far[lo : lo + len(apart)] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
    return far


def id_tie_order(ids: pa.Array) -> np.ndarray:
    """Rank of every ID in the ID's own order; equal distances are broken by it."""
    if pa.types.is_struct(ids.type):
        fields = ids.flatten()
        table = pa.table({f"f{i}": f for i, f in enumerate(fields)})
        order = pc.sort_indices(table, sort_keys=[(f"f{i}", "ascending") for i in range(len(fields))])
    else:
        order = pc.array_sort_indices(ids)
    tie = np.empty(len(ids), dtype=np.int64)
    tie[order.to_numpy()] = np.arange(len(ids))
    return tie


def _groups(rows: np.ndarray, cells: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The positions of each cell's pairs, with the cell."""
    order = np.argsort(cells, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        if len(group):
            yield group, int(cells[group[0]])


def kth_distance_bound(q: np.ndarray, qnorm: np.ndarray, lists: ItemLists, k: int, cells: np.ndarray) -> np.ndarray:
    """For every query row a distance within which ``cells``, its nearest in order, hold ``k`` items; infinite if they have fewer.

    Only the first cells are looked at, as many as hold ``START_ITEMS`` items.
    """
    sizes = np.diff(lists.offsets)
    sizes = -(-sizes // np.maximum(-(-sizes // X_TILE), 1))[cells]
    rows, at = np.nonzero((np.cumsum(sizes, axis=1) - sizes < max(START_ITEMS, k)) & (sizes > 0))
    slot = np.arange(len(rows)) - np.searchsorted(rows, rows)
    nearest = np.full((len(q), (slot.max(initial=0) + 1) * k), np.inf)
    for group, cell in _groups(rows, cells[rows, at]):
        own, size = rows[group], lists.offsets[cell + 1] - lists.offsets[cell]
        # Of a large cell some items are looked at, near its centre and far from it.
        some = slice(lists.offsets[cell], lists.offsets[cell + 1], -(-size // X_TILE))
        x, norms = lists.vectors[some], lists.xnorm[some]
        near = qnorm[own, None] + norms - 2.0 * (q[own] @ x.astype(np.float64, copy=False).T)
        kk = min(k, len(x))
        best = np.partition(near, kk - 1, axis=1)[:, :kk]
        nearest[own[:, None], slot[group, None] * k + np.arange(kk)] = best
    bound = np.partition(nearest, k - 1, axis=1)[:, k - 1]
    return np.maximum(bound, 0) + 2.0 * ERR_FACTOR * (np.sqrt(qnorm) + math.sqrt(lists.xnorm.max(initial=0))) ** 2


def nearest_of_all(
    q: np.ndarray, lists: ItemLists, k: int, with_ties: bool = False, nprobe: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` nearest of all items, or of those in the ``nprobe`` nearest cells, for every query row.

    The nearest cells first tell how near the ``k`` nearest must be.  By the triangle inequality
    no item of a cell is nearer than the centre's distance less the cell's reach.  So a cell
    where that is too far is skipped, and so are the items too near the centre of another cell.
    From the rest only items near enough are taken.

    Yields for some rows at a time: the first row, then row, item and distance of what was found, and
    the cells of each row by distance.
    """
    sizes, reaches, ncell = np.diff(lists.offsets), lists.reach, min(nprobe or len(lists.cells), len(lists.cells))
    step = int(np.clip(CACHE_BYTES // (32 * k), 16, Q_TILE))
    for q0 in range(0, len(q), step):
        qc = q[q0 : q0 + step]
        qn, n = np.einsum("ij,ij->i", qc, qc), len(qc)
        _, cells, dist = exact_topk(qc, lists.centroids, ncell)
        cells, far = cells.reshape(n, ncell), np.sqrt(dist).reshape(n, ncell)
        bound = kth_distance_bound(qc, qn, lists, k, cells)
        # The margin is far above the rounding errors of the distances.
        reach = reaches[cells]
        least = far - np.sqrt(bound)[:, None] - 1e-9 * (far + reach)
        rows, at = np.nonzero((sizes[cells] > 0) & (least <= reach))
        r, c, near, off = items_within(qc, qn, lists, rows, cells[rows, at], least[rows, at], bound)
        keep = _near_first(r, near, k, n, off)
        r, c = r[keep], c[keep]
        d = pair_distances(qc, lists.vectors, r, c)
        order = np.lexsort((lists.tie[c], d, r))
        r, c, d = r[order], c[order], d[order]
        keep = first_k_per_row(r, k, n, d, with_ties)
        yield q0, r[keep], c[keep], d[keep], cells


def items_within(
    q: np.ndarray,
    qnorm: np.ndarray,
    lists: ItemLists,
    rows: np.ndarray,
    cells: np.ndarray,
    least: np.ndarray,
    bound: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Pairs of a query row and an item of one of its cells that can be within the row's squared distance ``bound``.

    Items less than ``least`` from the centre of the cell are known to be too far from the row.  Gives row, item and about their distance for each pair, and how far that can be off.
    Single precision is enough to leave out most items, unless vectors are long next to their distances.
    """
    found_r, found_c, found_d = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    longest = (math.sqrt(qnorm.max(initial=0)) + math.sqrt(lists.xnorm.max(initial=0))) ** 2
    single = SINGLE_ERR_FACTOR * longest <= 0.01 * np.median(bound) and longest < 1e30
    kind, error = (np.float32, SINGLE_ERR_FACTOR) if single else (np.float64, ERR_FACTOR)
    doubled = (-2.0 * q).astype(kind)
    limit = (bound + 2.0 * error * longest - qnorm).astype(kind)[:, None]
    norms = lists.xnorm.astype(kind, copy=False)
    for group, cell in _groups(rows, cells):
        group = group[np.argsort(least[group])]
        own, start, end = rows[group], lists.offsets[cell], lists.offsets[cell + 1]
        scaled, limits = doubled[own], limit[own]
        starts = np.arange(start, end, ITEMS_AT_ONCE)
        reached = np.searchsorted(least[group], np.maximum.reduceat(lists.radius[start:end], starts - start), "right")
        for lo, n in zip(starts, reached, strict=True):
            hi = min(lo + ITEMS_AT_ONCE, end)
            near = scaled[:n] @ lists.vectors[lo:hi].astype(kind, copy=False).T
            near += norms[lo:hi]
            at = np.flatnonzero(near <= limits[:n])
            r, c = np.divmod(at, hi - lo)
            found_r.append(own[r])
            found_c.append(c + lo)
            found_d.append(near.ravel()[at] + qnorm[own[r]])
    return np.concatenate(found_r), np.concatenate(found_c), np.concatenate(found_d), error * longest


def _near_first(rows: np.ndarray, near: np.ndarray, k: int, n_rows: int, off: float) -> np.ndarray:
    """Which pairs can be among the ``k`` nearest of their row, when each distance may be off by ``off``."""
    near = np.maximum(near, 0).astype(np.float32)
    # The bits of floats that are not negative are in the order of the floats, so row and distance make one key.
    key = np.sort(rows.astype(np.uint64) << np.uint64(32) | near.view(np.uint32))
    counts = np.bincount(rows, minlength=n_rows)
    full = counts >= k
    last = np.full(n_rows, np.inf)
    last[full] = (key[(np.cumsum(counts) - counts)[full] + k - 1] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.float32)
    return near <= (last * (1 + 1e-6) + 4 * off)[rows]




def probe_hits(q: np.ndarray, lists: ItemLists, k: int, nprobes: list[int]) -> np.ndarray:
    """How many of each query row's ``k`` nearest items its nearest cells hold, one column per number of cells.

    The ``k`` nearest are those of an exhaustive search, items tied at the ``k``-th
    distance included, and no row counts more than ``min(k, items)`` hits.
    """
    ncell = len(lists.cells)
    hits = np.zeros((len(q), len(nprobes)), np.int32)
    for q0, r, c, _, cells in nearest_of_all(q, lists, k, with_ties=True):
        n = len(cells)
        rank = np.empty((n, ncell), np.int64)
        rank[np.arange(n)[:, None], cells] = np.arange(ncell)
        rank = rank[r, np.searchsorted(lists.offsets, c, "right") - 1]
        for j, nprobe in enumerate(nprobes):
            hits[q0 : q0 + n, j] = np.minimum(np.bincount(r[rank < nprobe], minlength=n), min(k, len(lists.vectors)))
    return hits


def index_hits(q: np.ndarray, lists: ItemLists, k: int, indexes: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """:func:`probe_hits` for several indexes of the same items at once, one column per index.

    Each index has its centres and how many cells are probed.  The items' IDs in ``lists``
    are structs with the position of the item's centre in every index.
    """
    cell_of = [cells.to_numpy() for cells in lists.ids.flatten()]
    hits = np.zeros((len(q), len(indexes)), np.int32)
    for q0, r, c, _, cells in nearest_of_all(q, lists, k, with_ties=True):
        n = len(cells)
        for j, (centres, nprobe) in enumerate(indexes):
            probed = np.zeros((n, len(centres)), bool)
            row, cell, _ = exact_topk(q[q0 : q0 + n], centres, nprobe)
            probed[row, cell] = True
            met = r[probed[r, cell_of[j][c]]]
            hits[q0 : q0 + n, j] = np.minimum(np.bincount(met, minlength=n), min(k, len(lists.vectors)))
    return hits


def count_probe_hits(
    queries: DataFrame, lists: ItemLists, k: int, probes: list, vector_col: str, count: Callable = probe_hits
) -> DataFrame:
    """``hits``, an array with one count per entry of ``probes``, for every query row.

    ``count`` is :func:`probe_hits` or :func:`index_hits`.
    """
    spark = queries.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(lists)

    def run(batches):
        for batch in batches:
            hits = count(vectors_to_matrix(batch.column(0), bc.value.dim), bc.value, k, probes)
            ends = pa.array(np.arange(len(hits) + 1, dtype=np.int32) * len(probes))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(hits.ravel()))], ["hits"])

    return _spread(queries.select(vector_col)).mapInArrow(run, "hits array<int>")


def _search_one_batch(
    batch: pa.RecordBatch,
    lists: ItemLists,
    k: int,
    nprobe: int,
    pad: bool,
    qcol: str,
    vcol: str,
    with_ties: bool = False,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    q = vectors_to_matrix(batch.column(vcol), lists.dim or None)
    m = batch.num_rows
    if lists.centroids is not None and len(lists.vectors) and m:
        parts = [(r + q0, c, d) for q0, r, c, d, _ in nearest_of_all(q, lists, k, with_ties, nprobe)]
        rows, cols, dist = (np.concatenate(part) for part in zip(*parts, strict=True))
    else:
        rows, cols, dist = exact_topk(q, lists.x64, k, tie=lists.tie, xnorm=lists.xnorm, with_ties=with_ties, xT=lists.xT)
    counts = np.bincount(rows, minlength=m)
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    rank = np.arange(len(rows)) - starts[rows]
    valid = np.ones(len(rows), dtype=bool)
    if pad:
        pad_r, pad_rank = pad_ranks(rows, m, k)
        rows = np.concatenate([rows, pad_r])
        cols = np.concatenate([cols, np.zeros(len(pad_r), np.int64)])
        dist = np.concatenate([dist, np.zeros(len(pad_r))])
        rank = np.concatenate([rank, pad_rank])
        valid = np.concatenate([valid, np.zeros(len(pad_r), dtype=bool)])
    order = np.lexsort((rank, rows))
    return rows[order], cols[order], dist[order], rank[order], valid[order]


def _result_schema(query_type: T.DataType, item_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("query_id", query_type),
            T.StructField("item_id", item_type),
            T.StructField("ranking", T.IntegerType()),
            T.StructField("distance", T.DoubleType()),
        ]
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``QUERIES_AT_ONCE`` at a time."""
    for batch in batches:
        for lo in range(0, batch.num_rows, QUERIES_AT_ONCE):
            yield batch.slice(lo, QUERIES_AT_ONCE)


def _lists_schema(query_type: T.DataType, item_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("query_id", query_type),
            T.StructField("item_ids", T.ArrayType(item_type)),
            T.StructField("distances", T.ArrayType(T.DoubleType())),
        ]
    )


def _spread(df: DataFrame) -> DataFrame:
    """Round-robin a query set that arrives in fewer partitions than the cluster has cores."""
    spark = df.sparkSession
    want = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def collect_lists(
    lists: DataFrame,
    item_col: str,
    vector_col: str,
    centroids: CentroidSet | None,
    limit_bytes: int,
    cell_col: str = "cell",
) -> ItemLists:
    """Bring size-checked inverted lists to the driver, sorted by cell, for broadcasting."""
    tbl = lists.select(
        (F.col(cell_col).cast("bigint") if centroids is not None else F.lit(0).cast("bigint")).alias("cell"),
        F.col(item_col).alias("id"),
        F.col(vector_col).alias("v"),
    ).toArrow()
    n = tbl.num_rows
    vecs = tbl.column("v").combine_chunks()
    dim = centroids.dim if centroids is not None else (len(vecs[0]) if n else 0)
    if n * (dim * 4 + 16) > limit_bytes:
        raise ValueError("item lists exceed the broadcast limit")
    matrix = vectors_to_matrix(vecs, dim).astype(np.float32) if n else np.zeros((0, dim), np.float32)
    cell = tbl.column("cell").to_numpy()
    ids = tbl.column("id").combine_chunks()
    if centroids is not None:
        cells = centroids.cells
        pos = np.searchsorted(cells, cell)
        if n and (np.any(pos >= len(cells)) or np.any(cells[np.minimum(pos, len(cells) - 1)] != cell)):
            raise ValueError("an item list names a cell that has no centre")
        cmat = centroids.matrix
    else:
        cells = np.zeros(1, np.int64)
        pos = np.zeros(n, np.int64)
        cmat = None
    order = np.argsort(pos, kind="stable")
    offsets = np.searchsorted(pos[order], np.arange(len(cells) + 1), side="left").astype(np.int64)
    if centroids is not None:
        far = centre_distances(matrix[order], cmat, offsets)
        order = order[np.lexsort((far, pos[order]))]
    ids_sorted = ids.take(pa.array(order))
    return ItemLists(
        cells=cells,
        centroids=cmat,
        offsets=offsets,
        vectors=np.ascontiguousarray(matrix[order]),
        ids=ids_sorted,
        tie=id_tie_order(ids_sorted),
    )


def _estimated_bytes(lists: DataFrame, dim: int) -> tuple[int, int]:
    n = lists.count()
    return n, n * (dim * 4 + 16)


def search_broadcast(
    queries: DataFrame,
    lists: ItemLists,
    k: int,
    nprobe: int,
    query_col: str,
    vector_col: str,
    item_type: T.DataType,
    pad: bool = False,
    with_ties: bool = False,
    per_query: bool = False,
    spread: bool = True,
) -> DataFrame:
    """The broadcast plan: one pass over the query partitions, no shuffle.

    ``lists`` is an :class:`ItemLists` or a broadcast of one (to reuse a
    broadcast across many searches).  With ``per_query`` every query row gives one row with
    the arrays ``item_ids`` and ``distances``.  Queries in few partitions are dealt out
    to all cores first unless ``spread`` is off.
    """
    spark = queries.sparkSession
    ship_package(spark)
    bc = lists if hasattr(lists, "value") else spark.sparkContext.broadcast(lists)
    qtype = queries.schema[query_col].dataType
    out_schema = _lists_schema(qtype, item_type) if per_query else _result_schema(qtype, item_type)
    arrow_schema = _arrow_schema(out_schema)
    q = queries.select(query_col, vector_col)
    q = _spread(q) if spread else q

    def run(batches):
        lst: ItemLists = bc.value
        for batch in _slices(batches):
            rows, cols, dist, rank, valid = _search_one_batch(
                batch, lst, k, nprobe, pad, query_col, vector_col, with_ties
            )
            mask = pa.array(~valid)
            items = lst.ids.take(pa.array(cols)) if len(lst.ids) else pa.nulls(len(cols), lst.ids.type)
            if per_query:
                ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
                found = [pa.ListArray.from_arrays(ends, items), pa.ListArray.from_arrays(ends, pa.array(dist))]
                yield pa.RecordBatch.from_arrays([batch.column(query_col), *found], names=arrow_schema.names)
                continue
            items = pc.if_else(mask, pa.scalar(None, items.type), items)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(query_col).take(pa.array(rows)),
                    items,
                    pa.array(rank.astype(np.int32)),
                    pa.array(dist, mask=~valid),
                ],
                schema=arrow_schema,
            )

    return q.mapInArrow(run, out_schema)


def _finish(parts: DataFrame, key: list[str], k: int, pad: bool, with_ties: bool = False) -> DataFrame:
    """Merge partial top-k lists per query key, pad if asked, and repeat blocks by multiplicity.

    ``parts`` has the key columns, ``query_id``, ``mult``, ``item_id`` and
    ``distance`` (null for a query that met no items in some group).
    """
    w = Window.partitionBy(*key).orderBy(F.col("distance").asc_nulls_last(), F.col("item_id").asc_nulls_last())
    ranked = parts.withColumn("rn", F.row_number().over(w))
    if with_ties:
        ranked = ranked.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= k).drop("_rk")
    else:
        ranked = ranked.where(F.col("rn") <= k)
    real = F.col("distance").isNotNull()
    if pad:
        n_real = F.count("distance").over(Window.partitionBy(*key))
        ranked = ranked.withColumn("n_real", n_real)
        ranks = (
            F.when(real & (F.col("rn") == F.col("n_real")), F.sequence(F.col("rn") - 1, F.lit(k - 1)))
            .when(real, F.array(F.col("rn") - 1))
            .when((F.col("n_real") == 0) & (F.col("rn") == 1), F.sequence(F.lit(0), F.lit(k - 1)))
            .otherwise(F.array().cast("array<int>"))
        )
        out = ranked.select(
            "query_id", "mult", "item_id", "distance", "rn", F.posexplode(ranks).alias("pos", "rank")
        )
        is_real = (F.col("pos") == 0) & F.col("distance").isNotNull()
        out = out.select(
            "query_id",
            "mult",
            F.when(is_real, F.col("item_id")).alias("item_id"),
            F.col("rank").cast("int").alias("ranking"),
            F.when(is_real, F.col("distance")).alias("distance"),
        )
    else:
        out = ranked.where(real).select(
            "query_id", "mult", "item_id", (F.col("rn") - 1).cast("int").alias("ranking"), "distance"
        )
    return out.select(
        F.explode(F.sequence(F.lit(1), F.col("mult").cast("int"))).alias("_copy"),
        "query_id",
        "item_id",
        "ranking",
        "distance",
    ).drop("_copy")


def _distinct_queries(queries: DataFrame, query_col: str, vector_col: str) -> DataFrame:
    """Collapse identical query rows, keeping how often each occurs (map-side partial counts)."""
    return (
        queries.select(F.col(query_col).alias("query_id"), F.col(vector_col).alias("vector"))
        .groupBy("query_id", "vector")
        .agg(F.count(F.lit(1)).alias("mult"))
    )


def search_sql(
    queries: DataFrame,
    lists: DataFrame,
    centroids: CentroidSet | None,
    k: int,
    nprobe: int,
    query_col: str,
    item_col: str,
    vector_col: str,
    pad: bool = False,
    with_ties: bool = False,
) -> DataFrame:
    """The SQL plan: join on the cell, score with the distance expression, rank with a window."""
    dq = _distinct_queries(queries, query_col, vector_col)
    if centroids is None:
        probes = dq.withColumn("cell", F.lit(0).cast("bigint"))
        items = lists.select(F.lit(0).cast("bigint").alias("cell"), F.col(item_col).alias("item_id"),
                             F.col(vector_col).alias("ivec"))
    else:
        probes = probe_cells(dq, centroids, nprobe).drop("probe", "distance")
        items = lists.select("cell", F.col(item_col).alias("item_id"), F.col(vector_col).alias("ivec"))
    pairs = probes.join(items, "cell", "left").select(
        "query_id", "vector", "mult", "item_id", squared_l2(F.col("vector"), F.col("ivec")).alias("distance")
    )
    return _finish(pairs, ["query_id", "vector"], k, pad, with_ties)


def _with_reach(
    queries: DataFrame, items: DataFrame, count: int, centroids: CentroidSet | None, k: int, nprobe: int, dim: int
) -> DataFrame:
    """Add ``reach``: a distance within which the probed cells hold at least ``k`` items, infinite if none is known.

    It is the ``k``-th distance among a bounded share of the items, so it only tells what
    need not be sent on.
    """
    if count > FIRST_LOOK_ROWS:
        share = F.pmod(F.xxhash64("item_id", "vector"), F.lit(1 << 20)) < int((1 << 20) * 0.95 * FIRST_LOOK_ROWS / count)
        items = items.where(share).limit(FIRST_LOOK_ROWS)
    lists = collect_lists(items, "item_id", "vector", centroids, FIRST_LOOK_ROWS * (dim * 4 + 16))
    sent = queries.sparkSession.sparkContext.broadcast(lists)
    schema = T.StructType([*queries.schema.fields, T.StructField("reach", T.DoubleType())])

    def look(batches):
        for batch in _slices(batches):
            reach = np.full(batch.num_rows, np.inf)
            if len(sent.value.vectors):
                rows, _, dist, rank, _ = _search_one_batch(batch, sent.value, k, nprobe, False, "query_id", "vector")
                reach[rows[rank == k - 1]] = dist[rank == k - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach)], schema=_arrow_schema(schema))

    return queries.mapInArrow(look, schema)


def search_partitioned(
    queries: DataFrame,
    lists: DataFrame,
    centroids: CentroidSet | None,
    k: int,
    nprobe: int,
    query_col: str,
    item_col: str,
    vector_col: str,
    pad: bool = False,
    with_ties: bool = False,
    item_block_rows: int | None = None,
    query_block_rows: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """The partitioned plan for item sets too large to broadcast.

    Shuffles: one to collapse identical queries, one cogroup on
    ``(cell, item block, query block)``, one window to merge per query.  Group
    sizes are bounded by ``item_block_rows`` and ``query_block_rows`` whatever
    the skew of the cells.  A first look at some of the items tells each query how
    near its ``k`` nearest must be, so a group sends on only what can be among them.
    """
    spark = queries.sparkSession
    ship_package(spark)
    item_block_rows = item_block_rows or ITEM_BLOCK_ROWS
    query_block_rows = query_block_rows or QUERY_BLOCK_ROWS
    dq = _distinct_queries(queries, query_col, vector_col).select(
        "query_id", "vector", "mult", F.xxhash64("vector").alias("h1"), F.hash("vector").alias("h2")
    )
    cell = F.lit(0).cast("bigint") if centroids is None else F.col("cell").cast("bigint")
    items = lists.select(cell.alias("cell"), F.col(item_col).alias("item_id"), F.col(vector_col).alias("vector"))
    # Per-cell sizes: at most nlist rows each, so they are safe to collect and broadcast.
    item_counts = {r["cell"]: r["n"] for r in items.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    first = items.select("vector").first()
    if first:
        dq = _with_reach(dq, items, sum(item_counts.values()), centroids, k, nprobe, len(first[0]))
    else:
        dq = dq.withColumn("reach", F.lit(math.inf))
    dq = dq.checkpoint()
    if centroids is None:
        probes = dq.withColumn("cell", F.lit(0).cast("bigint"))
    else:
        probes = probe_cells(dq, centroids, nprobe).drop("probe", "distance")
    probe_counts = {r["cell"]: r["n"] for r in probes.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan_rows = []
    for cell in sorted(set(item_counts) | set(probe_counts)):
        nb = max(1, math.ceil(item_counts.get(cell, 0) / item_block_rows))
        nqb = max(1, math.ceil(probe_counts.get(cell, 0) / query_block_rows))
        plan_rows.append((int(cell), nb, nqb))
    blocks = spark.createDataFrame(plan_rows, "cell bigint, nb int, nqb int")
    qside = (
        probes.join(F.broadcast(blocks), "cell")
        .withColumn("qb", F.pmod(F.xxhash64("query_id", "h1", "h2"), F.col("nqb")).cast("int"))
        .withColumn("ib", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
        .select("cell", "ib", "qb", "query_id", "h1", "h2", "mult", "reach", "vector")
    )
    iside = (
        items.join(F.broadcast(blocks), "cell")
        .withColumn("ib", F.least(F.floor(F.rand(seed) * F.col("nb")).cast("int"), F.col("nb") - 1))
        .checkpoint()  # so that a task that runs again finds each item in the same block
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("nqb") - 1)))
        .select("cell", "ib", "qb", "item_id", "vector")
    )
    qtype = queries.schema[query_col].dataType
    itype = lists.schema[item_col].dataType
    part_schema = T.StructType(
        [
            T.StructField("query_id", qtype),
            T.StructField("h1", T.LongType()),
            T.StructField("h2", T.IntegerType()),
            T.StructField("mult", T.LongType()),
            T.StructField("item_id", itype),
            T.StructField("distance", T.DoubleType()),
        ]
    )
    arrow_schema = _arrow_schema(part_schema)

    def group_topk(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0:
            return arrow_schema.empty_table()
        if right.num_rows == 0:
            # Who has a reach finds items in another group.
            left = left.filter(pc.is_inf(left.column("reach")))
            return pa.table(
                [
                    left.column("query_id"),
                    left.column("h1"),
                    left.column("h2"),
                    left.column("mult"),
                    pa.nulls(left.num_rows, arrow_schema.field("item_id").type),
                    pa.nulls(left.num_rows, pa.float64()),
                ],
                schema=arrow_schema,
            )
        q = vectors_to_matrix(left.column("vector"))
        x = vectors_to_matrix(right.column("vector"), q.shape[1])
        ids = right.column("item_id").combine_chunks()
        rows, cols, dist = exact_topk(q, x, k, tie=id_tie_order(ids), with_ties=with_ties)
        near = dist <= left.column("reach").to_numpy()[rows]
        rows, cols, dist = rows[near], cols[near], dist[near]
        take_r = pa.array(rows)
        return pa.table(
            [
                left.column("query_id").take(take_r),
                left.column("h1").take(take_r),
                left.column("h2").take(take_r),
                left.column("mult").take(take_r),
                ids.take(pa.array(cols)),
                pa.array(dist),
            ],
            schema=arrow_schema,
        )

    keys = ["cell", "ib", "qb"]
    parts = qside.groupBy(*keys).cogroup(iside.groupBy(*keys)).applyInArrow(group_topk, part_schema)
    return _finish(parts, ["query_id", "h1", "h2"], k, pad, with_ties)


def knn_search(
    queries: DataFrame,
    lists: DataFrame,
    centroids: CentroidSet | None = None,
    k: int = 100,
    nprobe: int = 10,
    query_col: str = "query_id",
    item_col: str = "item_id",
    vector_col: str = "vector",
    pad: bool = False,
    plan: str = "auto",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    dim: int = 64,
    with_ties: bool = False,
) -> DataFrame:
    """The ``k`` nearest items of every query row, searching the ``nprobe`` nearest cells.

    ``lists`` holds ``cell, <item_col>, <vector_col>`` (an inverted-list
    table); without ``centroids`` it is searched exhaustively and needs no
    ``cell``.  ``plan`` is ``auto`` (broadcast when the lists fit
    ``broadcast_bytes``, else partitioned), ``broadcast``, ``partitioned`` or
    ``sql``.  With ``with_ties`` every item at the ``k``-th distance is kept
    too (so a query may get more than ``k`` rows); it cannot be combined with
    ``pad``.
    """
    if with_ties and pad:
        raise ValueError("with_ties and pad cannot be combined")
    if k < 1:
        raise ValueError("k must be at least 1")
    if nprobe < 1:
        raise ValueError("nprobe must be at least 1")
    if plan not in ("auto", "broadcast", "partitioned", "sql"):
        raise ValueError(f"unknown plan {plan!r}")
    if plan == "sql":
        return search_sql(
            queries, lists, centroids, k, nprobe, query_col, item_col, vector_col, pad, with_ties
        )
    if plan == "partitioned":
        return search_partitioned(
            queries, lists, centroids, k, nprobe, query_col, item_col, vector_col, pad, with_ties
        )
    _, est = _estimated_bytes(lists, centroids.dim if centroids is not None else dim)
    if est > broadcast_bytes:
        if plan == "broadcast":
            raise ValueError(f"item lists of about {est} bytes exceed the broadcast limit of {broadcast_bytes}")
        return search_partitioned(queries, lists, centroids, k, nprobe, query_col, item_col, vector_col, pad, with_ties)
    collected = collect_lists(lists, item_col, vector_col, centroids, max(broadcast_bytes, 1))
    itype = lists.schema[item_col].dataType
    return search_broadcast(queries, collected, k, nprobe, query_col, vector_col, itype, pad, with_ties)


class PreparedSearch:
    """A search over fixed item lists, planned once and reused for many query sets.

    The plan is chosen once from the lists' size; for the broadcast plan the
    lists are collected and broadcast a single time, which suits a stream of
    query batches against the same index.
    """

    def __init__(
        self,
        lists: DataFrame,
        centroids: CentroidSet | None,
        item_col: str,
        vector_col: str = "vector",
        broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
        dim: int = 64,
    ):
        self.lists = lists
        self.centroids = centroids
        self.item_col = item_col
        self.vector_col = vector_col
        self.item_type = lists.schema[item_col].dataType
        width = centroids.dim if centroids is not None else dim
        _, est = _estimated_bytes(lists, width)
        self.plan = "broadcast" if est <= broadcast_bytes else "partitioned"
        self._bc = None
        if self.plan == "broadcast":
            collected = collect_lists(lists, item_col, vector_col, centroids, max(broadcast_bytes, 1))
            self._bc = lists.sparkSession.sparkContext.broadcast(collected)

    def search(
        self,
        queries: DataFrame,
        query_col: str,
        k: int = 100,
        nprobe: int = 10,
        vector_col: str = "vector",
        pad: bool = False,
        with_ties: bool = False,
        spread: bool = True,
    ) -> DataFrame:
        if self._bc is not None:
            return search_broadcast(
                queries, self._bc, k, nprobe, query_col, vector_col, self.item_type, pad, with_ties, spread=spread
            )
        return search_partitioned(
            queries.withColumnRenamed(vector_col, self.vector_col) if vector_col != self.vector_col else queries,
            self.lists, self.centroids, k, nprobe, query_col, self.item_col, self.vector_col, pad, with_ties,
        )

    def close(self) -> None:
        if self._bc is not None:
            self._bc.unpersist()
            self._bc = None
