"""k-means training of the cell centres, as Spark jobs.

Every round is one distributed pass: each task assigns points to the nearest
centre (``mapInArrow`` with the broadcast centres) and adds them up per cell in
NumPy, so at most ``nlist`` partial rows per partition are shuffled to a
``groupBy``.  Only the ``nlist x dim`` sums come back to the driver.  Points that
the centres' moves cannot have brought into another cell are left out (see
:class:`LloydRounds`).

Reproducibility: coordinates are summed in fixed point, ``floor(x * scale)``
as 64-bit integers, so a round's result does not depend on row order or
partitioning; the mean is ``sum / count / scale``.  The scale is the largest power
of two at which no sum can overflow, unless the caller sets one.  A cell that receives no
point keeps its centre.  The starting centres are the first ``nlist`` points
in the order of the MD5 hex digest of ``seed`` followed by the point's ID text,
then the ID and the vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark.operators.cells import CentroidSet, _arrow_schema, _broadcast
from recallspark.operators.kernels import exact_topk, vectors_to_matrix
from recallspark.session import checkpoint_root

FIXED_POINT_SCALE = float(1 << 20)
POINTS_PER_CELL = 256
#: How far a centre may be from the mean of its members, as a share of the largest coordinate.
TOLERANCE = 5e-4


@dataclass
class TrainedCentres:
    centroids: CentroidSet
    members: np.ndarray
    rounds: int
    converged: bool

    def to_dataframe(self, spark) -> DataFrame:
        rows = [
            (int(c), [float(v) for v in row], int(m))
            for c, row, m in zip(self.centroids.cells, self.centroids.matrix, self.members)
        ]
        return spark.createDataFrame(rows, "cell bigint, centroid array<double>, members bigint")


def default_nlist(valid_items: int, full: int = 100, small: int = 16, threshold: int = 1000) -> int:
    """The cell count of the retrieval jobs: 100, or 16 for fewer than 1,000 items, and never more than items."""
    return min(valid_items, full if valid_items >= threshold else small)


def training_sample(
    items: DataFrame,
    nlist: int,
    points_per_cell: int = POINTS_PER_CELL,
    seed: str = "",
    id_col: str = "id",
    vector_col: str = "vector",
) -> DataFrame:
    """At most ``points_per_cell * nlist`` rows drawn without replacement, reproducibly.

    Rows are ranked by a 64-bit hash of the seed and the row's content (then by
    the content itself), and the first ones are kept: the same input and seed
    give the same sample whatever the partitioning.  The top-N runs as a
    per-partition partial sort, so only ``N`` rows ever meet in one task.
    """
    n = points_per_cell * nlist
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(vector_col))
    return items.orderBy(key, F.col(id_col), F.col(vector_col)).limit(n).select(id_col, vector_col)


def initial_centres(
    points: DataFrame, nlist: int, seed: str = "", id_col: str = "id", vector_col: str = "vector"
) -> np.ndarray:
    order_key = F.md5(F.concat(F.lit(seed), F.col(id_col).cast("string")))
    rows = points.orderBy(order_key, F.col(id_col), F.col(vector_col)).limit(nlist).select(vector_col).collect()
    return np.array([[float(v) for v in r[0]] for r in rows], dtype=np.float64)


def _sum_rows(cells: np.ndarray, counts: np.ndarray, sums: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts), *(pa.array(column) for column in sums.T)], schema=schema)


class LloydRounds:
    """Rounds of k-means over one set of points that only score the points whose cell can have changed.

    Now and then all points are scored.  Each then keeps its cell and its slack: how much
    farther its second nearest centre is than its nearest.  As long as no centre is more than
    half of that away from where it was, the point stays in its cell (by the triangle
    inequality) and Spark does not even hand it to a Python worker.  Sums are exact integers, so
    adding and subtracting the points that moved gives what a sum over all points would.
    """

    def __init__(self, points: DataFrame, scale: float, total: int, vector_col: str = "vector"):
        self.points, self.scale, self.total, self.vector_col = points, scale, total, vector_col
        self.scored: DataFrame | None = None
        self.origin = self.counts = self.sums = None
        #: Points scored in each round, and those since all were scored.
        self.work: list[int] = []
        self.since = 0

    def run(self, centres: CentroidSet) -> tuple[np.ndarray, np.ndarray]:
        """The mean of every cell's members (the old centre if it has none) and their numbers."""
        if self.scored is None:
            self._score_all(centres)
            counts, sums = self.counts, self.sums
            self.work.append(self.total)
        else:
            moved = float(np.sqrt(((centres.matrix - self.origin) ** 2).sum(1).max()))
            open_points = self.scored.where(F.col("slack") <= 2 * moved)
            counts, sums, scored = self._add_up(open_points, centres)
            counts, sums = self.counts + counts, self.sums + sums
            self.work.append(scored)
            self.since += scored
            if self.since > self.total:
                self.close()  # the next round starts from the centres as they are then
        new, filled = centres.matrix.copy(), counts > 0
        new[filled] = sums[filled].astype(np.float64) / counts[filled, None] / self.scale
        return new, counts

    def close(self) -> None:
        if self.scored is not None:
            self.scored.unpersist()
            self.scored, self.since = None, 0

    def _score_all(self, centres: CentroidSet) -> None:
        bc, vector_col = _broadcast(self.points, centres), self.vector_col

        def score(batches):
            matrix = bc.value.matrix
            for batch in batches:
                q = vectors_to_matrix(batch.column(0), matrix.shape[1])
                rows, cols, dist = exact_topk(q, matrix, 2)
                first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[: len(rows)])
                near = np.sqrt(dist[first])
                far = np.sqrt(dist[first + 1]) if len(matrix) > 1 else np.full(len(q), np.inf)
                # Less a margin far above the rounding errors of the distances.
                slack = far - near - 1e-9 * np.where(np.isinf(far), 0, far)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cols[first]), pa.array(slack)], [vector_col, "at", "slack"])

        vectors = self.points.select(vector_col)
        schema = T.StructType([*vectors.schema.fields, T.StructField("at", T.LongType()), T.StructField("slack", T.DoubleType())])
        self.scored, self.origin = vectors.mapInArrow(score, schema).persist(StorageLevel.MEMORY_AND_DISK), centres.matrix
        self.counts, self.sums, _ = self._add_up(self.scored, None, centres.dim, len(centres))

    def _add_up(self, points: DataFrame, centres: CentroidSet | None, dim: int = 0, nlist: int = 0):
        """Members and coordinate sums of all cells, or what changes in them with other centres; and the points looked at."""
        dim, nlist = (centres.dim, len(centres)) if centres is not None else (dim, nlist)
        bc, scale = _broadcast(points, centres), self.scale
        fields = [T.StructField(name, T.LongType()) for name in ("at", "n", *(f"s{i}" for i in range(dim)))]
        arrow_schema = _arrow_schema(T.StructType(fields))

        def partial(batches):
            counts, sums, seen = np.zeros(nlist, np.int64), np.zeros((nlist, dim), np.int64), 0
            for batch in batches:
                q, old = vectors_to_matrix(batch.column(0), dim), batch.column(1).to_numpy()
                seen += len(q)
                moves = [(old, 1)]
                if bc.value is not None:
                    new = exact_topk(q, bc.value.matrix, 1)[1] if len(q) else old
                    moved = new != old
                    q, moves = q[moved], [(old[moved], -1), (new[moved], 1)]
                if not len(q):
                    continue
                fixed = np.floor(q * scale).astype(np.int64)
                for at, sign in moves:
                    counts += sign * np.bincount(at, minlength=nlist)
                    order = np.argsort(at, kind="stable")
                    present, starts = np.unique(at[order], return_index=True)
                    sums[present] += sign * np.add.reduceat(fixed[order], starts, axis=0)
            hit = np.flatnonzero((counts != 0) | sums.any(1))
            yield _sum_rows(hit, counts[hit], sums[hit], arrow_schema)
            yield _sum_rows(np.array([-1]), np.array([seen]), np.zeros((1, dim), np.int64), arrow_schema)

        partials = points.select(self.vector_col, "at").mapInArrow(partial, T.StructType(fields))
        found = partials.groupBy("at").agg(*(F.sum(field.name).alias(field.name) for field in fields[1:])).toArrow()
        table = np.stack([column.to_numpy() for column in found.columns], axis=1).astype(np.int64)
        cells, seen = table[table[:, 0] >= 0], table[table[:, 0] < 0, 1].sum()
        counts, sums = np.zeros(nlist, np.int64), np.zeros((nlist, dim), np.int64)
        counts[cells[:, 0]], sums[cells[:, 0]] = cells[:, 1], cells[:, 2:]
        return counts, sums, int(seen)


def largest_coordinate(points: DataFrame, vector_col: str = "vector") -> float:
    spread = points.agg(F.max(F.array_max(F.transform(vector_col, lambda x: F.abs(x))))).first()[0]
    return float(spread or 0.0)


def fixed_point_scale(largest: float, rows: int) -> float:
    """The largest power of two at which ``rows`` coordinates up to ``largest`` add up within 62 bits."""
    if largest == 0:
        return FIXED_POINT_SCALE
    return math.ldexp(1.0, min(1000, 61 - math.frexp(largest)[1] - max(rows, 1).bit_length()))


def train_centroids(
    items: DataFrame,
    nlist: int,
    rounds: int | None = None,
    max_rounds: int | None = None,
    seed: str = "",
    points_per_cell: int | None = POINTS_PER_CELL,
    scale: float | None = None,
    id_col: str = "id",
    vector_col: str = "vector",
    tolerance: float = TOLERANCE,
) -> TrainedCentres:
    """Learn ``nlist`` centres from the item vectors by Lloyd's k-means.

    With ``rounds`` a fixed number of rounds runs, each over all items; otherwise rounds repeat
    until no coordinate of a centre differs from the mean of its members by more than
    ``tolerance`` times the largest coordinate.  If that takes more than ``max_rounds``
    rounds the job fails; by default there is no limit.  When the
    items then exceed ``points_per_cell * nlist`` rows, training starts on a
    reproducible sample and continues over all items until it is stable
    again, so the final centres are a fixed point of the whole set.
    Without any items there are no centres.
    """
    checkpoint_root(items.sparkSession)
    pts = items.select(id_col, vector_col)
    total = pts.count()
    if total < nlist:
        raise ValueError(f"k-means needs at least nlist={nlist} items, got {total}")
    if nlist == 0:
        return TrainedCentres(CentroidSet(np.zeros(0, np.int64), np.zeros((0, 0))), np.zeros(0, np.int64), 0, True)
    use_sample = rounds is None and points_per_cell is not None and total > points_per_cell * nlist
    # The checkpoint cuts the lineage: a lost executor rereads it.
    pts = pts.checkpoint()
    stages = [(pts, total)]
    if use_sample:
        sample = training_sample(pts, nlist, points_per_cell, seed, id_col, vector_col).checkpoint()
        stages.insert(0, (sample, points_per_cell * nlist))
    cells = np.arange(nlist, dtype=np.int64)
    centres = CentroidSet(cells=cells, matrix=initial_centres(stages[0][0], nlist, seed, id_col, vector_col))
    members = np.zeros(nlist, dtype=np.int64)
    done = 0
    converged = False
    largest = largest_coordinate(pts, vector_col) if rounds is None or scale is None else 0.0
    scale = scale or fixed_point_scale(largest, total)
    for stage, size in stages:
        lloyd = LloydRounds(stage, scale, size, vector_col)
        converged = False
        while done != rounds:
            new, members = lloyd.run(centres)
            done += 1
            if rounds is None and np.abs(new - centres.matrix).max() <= tolerance * largest:
                converged = True  # these centres were tested, with these members
                break
            if rounds is None and done == max_rounds:
                raise RuntimeError(f"the centres still move after {max_rounds} rounds")
            centres = CentroidSet(cells=cells, matrix=new)
        lloyd.close()
    return TrainedCentres(centroids=centres, members=members, rounds=done, converged=converged)
