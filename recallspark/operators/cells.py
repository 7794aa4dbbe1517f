"""Cell operators of an inverted-file index: assignment, probing, distances to centres.

The centre table has ``nlist`` rows and is the only thing broadcast; the
vectors themselves stream through ``mapInArrow`` in Arrow batches, so no
operator here shuffles.  Ties between equally distant centres always go to
the lower cell number, so a centre that copies another never wins against it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark.operators.kernels import all_pairs_ordered, exact_topk, vectors_to_matrix
from recallspark.session import ship_package

# Upper bound on cells x dimensions held by every task (8 MB of doubles).
MAX_CENTROID_VALUES = 1 << 20


@dataclass
class CentroidSet:
    """Centres sorted by cell number; small by construction (``nlist x dim``)."""

    cells: np.ndarray
    matrix: np.ndarray

    @property
    def dim(self) -> int:
        return int(self.matrix.shape[1])

    def __len__(self) -> int:
        return int(self.cells.shape[0])

    def to_dataframe(self, spark) -> DataFrame:
        rows = [(int(c), [float(v) for v in row]) for c, row in zip(self.cells, self.matrix)]
        schema = "cell bigint, centroid array<double>"
        return spark.createDataFrame(rows, schema)


def collect_centroids(
    centroids: DataFrame,
    cell_col: str = "cell",
    vector_col: str = "centroid",
    dim: int | None = None,
    may_be_empty: bool = False,
) -> CentroidSet:
    """Bring a centre table to the driver after checking that it is small and usable."""
    n = centroids.count()
    if n == 0 and may_be_empty:
        return CentroidSet(np.zeros(0, np.int64), np.zeros((0, dim or 0)))
    if n == 0:
        raise ValueError("the centre table is empty")
    width = dim or 1
    if n * width > MAX_CENTROID_VALUES:
        raise ValueError(f"{n} centres are too many to broadcast")
    tbl = centroids.select(
        F.col(cell_col).cast("bigint").alias("cell"), F.col(vector_col).cast("array<double>").alias("c")
    ).toArrow()
    cells = tbl.column("cell").to_numpy()
    if len(np.unique(cells)) != len(cells):
        raise ValueError("a cell number appears twice in the centre table")
    vecs = tbl.column("c").combine_chunks()
    if vecs.null_count:
        raise ValueError("a centre is null")
    matrix = vectors_to_matrix(vecs)
    if dim is not None and matrix.shape[1] != dim:
        raise ValueError(f"centres have {matrix.shape[1]} coordinates, expected {dim}")
    if not np.all(np.isfinite(matrix)):
        raise ValueError("a centre has a null, NaN or infinite coordinate")
    order = np.argsort(cells, kind="stable")
    return CentroidSet(cells=cells[order].astype(np.int64), matrix=np.ascontiguousarray(matrix[order]))


def _broadcast(df: DataFrame, value):
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(value)


def _with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


def assign_cells(items: DataFrame, centroids: CentroidSet, vector_col: str = "vector") -> DataFrame:
    """Add ``cell`` (nearest centre, ties to the lower cell) and ``distance`` to it."""
    bc = _broadcast(items, centroids)
    out_schema = _with_fields(
        items.schema, T.StructField("cell", T.LongType()), T.StructField("distance", T.DoubleType())
    )

    def assign(batches):
        cs: CentroidSet = bc.value
        for batch in batches:
            q = vectors_to_matrix(batch.column(vector_col), cs.dim)
            rows, cols, dist = exact_topk(q, cs.matrix, 1)
            cell = np.zeros(batch.num_rows, dtype=np.int64)
            best = np.zeros(batch.num_rows)
            cell[rows] = cs.cells[cols]
            best[rows] = dist
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(cell), pa.array(best)], schema=_arrow_schema(out_schema)
            )

    return items.mapInArrow(assign, out_schema)


def probe_cells(
    queries: DataFrame, centroids: CentroidSet, nprobe: int, vector_col: str = "vector"
) -> DataFrame:
    """One row per query row and probe rank: its ``nprobe`` nearest cells.

    Adds ``probe`` (0 for the nearest), ``cell`` and ``distance``; ``nprobe``
    above the number of cells means every cell.
    """
    if nprobe < 1:
        raise ValueError("nprobe must be at least 1")
    bc = _broadcast(queries, centroids)
    out_schema = _with_fields(
        queries.schema,
        T.StructField("probe", T.IntegerType()),
        T.StructField("cell", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    )
    arrow_schema = _arrow_schema(out_schema)

    def probe(batches):
        cs: CentroidSet = bc.value
        for batch in batches:
            q = vectors_to_matrix(batch.column(vector_col), cs.dim)
            rows, cols, dist = exact_topk(q, cs.matrix, nprobe)
            counts = np.bincount(rows, minlength=batch.num_rows)
            starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
            rank = np.arange(len(rows)) - starts[rows]
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                list(taken.columns)
                + [pa.array(rank.astype(np.int32)), pa.array(cs.cells[cols]), pa.array(dist)],
                schema=arrow_schema,
            )

    return queries.mapInArrow(probe, out_schema)


def cells_in_reach(queries: DataFrame, centroids: CentroidSet, radii: dict[int, float], vector_col: str = "vector") -> DataFrame:
    """One row per query row and ``cell`` that can hold a vector within the squared distance ``reach`` of the query.

    ``radii`` maps each cell that has members to the squared distance of the farthest one from its centre.
    """
    radius = np.sqrt([radii.get(int(c), np.nan) for c in centroids.cells])
    bc = _broadcast(queries, (centroids, radius))
    out_schema = _with_fields(queries.schema, T.StructField("cell", T.LongType()))
    arrow_schema = _arrow_schema(out_schema)

    def within(batches):
        cs, radius = bc.value
        for batch in batches:
            far = np.sqrt(all_pairs_ordered(vectors_to_matrix(batch.column(vector_col), cs.dim), cs.matrix))
            reach = np.sqrt(batch.column("reach").to_numpy())[:, None]
            # The margin is far above the rounding errors of the distances; cells without members never count.
            rows, cols = np.nonzero(far - radius <= reach + 1e-9 * (far + radius))
            for lo in range(0, len(rows), batch.num_rows):
                taken = batch.take(pa.array(rows[lo : lo + batch.num_rows]))
                cells = pa.array(cs.cells[cols[lo : lo + batch.num_rows]])
                yield pa.RecordBatch.from_arrays([*taken.columns, cells], schema=arrow_schema)

    return queries.mapInArrow(within, out_schema)


def distances_to_centroids(
    queries: DataFrame, centroids: CentroidSet, vector_col: str = "vector"
) -> DataFrame:
    """One row per query row and cell with the squared distance between them."""
    bc = _broadcast(queries, centroids)
    out_schema = _with_fields(
        queries.schema, T.StructField("cell", T.LongType()), T.StructField("distance", T.DoubleType())
    )
    arrow_schema = _arrow_schema(out_schema)

    def dists(batches):
        cs: CentroidSet = bc.value
        ncell = len(cs)
        for batch in batches:
            q = vectors_to_matrix(batch.column(vector_col), cs.dim)
            d = all_pairs_ordered(q, cs.matrix)
            rows = np.repeat(np.arange(batch.num_rows), ncell)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                list(taken.columns) + [pa.array(np.tile(cs.cells, batch.num_rows)), pa.array(d.ravel())],
                schema=arrow_schema,
            )

    return queries.mapInArrow(dists, out_schema)


def probe_candidates(
    queries: DataFrame,
    centroids: CentroidSet,
    cell_sizes: dict[int, int],
    nprobe: int,
    vector_col: str = "vector",
) -> DataFrame:
    """Add ``candidates``: the items in the query's ``nprobe`` nearest cells (one row per query row).

    ``cell_sizes`` maps a cell to its list length (``nlist`` entries).
    """
    bc = _broadcast(queries, centroids)
    sizes = np.array([int(cell_sizes.get(int(c), 0)) for c in centroids.cells], dtype=np.int64)
    out_schema = _with_fields(queries.schema, T.StructField("candidates", T.LongType()))
    arrow_schema = _arrow_schema(out_schema)

    def count(batches):
        cs: CentroidSet = bc.value
        for batch in batches:
            q = vectors_to_matrix(batch.column(vector_col), cs.dim)
            rows, cols, _ = exact_topk(q, cs.matrix, nprobe)
            total = np.bincount(rows, weights=sizes[cols], minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [pa.array(total)], schema=arrow_schema)

    return queries.mapInArrow(count, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
