"""The inverted-file index: centres plus inverted lists, built once and reusable.

``IvfIndex`` is a small value holding the centre set (``nlist x dim``, on the
driver) and the inverted lists as a DataFrame ``(cell, <id>, vector)``.  It can
be saved as two tables and loaded again, so later searches skip training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallspark.operators.cells import CentroidSet, assign_cells, collect_centroids
from recallspark.operators.knn import DEFAULT_BROADCAST_BYTES, collect_lists, knn_search, search_broadcast
from recallspark.operators.training import train_centroids

#: Up to this many items, an exhaustive search scores all of them.
FEWEST_IN_CELLS = 8192
#: Cells for the items of an exhaustive search; more would cost more to order than they save.
MOST_CELLS = 100


@dataclass
class IvfIndex:
    centroids: CentroidSet
    lists: DataFrame
    id_col: str
    vector_col: str = "vector"

    @classmethod
    def build(
        cls, items: DataFrame, centroids: CentroidSet, id_col: str, vector_col: str = "vector"
    ) -> IvfIndex:
        """Put every item row in the cell of its nearest centre (ties to the lower cell)."""
        lists = assign_cells(items.select(id_col, vector_col), centroids, vector_col).select(
            "cell", id_col, vector_col
        )
        return cls(centroids=centroids, lists=lists, id_col=id_col, vector_col=vector_col)

    def save(self, path: str, mode: str = "overwrite") -> IvfIndex:
        """Write the centre table and the list table under ``path``; returns the index read back."""
        spark = self.lists.sparkSession
        self.centroids.to_dataframe(spark).coalesce(1).write.mode(mode).parquet(f"{path}/centroids")
        self.lists.write.mode(mode).parquet(f"{path}/lists")
        return IvfIndex.load(spark, path, self.id_col, self.vector_col)

    @classmethod
    def load(cls, spark: SparkSession, path: str, id_col: str, vector_col: str = "vector") -> IvfIndex:
        centroids = collect_centroids(spark.read.parquet(f"{path}/centroids"), may_be_empty=True)
        lists = spark.read.parquet(f"{path}/lists")
        return cls(centroids=centroids, lists=lists, id_col=id_col, vector_col=vector_col)

    def search(
        self,
        queries: DataFrame,
        query_col: str,
        k: int = 100,
        nprobe: int = 10,
        pad: bool = False,
        plan: str = "auto",
        broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
        with_ties: bool = False,
    ) -> DataFrame:
        """``query_id, item_id, ranking, distance`` for the ``k`` nearest items in the probed cells."""
        return knn_search(
            queries,
            self.lists,
            self.centroids,
            k=k,
            nprobe=nprobe,
            query_col=query_col,
            item_col=self.id_col,
            vector_col=self.vector_col,
            pad=pad,
            plan=plan,
            broadcast_bytes=broadcast_bytes,
            with_ties=with_ties,
        )


def exact_knn(
    queries: DataFrame,
    items: DataFrame,
    query_col: str,
    item_col: str,
    k: int = 100,
    vector_col: str = "vector",
    pad: bool = False,
    plan: str = "auto",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    with_ties: bool = False,
    dim: int = 64,
) -> DataFrame:
    """Exhaustive k-nearest-neighbour join: every item is a candidate for every query.

    Many items are first put into cells, whose centres take two rounds of k-means.  The rows are the same, but
    most cells are then too far from a query to be searched (see :func:`~recallspark.operators.knn.nearest_of_all`).
    """
    if plan == "auto" and FEWEST_IN_CELLS < (n := items.count()) <= broadcast_bytes // (dim * 4 + 16):
        index = _in_cells(items, n, item_col, vector_col)
        some = index.centroids
        return knn_search(
            queries, index.lists, index.centroids, k, len(some), query_col, item_col, vector_col, pad,
            broadcast_bytes=broadcast_bytes, with_ties=with_ties,
        )
    return knn_search(
        queries,
        items,
        None,
        k=k,
        nprobe=1,
        query_col=query_col,
        item_col=item_col,
        vector_col=vector_col,
        pad=pad,
        plan=plan,
        broadcast_bytes=broadcast_bytes,
        with_ties=with_ties,
        dim=dim,
    )


def _in_cells(items: DataFrame, count: int, item_col: str, vector_col: str) -> IvfIndex:
    trained = train_centroids(items, min(MOST_CELLS, math.isqrt(count)), rounds=2, id_col=item_col, vector_col=vector_col)
    return IvfIndex.build(items, trained.centroids, item_col, vector_col)


def with_nearest(
    rows: DataFrame,
    items: DataFrame,
    item_col: str,
    k: int = 100,
    vector_col: str = "vector",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    dim: int = 64,
) -> DataFrame:
    """``rows`` with ``near``: the ``k`` nearest of all ``items`` in order, as an array of ``distance`` and ``item_col``.

    The rows are those of :func:`exact_knn`, but ``rows`` are never shuffled, whatever other
    columns they have, as long as the items can be broadcast.
    """
    keyed = rows.select(F.struct(*rows.columns).alias("query"), vector_col)
    n, kind = items.count(), items.schema[item_col].dataType
    if n * (dim * 4 + 16) <= broadcast_bytes:
        index = _in_cells(items, n, item_col, vector_col) if n > FEWEST_IN_CELLS else None
        centres, lists = (index.centroids, index.lists) if index else (None, items)
        sent = collect_lists(lists, item_col, vector_col, centres, broadcast_bytes)
        found = search_broadcast(keyed, sent, k, len(centres) if centres else 1, "query", vector_col, kind, per_query=True)
        pairs = F.arrays_zip(F.col("distances").alias("distance"), F.col("item_ids").alias(item_col))
        return found.select("query_id.*", pairs.alias("near"))
    # Row numbers tell equal rows apart; the checkpoint keeps them.
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = exact_knn(numbered, items, "_row", item_col, k, vector_col, plan="partitioned", dim=dim)
    pair = F.struct("distance", F.col("item_id").alias(item_col))
    near = found.groupBy(F.col("query_id").alias("_row")).agg(F.sort_array(F.collect_list(pair)).alias("near"))
    none = F.array().cast(near.schema["near"].dataType)
    return numbered.join(near, "_row", "left").select(*rows.columns, F.coalesce("near", none).alias("near"))
