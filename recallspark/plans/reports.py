"""Reports on the vectors, the index and search quality.

They answer the questions a retrieval run raises: how much of the input was
usable, how uneven the cells are, how much work each cell will get, which
players cannot get a full result, which clubs are never or always
recommended, and how much of the exact answer the inverted-file search finds.
All of them are distributed DataFrame plans; only per-cell tables (``nlist``
rows) are ever collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark.functions.ids import role_num
from recallspark.functions.vectors import DEFAULT_DIM, split_wide, vector_status
from recallspark.operators.cells import CentroidSet, assign_cells, probe_candidates, probe_cells
from recallspark.operators.index import IvfIndex, exact_knn
from recallspark.operators.knn import DEFAULT_BROADCAST_BYTES, collect_lists, count_probe_hits, index_hits


def cells_frame(spark, centroids: CentroidSet) -> DataFrame:
    return spark.createDataFrame([(int(c),) for c in centroids.cells], "cell bigint")


def list_counts(lists: DataFrame) -> dict[int, int]:
    """Rows per cell of an inverted-list table (at most ``nlist`` entries)."""
    return {int(r["cell"]): int(r["n"]) for r in lists.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}


def vector_validation_summary(tables: dict[str, DataFrame], dim: int = DEFAULT_DIM) -> DataFrame:
    """Per source table and status: rows and distinct IDs (IDs compared as stored)."""
    parts = []
    for label, df in tables.items():
        ident, coords = split_wide(df, dim)
        parts.append(
            df.select(F.lit(label).alias("source"), vector_status(coords).alias("status"), F.col(ident).cast("string").alias("id"))
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("id").alias("id_count")
    )


def inverted_list_sizes(index: IvfIndex) -> DataFrame:
    """Per cell, empty ones included: rows, distinct IDs and share of all rows."""
    spark = index.lists.sparkSession
    per_cell = index.lists.groupBy("cell").agg(
        F.count(F.lit(1)).alias("club_rows"), F.countDistinct(index.id_col).alias("distinct_clubs")
    )
    out = cells_frame(spark, index.centroids).join(per_cell, "cell", "left").fillna(0, ["club_rows", "distinct_clubs"])
    total = F.sum("club_rows").over(Window.partitionBy())
    return out.select(
        "cell", "club_rows", "distinct_clubs", F.try_divide(F.col("club_rows"), total).cast("double").alias("share")
    )


def probe_load_per_cell(queries: DataFrame, index: IvfIndex, nprobe: int, vector_col: str = "vector") -> DataFrame:
    """Per cell: query rows probing it, list rows in it, and the distance computations that makes."""
    spark = queries.sparkSession
    probes = probe_cells(queries.select(vector_col), index.centroids, nprobe, vector_col)
    per_cell = probes.groupBy("cell").agg(F.count(F.lit(1)).alias("probes"))
    sizes = index.lists.groupBy("cell").agg(F.count(F.lit(1)).alias("club_rows"))
    out = (
        cells_frame(spark, index.centroids)
        .join(per_cell, "cell", "left")
        .join(sizes, "cell", "left")
        .fillna(0, ["probes", "club_rows"])
    )
    return out.select("cell", "probes", "club_rows", (F.col("probes") * F.col("club_rows")).alias("pairs"))


def candidate_counts(
    queries: DataFrame, index: IvfIndex, nprobe: int, k: int, query_col: str, vector_col: str = "vector"
) -> DataFrame:
    """Per query row: the list rows in its probed cells and whether that is fewer than ``k``."""
    counted = probe_candidates(queries.select(query_col, vector_col), index.centroids, list_counts(index.lists), nprobe, vector_col)
    return counted.select(query_col, "candidates", (F.col("candidates") < k).alias("short"))


def club_hit_counts(
    queries: DataFrame,
    index: IvfIndex,
    nprobe: int,
    k: int,
    query_col: str,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Per item ID: its list rows and the (query row, item row) pairs where it is recommended.

    A pair is a hit when the item row is a candidate of the query row at a
    distance no greater than the query's ``k``-th smallest candidate distance,
    so all tied items count.  Items never recommended have 0 hits.
    """
    hits = index.search(queries, query_col, k, nprobe, with_ties=True, broadcast_bytes=broadcast_bytes)
    per_item = hits.groupBy(F.col("item_id").alias(index.id_col)).agg(F.count(F.lit(1)).alias("hits"))
    rows = index.lists.groupBy(index.id_col).agg(F.count(F.lit(1)).alias("club_rows"))
    return rows.join(per_item, index.id_col, "left").select(
        index.id_col, "club_rows", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")
    )


def _row_keyed(queries: DataFrame, query_col: str, vector_col: str) -> DataFrame:
    """Give every query row its own key (ID plus scan position), so repeated rows stay apart."""
    return queries.select(
        F.struct(F.col(query_col).alias("qid"), F.monotonically_increasing_id().alias("row")).alias("qkey"),
        F.col(vector_col).alias("vector"),
    )


def _partitioned_probe_hits(
    queries: DataFrame,
    lists: DataFrame,
    centroids: CentroidSet,
    k: int,
    nprobes: Sequence[int],
    query_col: str,
    item_col: str,
    vector_col: str,
    most: int,
) -> DataFrame:
    """``hits`` as :func:`count_probe_hits` gives them, for item lists that are too large to broadcast."""
    # Cut lineage so that every branch below sees the same row keys.
    q = _row_keyed(queries, query_col, vector_col).checkpoint()
    lists = lists.select(F.struct(F.col(item_col).alias("id"), F.col("cell")).alias("item"), vector_col)
    exact = exact_knn(q, lists, "qkey", "item", k, vector_col, plan="partitioned", with_ties=True)
    found = exact.select(F.col("query_id").alias("qkey"), F.col("item_id.cell").alias("cell"))
    probes = probe_cells(q, centroids, max(nprobes), vector_col).select("qkey", "cell", "probe")
    per_query = found.join(probes, ["qkey", "cell"]).groupBy("qkey").agg(
        F.array(*[F.least(F.count(F.when(F.col("probe") < p, 1)), F.lit(most)) for p in nprobes]).alias("hits")
    )
    none = F.array(*[F.lit(0).cast("bigint") for _ in nprobes])
    return q.select("qkey").join(per_query, "qkey", "left").select(F.coalesce("hits", none).alias("hits"))


def recall_by_nprobe(
    queries: DataFrame,
    items: DataFrame,
    centroids: CentroidSet,
    k: int,
    nprobes: Sequence[int],
    query_col: str,
    item_col: str,
    vector_col: str = "vector",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Recall of the inverted-file search against the exact top-``k``, per ``nprobe``.

    For a query row, ``r`` is its ``k``-th smallest distance to any item (the
    largest with fewer items) and ``m = min(k, items)``; recall at ``p`` is the
    number of items in its ``p`` nearest cells at distance ``<= r``, capped at
    ``m``, over ``m``.  Ties never lower it.  One row per distinct effective
    ``nprobe`` (capped at the number of cells): query rows, mean and minimum.
    Without centres there are no rows.
    """
    ncell = len(centroids)
    if not ncell:
        return queries.sparkSession.createDataFrame([], "nprobe int, players bigint, mean_recall double, min_recall double")
    effective = sorted({min(int(p), ncell) for p in nprobes})
    n_items = items.count()
    m = min(k, n_items)
    lists = assign_cells(items.select(item_col, vector_col), centroids, vector_col)
    if n_items and n_items * (centroids.dim * 4 + 16) <= broadcast_bytes:
        collected = collect_lists(lists, item_col, vector_col, centroids, broadcast_bytes)
        capped = count_probe_hits(queries, collected, k, effective, vector_col)
    else:
        capped = _partitioned_probe_hits(queries, lists, centroids, k, effective, query_col, item_col, vector_col, m)
    return _recall_figures(capped, "nprobe", effective, m)


def _recall_figures(capped: DataFrame, label: str, values: Sequence[int], most: int) -> DataFrame:
    """Query rows, mean and minimum recall for each entry of the ``hits`` arrays, named by ``values``."""
    named = F.array(*[F.struct(F.lit(v).alias(label), F.col("hits")[i].alias("hits")) for i, v in enumerate(values)])
    # Hits are integers: the mean is one exact division, independent of summation order.
    stacked = capped.select(F.inline(named))
    agg = stacked.groupBy(label).agg(
        F.count(F.lit(1)).alias("players"), F.sum("hits").alias("total"), F.min("hits").alias("least")
    )
    return agg.select(
        F.col(label).cast("int"),
        "players",
        (F.col("total").cast("double") / (F.col("players") * F.lit(most)).cast("double")).alias("mean_recall"),
        (F.col("least").cast("double") / F.lit(float(most))).alias("min_recall"),
    )


def recall_by_index(
    queries: DataFrame,
    items: DataFrame,
    indexes: Sequence[tuple[CentroidSet, int]],
    k: int,
    query_col: str,
    item_col: str,
    vector_col: str = "vector",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Recall as in :func:`recall_by_nprobe` for several indexes of one item table, each with its ``nprobe``.

    Every query's nearest items are searched once for all of them.  One row per index:
    ``nlist`` (its cells, all different), query rows, mean and minimum.
    """
    n_items, finest = items.count(), max(range(len(indexes)), key=lambda i: len(indexes[i][0]))
    if n_items * (indexes[finest][0].dim * 4 + 16 + 8 * len(indexes)) > broadcast_bytes:
        each = [
            recall_by_nprobe(queries, items, centres, k, (nprobe,), query_col, item_col, vector_col, broadcast_bytes)
            .select(F.lit(len(centres)).alias("nlist"), "players", "mean_recall", "min_recall")
            for centres, nprobe in indexes
        ]
        return reduce(DataFrame.unionByName, each)
    placed = items.select(vector_col)
    for i, (centres, _) in enumerate(indexes):
        by_position = CentroidSet(np.arange(len(centres)), centres.matrix)
        placed = assign_cells(placed, by_position, vector_col).drop("distance").withColumnRenamed("cell", f"cell{i}")
    cells = F.struct(*[f"cell{i}" for i in range(len(indexes))])
    lists = placed.select(cells.alias("cells"), F.col(f"cell{finest}").alias("cell"), vector_col)
    nearest = CentroidSet(np.arange(len(indexes[finest][0])), indexes[finest][0].matrix)
    collected = collect_lists(lists, "cells", vector_col, nearest, broadcast_bytes)
    probes = [(centres.matrix, nprobe) for centres, nprobe in indexes]
    capped = count_probe_hits(queries, collected, k, probes, vector_col, index_hits)
    return _recall_figures(capped, "nlist", [len(centres) for centres, _ in indexes], min(k, n_items))


def check_same_distances(found: DataFrame, expected: DataFrame) -> None:
    """Fail if two search results differ in more than the choice among items at the same distance.

    Ranks and distances are added up as hashes per query ID before they are shuffled.
    """
    code = F.pmod(F.xxhash64("ranking", "distance"), F.lit(1 << 32))
    sides = found.select("query_id", F.lit(1).alias("side"), code.alias("code")).unionByName(
        expected.select("query_id", F.lit(-1).alias("side"), code.alias("code"))
    )
    sums = sides.groupBy("query_id").agg(F.sum("side").alias("more"), F.sum(F.col("side") * F.col("code")).alias("other"))
    wrong = sums.where("more <> 0 or other <> 0").select("query_id").limit(5).collect()
    if wrong:
        raise RuntimeError(f"the search differs from the exhaustive one, for example for {[row[0] for row in wrong]}")


def nearest_item(
    queries: DataFrame,
    items: DataFrame,
    query_col: str,
    item_col: str,
    vector_col: str = "vector",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Per query row: the nearest item (lowest ID among ties), its distance and how many items tie."""
    q = _row_keyed(queries, query_col, vector_col)
    best = exact_knn(q, items, "qkey", item_col, 1, vector_col, with_ties=True, broadcast_bytes=broadcast_bytes)
    return best.groupBy("query_id").agg(
        F.min_by("item_id", "ranking").alias(item_col),
        F.min("distance").alias("distance"),
        F.count(F.lit(1)).alias("tied"),
    ).select(F.col("query_id.qid").alias(query_col), item_col, "distance", "tied")


def centroid_check(centroids: DataFrame, cell_col: str = "cell", vector_col: str = "centroid") -> DataFrame:
    """Per cell: length, whether every element is finite, and the lowest other cell it duplicates."""
    c = F.col(vector_col)
    finite = F.coalesce(F.forall(c, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
    lowest = F.min(cell_col).over(Window.partitionBy(vector_col))
    return centroids.select(
        F.col(cell_col).alias("cell"),
        F.size(c).cast("int").alias("dims"),
        finite.alias("finite"),
        F.when(lowest < F.col(cell_col), lowest).alias("duplicate_of"),
    )


def normalized_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Every distinct ID text with its integer value (null when not a numeric 64-bit ID)."""
    return df.select(id_col).distinct().select(id_col, role_num(F.col(id_col)).alias("role_num"))


def id_collisions(df: DataFrame, id_col: str) -> DataFrame:
    """Numbers exported under two or more spellings, with the spellings and their row count."""
    keyed = df.select(F.col(id_col), role_num(F.col(id_col)).alias("role_num")).where(F.col("role_num").isNotNull())
    grouped = keyed.groupBy("role_num").agg(
        F.sort_array(F.collect_set(id_col)).alias("spellings"), F.count(F.lit(1)).alias("row_count")
    )
    return grouped.where(F.size("spellings") >= 2)
