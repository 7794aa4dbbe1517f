"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Every anchor is scored against all rows, in blocks: a task has one block of anchors and one
block of rows.  Before exact scoring, most work is settled by segment summaries.  A vector is
cut into segments, and of each segment its mean and its deviation are kept.  For two segments
of length ``L`` the inner product lies within ``L * (mean * mean +- deviation * deviation)``.
Pairs that these bounds leave open go on to shorter segments, and at last to the exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallspark.session import ship_package

#: Segments of a vector, from the coarsest summary to the finest.
LEVELS = (1, 4, 16)
#: Anchors and rows in a block, and rows scored at a time.
ANCHOR_BLOCK = 2048
ROW_BLOCK = 4096
TILE = 512


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A list column of vectors of one length as a matrix."""
    return vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the means and the deviations of all segments, both times the root of the segment's length.

    With that factor, the bounds of whole vectors are plain products of these matrices.
    """
    found = []
    for segments in LEVELS:
        starts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
        lengths = np.diff(np.append(starts, vectors.shape[1]))
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        apart = vectors - np.repeat(means, lengths, axis=1)
        found.append((means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, starts, axis=1))))
    return found


def best_in_windows(
    anchors: np.ndarray, rows: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` highest scores between ``low`` and ``high`` for each anchor and each of its windows.

    ``allowed(first, last)`` tells which of these rows each anchor may take.  Equal scores go
    to the earlier row.  Returns anchor, window, row and score of what was found.
    """
    scores = np.full((*low.shape, count), -np.inf)
    places = np.full(scores.shape, -1)
    anchor_levels, row_levels = summaries(anchors), summaries(rows)
    largest = np.sqrt((anchors**2).sum(1).max(initial=0) * (rows**2).sum(1).max(initial=0))
    margin = 0.5 + 1e-12 * largest  # above the rounding errors of the bounds
    for first in range(0, len(rows), TILE):
        # A row is of use if it can beat the last one found in some window.
        need = np.maximum(low, scores[:, :, -1]).min(1) - margin
        most = high.max(1) + margin
        live = allowed(first, min(first + TILE, len(rows)))
        who, which = np.arange(len(anchors)), np.arange(live.shape[1])
        for (mean, deviation), (row_mean, row_deviation) in zip(anchor_levels, row_levels, strict=True):
            keep, take = live.any(1), live.any(0)
            who, which, live = who[keep], which[take], live[keep][:, take]
            middle = mean[who] @ row_mean[first + which].T
            spread = deviation[who] @ row_deviation[first + which].T
            live &= (middle + spread >= need[who, None]) & (middle - spread <= most[who, None])
        keep, take = live.any(1), live.any(0)
        who, which, live = who[keep], which[take], live[keep][:, take]
        if not live.size:
            continue
        exact = np.where(live, anchors[who] @ rows[first + which].T, np.nan)
        for window in range(low.shape[1]):
            inside = (exact >= low[who, window, None]) & (exact <= high[who, window, None])
            better = inside & (exact > scores[who, window, -1:])
            some = np.flatnonzero(better.any(1))
            left = np.where(better[some], exact[some], -np.inf)
            found, at = [scores[who[some], window]], [places[who[some], window]]
            for _ in range(min(count, left.shape[1])):
                top = left.argmax(1)
                found.append(left[np.arange(len(some)), top][:, None])
                at.append(first + which[top][:, None])
                left[np.arange(len(some)), top] = -np.inf
            found, at = np.hstack(found), np.hstack(at)
            order = np.argsort(-found, axis=1, kind="stable")[:, :count]
            scores[who[some], window] = np.take_along_axis(found, order, 1)
            places[who[some], window] = np.take_along_axis(at, order, 1)
    anchor, window, rank = np.nonzero(scores > -np.inf)
    return anchor, window, places[anchor, window, rank], scores[anchor, window, rank]


def _start_search(count: int, low: int, high: int):
    """The search of one block of anchors in one block of rows.

    Anchors without known positives look for these, among the rows of their label; the others for negatives.
    """

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                            ("key", pa.int64()), ("score", pa.int64())])
        if not len(anchors) or not len(rows):
            return schema.empty_table()
        rows = rows.sort_by("row_key")
        keys, labels = rows["row_key"].to_numpy(), rows["row_label"].to_numpy()
        own, own_labels = anchors["key"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].combine_chunks()
        if positives.null_count:
            ids = scores = np.zeros((len(own), 1), np.int64)
            lows, highs = np.full((len(own), 1), -np.inf), np.full((len(own), 1), np.inf)
        else:
            sizes = positives.value_lengths().to_numpy()
            at = np.repeat(np.arange(len(own)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids, scores = np.zeros((2, len(own), sizes.max()), np.int64)
            ids[at], scores[at] = (positives.flatten().field(name).to_numpy() for name in ("key", "score"))
            lows, highs = np.full(ids.shape, np.inf), np.full(ids.shape, -np.inf)
            lows[at], highs[at] = -(-low * scores[at] // 100), high * scores[at] // 100

        def allowed(first: int, last: int) -> np.ndarray:
            same = own_labels[:, None] == labels[first:last]
            return same & (own[:, None] != keys[first:last]) if positives.null_count else ~same

        anchor, window, place, score = best_in_windows(
            matrix(anchors["vector"]), matrix(rows["row_vector"]), allowed, lows, highs, count
        )
        columns = own[anchor], ids[anchor, window], scores[anchor, window], keys[place], score.astype(np.int64)
        return pa.Table.from_arrays([pa.array(column) for column in columns], schema=schema)

    return search


def _search(anchors: DataFrame, rows: DataFrame, count: int, low: int = 0, high: int = 0) -> DataFrame:
    """The first ``count`` rows per anchor and positive, with their ``rank``."""
    anchor_blocks, row_blocks = (max(1, -(-side.count() // size)) for side, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))
    own, every = "pmod(xxhash64(key), {0}L) as {1}", "explode(sequence(0L, {0}L - 1)) as {1}"
    anchors = anchors.selectExpr("*", own.format(anchor_blocks, "a"), every.format(row_blocks, "b"))
    # Anchors are rows too; Spark tells the two sides apart by new names for the columns of one.
    renamed = ("key as row_key", "label as row_label", "vector as row_vector")
    rows = rows.selectExpr(*renamed, every.format(anchor_blocks, "a"), own.format(row_blocks, "b"))
    found = anchors.groupBy("a", "b").cogroup(rows.groupBy("a", "b")).applyInArrow(
        _start_search(count, low, high), "anchor_id long, positive_id long, positive_score long, key long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(
    df: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchors`` selects.

    Scores are inner products of integer vectors; higher ones come first, equal ones by key.
    An anchor's positives are its first other rows of the same label.  For each, the first
    rows of another label are returned that score from ``low`` to ``high`` hundredths of it.

    Rows take no part if key, label or vector is null or a component is null, if the vector is
    shorter than the longest one, or if a component is so large that scores could pass 53
    bits (beyond 2**23 with 128 components).  A repeated key counts once, with its smallest label and vector.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(
        df[key].cast("long").alias("key"), df[label].cast("long").alias("label"), df[vector].alias("vector"), anchors.alias("anchor")
    ).where("key is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    largest = int((2**53 / length) ** 0.5)
    rows = rows.where(F.size("vector") == length).where(f"not exists(vector, x -> abs(x) > {largest})")
    rows = rows.groupBy("key").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("key", "row.*").checkpoint()
    chosen = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    known = "array<struct<rank: int, key: bigint, score: bigint>>"
    first = _search(chosen.withColumn("positives", F.lit(None).cast(known)), rows, positives)
    first = first.groupBy(F.col("anchor_id").alias("key")).agg(F.sort_array(F.collect_list(F.struct("rank", "key", "score"))).alias("positives"))
    found = _search(chosen.join(first, "key").checkpoint(), rows, negatives, low, high)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    Components are rounded down to 256ths.  A seventh of the labels are moved on by one
    first, so that the search also meets neighbours with another label.
    """
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    rows = embeddings.where(finite).select(
        "vec_id",
        F.expr("if(vec_id % 7 = 0, pmod(label + 1, 10), label)").alias("label"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("embedding"),
    )
    return mine_negatives(rows, F.col("vec_id") % 50 == 0)
