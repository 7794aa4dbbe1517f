"""Groups of nearly equal documents by MinHash with tensored table keys.

Two documents are linked if their sets of word shingles are similar enough.  For
candidates, each document gets two small collections of MinHash values, and every
pair of one value from each collection forms a table key: ``TABLES`` squared keys
from only twice ``TABLES`` values (the tensoring of Andoni and Indyk).  Links are
confirmed on the full sets.  Groups are the connected components of the links.

Documents with the same set count as one.  Documents that shared table keys connect
form a cluster of candidates.  A cluster is compared in blocks of bounded size, each
pair of blocks in a task of its own, where one matrix product gives all
intersections.  Only the links that hold a group together leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.components import connected_components
from recallspark.llm.finished_steps import release_shuffles
from recallspark.llm.text_batches import TextSlice, gram_hashes, mix
from recallspark.llm.text_columns import with_text_columns
from recallspark.session import checkpoint_root

#: Values in each of the two collections, and MinHashes that make up a value.  A pair with a
#: similarity of 0.85 is missed with probability 2 * (1 - 0.85**2) ** 8, or 7 in 100,000.
TABLES = 8
HASHES = 2
#: Documents in a block; a task compares two blocks at a time.
BLOCK = 512
#: Shingles in one matrix product.
COLUMNS = 4096

_FACTORS = np.random.default_rng(17).integers(1, 2**62, 2 * TABLES * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(piece: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents of a slice, and where each document's begin.

    A text with fewer than ``size`` words has its whole sequence of words as one shingle.
    """
    words = piece.words(lower=True)
    hashes, _, documents = words.grams(size)
    counts = np.diff(words.bounds)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            own = mix(gram_hashes(words.hashes, n)[words.bounds[short]] + np.uint64(n))
            hashes, documents = np.concatenate([hashes, own]), np.concatenate([documents, short])
    order = np.lexsort((hashes, documents))
    hashes, documents = hashes[order], documents[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
    return hashes[new], np.searchsorted(documents[new], np.arange(len(piece) + 1))


def _start_keys(size: int):
    def keys(piece: TextSlice) -> list[pa.Array]:
        hashes, bounds = shingle_sets(piece, size)
        counts = np.diff(bounds)
        filled = np.flatnonzero(counts)
        tags = np.zeros((2, len(piece)), np.uint64)
        values = np.zeros((len(filled), 2 * TABLES * HASHES), np.uint64)
        if len(filled):
            at = bounds[:-1][filled]
            tags[0, filled] = np.add.reduceat(mix(hashes), at)
            tags[1, filled] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), at)
            for i, factor in enumerate(_FACTORS):
                values[:, i] = np.minimum.reduceat(hashes * factor, at)
        # One value for each table of a collection, then one key for each pair of tables.
        value = mix(values[:, 0::HASHES])
        for i in range(1, HASHES):
            value = mix(value + values[:, i::HASHES])
        left, right = value[:, :TABLES], value[:, TABLES:]
        pairs = left[:, :, None] * np.uint64(3) + right[:, None, :]
        pairs = mix(pairs.reshape(len(filled), -1) + np.arange(TABLES * TABLES, dtype=np.uint64))
        ends = np.concatenate([[0], np.cumsum((counts > 0) * TABLES * TABLES)])
        return [
            pa.array(counts.astype(np.int64)),
            pa.array(tags[0].view(np.int64)),
            pa.array(tags[1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs.ravel().view(np.int64))),
        ]

    return lambda: keys


def _start_sets(size: int):
    def sets(piece: TextSlice) -> list[pa.Array]:
        hashes, bounds = shingle_sets(piece, size)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))]

    return lambda: sets


def group_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets of distinct hashes, the number of the first set that links connect it with."""
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    number = np.cumsum(counts > 1) - 1
    rows, columns = rows[shared], number[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + COLUMNS]))
        present = np.zeros((len(sets), min(COLUMNS, int(columns[-1]) + 1 - first)), np.float32)
        present[rows[part], columns[part] - first] = 1
        common += present @ present.T
    sizes = np.array([len(x) for x in sets], float)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    groups, last = np.arange(len(sets)), None
    while last is None or (groups != last).any():
        last = groups
        groups = np.where(linked, groups, len(sets)).min(1)
        groups = groups[groups]
    return groups


def _start_links(percent: int):
    def links(batches):
        """Rows arrive in order of their block pair; each block pair is compared once all its rows are there."""
        at, keys, sets = None, [], []

        def compare():
            groups, own = group_sets(sets, percent), np.array(keys, np.int64)
            tied = np.flatnonzero(groups != np.arange(len(groups)))
            return pa.RecordBatch.from_arrays([pa.array(own[groups[tied]]), pa.array(own[tied])], ["a", "b"])

        for batch in batches:
            pairs = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            own, shingles = batch.column("key").to_pylist(), batch.column("shingles")
            for i, pair in enumerate(pairs):
                if pair != at and len(keys) > 1:
                    yield compare()
                if pair != at:
                    at, keys, sets = pair, [], []
                keys.append(own[i])
                sets.append(shingles[i].values.to_numpy().copy())
        if len(keys) > 1:
            yield compare()

    return links


def near_copy_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row with a key.

    Two documents are linked if their sets of ``shingle``-word shingles, without regard
    to the case of A to Z, have a Jaccard similarity of at least ``percent`` hundredths.
    ``component_id`` is the smallest key of the documents that links connect.  Null and
    empty texts have no shingles and stay alone.  Keys are integers; a repeated key
    counts as one document for each of its texts.
    """
    checkpoint_root(df.sparkSession)
    texts = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text")).where("key is not null")
    keyed = with_text_columns(texts, "text", "n long, tag long, tag2 long, tables array<long>", _start_keys(shingle))
    keyed = keyed.drop("text").checkpoint()
    # Documents with equal sets are one class; its smallest key stands for it.
    classes = keyed.where("n > 0").groupBy("tag", "tag2", "n").agg(F.min(F.struct("key", "tables")).alias("least"))
    rows = classes.select("least.key", "n", F.explode("least.tables").alias("table"))
    least = rows.groupBy("table").agg(F.min("key").alias("a"), F.count("*").alias("size")).where("size > 1")
    clusters = connected_components(rows.join(least, "table").where("a <> key").select("a", F.col("key").alias("b")).distinct())

    release_shuffles(df.sparkSession)
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    sets = with_text_columns(
        texts.join(members.withColumnRenamed("node", "key"), "key"), "text", "shingles array<long>", _start_sets(shingle)
    )
    # Each document meets every other block of its cluster; a cluster of one block is compared with itself.
    others = F.expr("filter(sequence(0, blocks - 1), x -> x <> block or blocks = 1)")
    paired = sets.select("component", "block", "key", "shingles", F.explode(others).alias("other"))
    paired = paired.select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "key", "shingles")
    spread = paired.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    groups = connected_components(spread.mapInArrow(_start_links(percent), "a long, b long"))

    least = classes.select("tag", "tag2", "n", F.col("least.key").alias("node"))
    least = least.join(groups, "node", "left").select("tag", "tag2", "n", F.coalesce("component", "node").alias("group"))
    return keyed.join(least, ["tag", "tag2", "n"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("group", "key").alias("component_id")
    )


def document_groups(documents: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """The group of every document and whether it is the one that stays."""
    groups = near_copy_groups(documents, shingle=shingle, percent=percent)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near copies: the one with the smallest key.  Rows without a key stay."""
    groups = near_copy_groups(documents, key, text)
    later = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_key"))
    return documents.join(later, documents[key] == later["_key"], "left_anti")
