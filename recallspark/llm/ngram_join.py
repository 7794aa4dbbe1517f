"""Similarity join of documents on their word n-grams, by vertical partitioning.

Two documents are linked if the Jaccard similarity of their sets of n-grams reaches a
threshold.  All n-grams have one global order, that of their hashes, and the order is cut
into ``FRAGMENTS`` ranges of equal width.  The overlap of a pair is counted in each range
by itself and then summed per pair, so a task holds only one range of some documents.

Which pairs are counted follows from two prefix filters that lose no link:

* A linked document shares at least ``common`` of the lowest n-grams of each side (see
  ``prefix_lengths``).  A document most of whose lowest n-grams nobody else has is out.
* Of the n-grams that are left, linked documents share one of the rarest.  Sharing one puts
  documents into a cluster.

Documents with equal sets count as one.  A large cluster is cut into blocks of similar
length, and each pair of blocks that can hold links is counted in tasks of its own.
Counts stay in matrices: no row is written for a pair of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.components import connected_components
from recallspark.llm.finished_steps import release_shuffles
from recallspark.llm.near_copies import shingle_sets
from recallspark.llm.text_batches import TextSlice, mix
from recallspark.llm.text_columns import with_text_columns
from recallspark.session import checkpoint_root

#: Ranges of the global order that are counted separately.
FRAGMENTS = 4
#: Documents in a block of a large cluster, about.
BLOCK = 512
#: N-grams in one matrix product.
COLUMNS = 4096

_PAIR = ["component", "i", "j"]
#: What is known of a class of documents with equal sets: its tag, smallest key, n-grams and number of documents.
_MEMBER = ["tag", "key", "n", "copies"]


def prefix_lengths(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its lowest n-grams each document of ``n`` n-grams is looked up by.

    At most ``n - least`` n-grams of a linked document are missing on the other side, where
    ``least`` is the smallest possible overlap.  So with ``ceil(n / 10)`` n-grams more, both
    prefixes hold the ``ceil(m / 10)`` lowest common ones, ``m`` being the smaller size.
    """
    return n + percent * n // -100 + (n + 9) // 10


def _tags(grams: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Two numbers that equal sets share and others do not."""
    tags, filled = np.zeros((2, len(bounds) - 1), np.uint64), np.flatnonzero(np.diff(bounds))
    if len(filled):
        tags[0, filled] = np.add.reduceat(mix(grams), bounds[:-1][filled])
        tags[1, filled] = np.bitwise_xor.reduceat(mix(grams + np.uint64(1)), bounds[:-1][filled])
    return [pa.array(tag.view(np.int64)) for tag in tags]


def _start_prefixes(size: int, percent: int):
    def prefixes(piece: TextSlice) -> list[pa.Array]:
        grams, bounds = shingle_sets(piece, size)
        n = np.diff(bounds)
        lengths = prefix_lengths(n, percent)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        chosen = np.repeat(bounds[:-1] - ends[:-1], lengths) + np.arange(ends[-1])
        return [
            pa.array(n.astype(np.int64)),
            *_tags(grams, bounds),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[chosen].view(np.int64))),
        ]

    return lambda: prefixes


def _start_fragments(size: int):
    def fragments(piece: TextSlice) -> list[pa.Array]:
        """The tag of each document's set, and its n-grams as one list for each range of the global order."""
        grams, bounds = shingle_sets(piece, size)
        part = (grams >> np.uint64(32)) * np.uint64(FRAGMENTS) >> np.uint64(32)
        slot = np.repeat(np.arange(len(piece)), np.diff(bounds)) * FRAGMENTS + part.astype(np.int64)
        ends = np.searchsorted(slot, np.arange(len(piece) * FRAGMENTS + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))
        ends = pa.array(np.arange(len(piece) + 1) * FRAGMENTS, pa.int32())
        return [_tags(grams, bounds)[0], pa.ListArray.from_arrays(ends, lists)]

    return lambda: fragments


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each combination of keys, from batches in which these stand together."""
    held, at = [], None
    for batch in batches:
        values = np.stack([batch.column(name).to_numpy() for name in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1), batch.num_rows]
        for first, last in zip(cuts, cuts[1:], strict=False):
            if first == last:
                continue
            own = tuple(values[:, first])
            if own != at and held:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            at = own
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def overlaps(grams: np.ndarray, documents: np.ndarray, left: int, total: int) -> np.ndarray:
    """How many n-grams each of the first ``left`` documents has in common with each later one.

    If all documents are on the left, they are compared among themselves.
    """
    _, columns, counts = np.unique(grams, return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    columns, rows = (np.cumsum(counts > 1) - 1)[columns[shared]], documents[shared]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    right = 0 if left == total else left
    common = np.zeros((left, total - right), np.int32)
    width = int(columns[-1]) + 1 if len(columns) else 0
    for first in range(0, width, COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + COLUMNS]))
        present = np.zeros((total, min(COLUMNS, width - first)), np.float32)
        present[rows[part], columns[part] - first] = 1
        common += (present[:left] @ present[right:].T).astype(np.int32)
    return common


def _count_fragment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with all overlaps for each range of each pair of blocks."""
    for rows in _runs(batches, [*_PAIR, "fragment"]):
        # A text that stands in the table twice under one key comes twice here, and counts once.
        _, first = np.unique(np.stack([rows[name].to_numpy() for name in ("side", "tag")]), axis=1, return_index=True)
        rows = rows.take(pa.array(first)).combine_chunks()
        grams = rows["grams"].combine_chunks()
        documents = np.repeat(np.arange(len(rows)), grams.value_lengths().to_numpy())
        left = int((rows["side"].to_numpy() == 0).sum())
        common = overlaps(grams.flatten().to_numpy(), documents, left, len(rows))
        lists = [pa.array([rows[name].to_numpy()], pa.list_(pa.int64())) for name in _MEMBER]
        keys = [rows[name].combine_chunks().slice(0, 1) for name in _PAIR]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array([left], pa.int32()), *lists, pa.array([common.tobytes()], pa.binary())],
            [*_PAIR, "left", *_MEMBER, "common"],
        )


def _start_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the overlaps of all ranges for each pair of blocks.

        Each linked class gets its number of links and one document that holds its group together.
        """
        for rows in _runs(batches, _PAIR):
            tags, keys, sizes, copies = (rows[name][0].values.to_numpy() for name in _MEMBER)
            left = rows["left"][0].as_py()
            right = 0 if left == len(tags) else left
            common = sum(np.frombuffer(part.as_py(), np.int32) for part in rows["common"]).reshape(left, -1)
            linked = 100 * common >= percent * (sizes[:left, None] + sizes[right:] - common)
            if not right:
                np.fill_diagonal(linked, False)
            a, b = np.nonzero(linked)
            b += right
            number = np.bincount(a, copies[b], len(tags))
            if right:
                number += np.bincount(b, copies[a], len(tags))
            group, last = np.arange(len(tags)), None
            while last is None or (group != last).any():
                last = group.copy()
                np.minimum.at(group, a, last[b])
                np.minimum.at(group, b, last[a])
                group = group[group]
            found = np.flatnonzero(number)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (tags[found], keys[found], keys[group[found]], number[found].astype(np.int64))],
                ["tag", "a", "b", "links"],
            )

    return links


def _clusters(classes: DataFrame, percent: int) -> DataFrame:
    """``tag`` and ``component`` of all classes that can have a link."""
    rows = classes.select("tag", "n", F.explode("prefix").alias("gram"))
    counts = rows.groupBy("gram").agg(F.count("*").alias("count")).where("count > 1").checkpoint()
    release_shuffles(classes.sparkSession)
    # The fewest lowest n-grams that a linked document has in common, whichever of the two is smaller.
    common = F.expr(f"(({percent} * n + 99) div 100 + 9) div 10")
    shared = rows.join(counts, "gram").groupBy("tag").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("grams")
    )
    shared = shared.withColumn("spare", F.size("grams") - common).where("spare >= 0")
    keys = shared.select("tag", F.explode(F.expr("slice(grams, 1, int(spare) + 1)")).alias("key"))
    keys = keys.select("tag", "key.gram").checkpoint()
    release_shuffles(classes.sparkSession)
    least = keys.groupBy("gram").agg(F.min("tag").alias("a"), F.max("tag").alias("z")).where("a < z").checkpoint()
    edges = keys.join(least, "gram").where("a <> tag").select("a", F.col("tag").alias("b")).distinct()
    return connected_components(edges).withColumnRenamed("node", "tag")


def _block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """``members`` once for each pair of blocks ``i``, ``j`` that it takes part in, on ``side`` 0 or 1.

    A cluster of up to ``BLOCK`` classes is one block.  A larger one is cut into steps by
    length, so that linked classes are in the same or in neighbouring steps, and a step by hash.
    """
    total = members.groupBy("component").agg(F.count("*").alias("total"))
    width = math.log(100 / percent) + 0.01
    step = F.when(F.col("total") > BLOCK, F.floor(F.log("n") / width)).otherwise(0).cast("int")
    members = members.join(total, "component").withColumn("step", step).drop("total")
    steps = members.groupBy("component", "step").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    steps = steps.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("step", "blocks"))).alias("steps"))
    # A block's number has its step in the upper and its part of the step in the lower 32 bits.
    own = F.expr("(step << 32) + pmod(xxhash64(tag), steps[int(step)])")
    near = F.expr(
        "flatten(transform(filter(map_keys(steps), s -> abs(s - step) <= 1),"
        " s -> transform(sequence(0, steps[s] - 1), part -> (bigint(s) << 32) + part)))"
    )
    members = members.withColumn("step", F.col("step").cast("long")).join(steps, "component")
    return members.withColumn("own", own).withColumn("other", F.explode(near)).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.expr("int(own > other)").alias("side"), *_MEMBER,
    )


def similar_documents(
    df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``n_links`` for every row with a key.

    Documents are linked if their sets of ``size``-word n-grams, without regard to the case
    of A to Z, have a Jaccard similarity of at least ``percent`` hundredths (50 to 100).
    ``component_id`` is the smallest key that links lead to, and ``n_links`` the number of
    other rows linked with this one, copies included.  A text with fewer words has its
    whole sequence as one n-gram.  Null and empty texts have none and stay alone.  Keys
    are integers; the texts of a repeated key are judged one by one, and what any of them
    is linked with belongs to the key's group.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    checkpoint_root(df.sparkSession)
    texts = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text")).where("key is not null")
    added = "n long, tag long, tag2 long, prefix array<long>"
    keyed = with_text_columns(texts, "text", added, _start_prefixes(size, percent)).drop("text").checkpoint()
    classes = keyed.where("n > 0").groupBy("tag", "tag2", "n").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.first("prefix").alias("prefix")
    ).checkpoint()
    release_shuffles(df.sparkSession)
    members = _clusters(classes, percent).join(classes.select(*_MEMBER), "tag").checkpoint()
    release_shuffles(df.sparkSession)

    sets = with_text_columns(
        texts.join(members.select("key").distinct(), "key"), "text", "tag long, grams array<array<long>>", _start_fragments(size)
    ).select("tag", F.posexplode("grams").alias("fragment", "grams"))
    order = [*_PAIR, "fragment"]
    spread = _block_pairs(members, percent).join(sets, "tag").select(*order, "side", *_MEMBER, "grams")
    lists = ", ".join(f"{name} array<long>" for name in _MEMBER)
    counted = spread.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _count_fragment, f"component long, i long, j long, left int, {lists}, common binary"
    )
    links = counted.repartition(*_PAIR).sortWithinPartitions(*_PAIR).mapInArrow(
        _start_links(percent), "tag long, a long, b long, links long"
    ).checkpoint()
    release_shuffles(df.sparkSession)
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    number = links.groupBy("tag").agg(F.sum("links").alias("others"))
    found = classes.drop("prefix").join(groups, "key", "left").join(number, "tag", "left").select(
        "tag", "tag2", "n", F.coalesce("component", "key").alias("group"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return keyed.join(found, ["tag", "tag2", "n"], "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("group", "key").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def document_links(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """The group and the number of links of every document."""
    return similar_documents(documents, size=size, percent=percent)
