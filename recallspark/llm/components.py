"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.session import checkpoint_root

#: Files that a round writes at least, where its shuffles have as many partitions, and links in a file beyond that.
FEWEST_FILES = 24
FILE_LINKS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node of ``a``-``b`` edges.

    Each round hangs the larger neighbours of every node on the smallest one, and
    then the smaller ones (Kiveris and others, "Connected components in MapReduce and
    beyond").  The number of rounds grows with the logarithm of the longest path.  Rounds
    are joins and aggregations with one row per edge, checkpointed each time; a node
    with very many edges is no special case.  Edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a is not null and b is not null and a <> b")
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = _state(links)
    while True:
        # Small graphs need few files; rounds never add links, so the last count is enough to go by.
        files = max(FEWEST_FILES, -(-state[0] // FILE_LINKS))
        both = links.select(F.inline(F.expr("array(struct(u, v), struct(v as u, u as v))")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().coalesce(files).checkpoint()
        last, state = state, _state(links)
        if state == last:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(links: DataFrame) -> tuple:
    """Tells one set of links from another."""
    hashed = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())
