"""First steps of every search for repeated passages: which parts of which documents can be repeated at all.

A passage of fixed length is represented by the smallest hash among its short
grams, its minimum.  Equal passages have equal minima, and neighbouring passages
mostly share theirs, so a document has far fewer minima than passages.  Only
passages whose minimum also occurs elsewhere need to be compared.  Documents with
the same text are compared once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.text_batches import TextSlice
from recallspark.llm.text_columns import with_text_columns
from recallspark.session import checkpoint_root

#: Maps a slice to its minima and their document numbers, one for each run of passages that share one, in text order.
Minima = Callable[[TextSlice], tuple[np.ndarray, np.ndarray]]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, in a number of steps that grows with its logarithm."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def run_starts(minima: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Where the minimum or the document changes."""
    if not len(minima):
        return np.empty(0, np.int64)
    change = (minima[1:] != minima[:-1]) | (documents[1:] != documents[:-1])
    return np.concatenate([[0], np.flatnonzero(change) + 1])


def search_notes(texts: DataFrame, minima: Minima, within: bool) -> DataFrame:
    """What the comparison has to know about each document of ``texts`` (``key``, ``text``).

    Returns ``key`` with ``shared``, the document's minima that occur in other texts
    too; or with ``first``, the smallest key with exactly this text if that is another
    document, and ``size``, the bytes of the text.  Documents with neither are left out.  With ``within``, minima that come
    back inside one document count as well.
    """

    def start():
        def listed(piece: TextSlice) -> list[pa.Array]:
            values, documents = minima(piece)
            order = np.lexsort((values, documents))
            values, documents = values[order], documents[order]
            new = run_starts(values, documents)
            again = np.diff(np.append(new, len(values))) > 1
            ends = np.searchsorted(documents[new], np.arange(len(piece) + 1))
            pairs = pa.StructArray.from_arrays(
                [pa.array(values[new].view(np.int64)), pa.array(again)], ["minimum", "again"]
            )
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)]

        return listed

    named = texts.withColumn("tag", F.xxhash64("text"))
    pairs = with_text_columns(named, "text", "minima array<struct<minimum:long,again:boolean>>", start)
    pairs = pairs.select("key", "tag", F.inline("minima"))
    again = F.max("again") if within else F.lit(False)
    spread = pairs.groupBy("minimum").agg(F.min("tag").alias("a"), F.max("tag").alias("b"), again.alias("again"))
    shared = pairs.select("key", "minimum").join(spread.where("a <> b or again").select("minimum"), "minimum")
    shared = shared.groupBy("key").agg(F.collect_list("minimum").alias("shared"))
    same = named.where("text <> ''").select("key", "tag", F.octet_length("text").alias("n"), F.crc32("text").alias("crc"))
    first = same.groupBy("tag", "n", "crc").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    copies = same.join(first.where("copies > 1"), ["tag", "n", "crc"]).where("first < key").select("key", "first", F.col("n").alias("size"))
    # Used several times by the caller, and small next to the texts.
    checkpoint_root(texts.sparkSession)
    notes = shared.join(copies, "key", "full").withColumn("shared", F.expr("if(first is null, shared, null)"))
    return notes.checkpoint()
