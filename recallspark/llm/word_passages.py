"""Find and remove long word passages that already occur in an earlier document.

Every window of ``WINDOW`` words that can be repeated is joined with the place where
it was first seen.  Windows that follow one another both in a document and in the
document they were first seen in are kept as one span with its source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.finished_steps import release_shuffles
from recallspark.llm.repeat_search import run_starts, search_notes, sliding_minimum
from recallspark.llm.text_batches import TextSlice, Words, gram_hashes, text_slices
from recallspark.session import new_workspace, ship_package

#: Words in a window, and in the grams whose minimum stands for it.
WINDOW = 13
GRAM = 5


def _minima(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum, document and first word of each window that lies inside one document."""
    documents = words.documents()
    if len(documents) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    whole = np.flatnonzero(documents[: 1 - WINDOW] == documents[WINDOW - 1 :])
    return sliding_minimum(gram_hashes(words.hashes, GRAM), WINDOW - GRAM + 1)[whole], documents[whole], whole


def _slice_minima(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    minima, documents, _ = _minima(piece.words())
    at = run_starts(minima, documents)
    return minima[at], documents[at]


def _shared_windows(batches):
    """One row for each window whose minimum is among the document's shared ones."""
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            shared = batch.column("shared").slice(piece.first, len(piece))
            words = piece.words()
            minima, documents, at = _minima(words)
            owners = np.repeat(np.arange(len(piece)), shared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            wanted = shared.flatten().to_numpy().view(np.uint64)
            # A minimum counts only for the document that it is noted for.
            salt = np.uint64(0x9E3779B97F4A7C15)
            wanted = np.unique(wanted + owners.astype(np.uint64) * salt)
            asked = minima + documents.astype(np.uint64) * salt
            hit = wanted[np.minimum(np.searchsorted(wanted, asked), len(wanted) - 1)] == asked if len(wanted) else []
            at, documents = at[hit], documents[hit]
            keys = batch.column("key").slice(piece.first, len(piece)).to_numpy()
            edges = gram_hashes(words.hashes, WINDOW)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[documents], pa.int64()),
                    pa.array(at - words.bounds[documents], pa.int32()),
                    pa.array(edges[at].view(np.int64)) if len(at) else pa.array([], pa.int64()),
                ],
                ["key", "at", "edge"],
            )


def repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of each document that also occur in a document with a smaller key.

    Returns ``key`` and ``spans``: first word, number of words, and the document and
    word where the passage was first seen.  Documents without any are left out.
    A document that repeats the whole text of an earlier one has one span without a number of words.
    Every word of a window of ``WINDOW`` words that starts in an earlier document is
    in a span; spans with different sources may overlap.  Null and empty texts have
    none.  Keys must be integers; rows without a key are ignored.
    """
    ship_package(df.sparkSession)
    texts = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text")).where("key is not null")
    notes = search_notes(texts, _slice_minima, within=False)
    release_shuffles(df.sparkSession)
    noted = texts.join(notes.select("key", "shared"), "key", "left").select("key", "text", "shared")
    # Used twice below.  Stored, so that the texts' shuffle is off the disks long before they are shuffled for the cut.
    folder = new_workspace(df.sparkSession, "windows")
    windows = noted.mapInArrow(_shared_windows, "key long, at int, edge long")
    windows.write.option("compression", "zstd").parquet(folder)
    release_shuffles(df.sparkSession)
    edges = df.sparkSession.read.parquet(folder)
    sources = edges.groupBy("edge").agg(F.min(F.struct("key", "at")).alias("source"), F.max("key").alias("last"))
    sources = sources.where("source.key < last").select("edge", "source")
    later = edges.join(sources, "edge").where("source.key < key")
    paths = later.groupBy("key", F.col("source.key").alias("source"), (F.col("source.at") - F.col("at")).alias("shift"))
    spans = paths.agg(F.sort_array(F.collect_list("at")).alias("at")).select(
        "key",
        F.expr(
            f"""transform(filter(transform(at, (x, i) -> struct(x, i)), v -> v.i = 0 or at[v.i - 1] < v.x - 1),
                          v -> struct(v.x as first, v.i as i))"""
        ).alias("starts"),
        "at",
        "source",
        "shift",
    )
    spans = spans.select(
        "key",
        F.expr(
            f"""transform(starts, (v, j) -> struct(
                v.first as first,
                at[coalesce(get(starts, j + 1).i, size(at)) - 1] - v.first + {WINDOW} as words,
                source, v.first + shift as source_first))"""
        ).alias("spans"),
    )
    found = spans.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    copied = notes.where("first is not null").select(
        "key",
        F.expr("array(struct(0 as first, cast(null as int) as words, first as source, 0 as source_first)) as spans"),
    )
    return found.unionByName(copied).withColumnRenamed("key", key)


def _cut(batches):
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            spans = batch.column("spans").slice(piece.first, len(piece))
            words, texts = piece.words(), piece.texts()
            lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = spans.flatten()
            owners = np.repeat(np.arange(len(piece)), lengths)
            first = flat.field("first").to_numpy() + words.bounds[owners]
            size = flat.field("words").fill_null(-1).to_numpy()
            whole = np.diff(words.bounds)[owners]
            size = np.where(size >= 0, size, np.where(whole >= WINDOW, whole, 0))
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(marks, first, 1)
            np.add.at(marks, first + size, -1)
            kept = np.cumsum(marks[:-1]) == 0
            total = np.concatenate([[0], np.cumsum(kept)])
            n_kept = total[words.bounds[1:]] - total[words.bounds[:-1]]
            n_words, out = np.diff(words.bounds), []
            for i, content in enumerate(texts):
                own = content.split()
                if n_kept[i] < n_words[i]:
                    own = [own[j] for j in np.flatnonzero(kept[words.bounds[i] : words.bounds[i + 1]])]
                out.append(b" ".join(own))
            rows = batch.column("key").slice(piece.first, len(piece))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(n_words), pa.array(n_words - n_kept), pa.array(out, pa.binary()).cast(pa.string())],
                ["key", "n_words", "n_removed", "kept"],
            )


def without_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's words that are in no repeated span, joined by single spaces (``kept``), with word counts."""
    # Stored, so that the windows are off the disks before the texts are shuffled for the cut.
    spans = repeated_spans(df, key, text).select(F.col(key).alias("key"), "spans").checkpoint()
    release_shuffles(df.sparkSession)
    texts = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text")).where("key is not null")
    cut = texts.join(spans, "key", "left").select("key", "text", "spans")
    cut = cut.mapInArrow(_cut, "key long, n_words long, n_removed long, kept string")
    return cut.withColumnRenamed("key", key)


def document_passage_digests(documents: DataFrame) -> DataFrame:
    """Number of words of every document, how many go as repeated, and a checksum of the rest."""
    return without_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
