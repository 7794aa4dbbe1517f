"""Find and remove byte strings of fixed length that already occur earlier in the corpus.

Candidates are cut out as regions: neighbouring strings that share their minimum gram
at the same place.  All strings that can be equal lie in regions with equal minima, so
each minimum is settled on its own.  There the regions, read in cells counted from
the gram, are put in suffix order.  Suffixes with the same first cells stand side by
side in it, and only strings that start in such a group are compared to the byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.finished_steps import release_shuffles
from recallspark.llm.repeat_search import run_starts, search_notes, sliding_minimum
from recallspark.llm.suffix_groups import suffix_array
from recallspark.llm.text_batches import TextSlice, gram_hashes, mix, prefix_hashes, span_hashes, text_slices
from recallspark.session import new_workspace, ship_package

#: Bytes in a repeated string, and in the grams whose minimum stands for it.
LENGTH = 100
GRAM = 24
#: Bytes in a cell; every string has at least WHOLE whole ones, wherever the cells begin.
CELL = 20
WHOLE = (LENGTH - CELL + 1) // CELL
#: Bytes of regions that are put in order together.
BLOCK_BYTES = 1 << 20

_PLACE_BITS = np.uint64(28)


def _regions(piece: TextSlice) -> tuple[np.ndarray, ...]:
    """Minimum, document, first byte, end, and place of the gram, of each region; and the prefix hashes."""
    data, sums = piece.data, prefix_hashes(piece.data)
    if len(data) < LENGTH:
        return *[np.empty(0, np.int64)] * 5, sums
    starts = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(sums, starts, starts + GRAM)
    # Of equal grams the last in a string counts, so that the place, too, depends on the string alone.
    last = np.uint64((1 << int(_PLACE_BITS)) - 1)
    ranked = ((hashes >> _PLACE_BITS) << _PLACE_BITS) | (last - starts.astype(np.uint64))
    grams = (last - (sliding_minimum(ranked, LENGTH - GRAM + 1) & last)).astype(np.int64)
    documents = np.repeat(np.arange(len(piece)), np.diff(piece.bounds))
    inside = np.flatnonzero(documents[: len(grams)] == documents[LENGTH - 1 :])
    grams, documents = grams[inside], documents[inside]
    at = run_starts(grams, documents)
    ends = inside[np.append(at[1:], len(grams)) - 1] + LENGTH if len(at) else at
    return hashes[grams[at]], documents[at], inside[at], ends, grams[at], sums


def _minima(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    minima, documents, *_ = _regions(piece)
    return minima.view(np.uint64), documents


def _shared_regions(batches):
    """One row for each region whose minimum is among the document's shared ones."""
    salt = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            shared = batch.column("shared").slice(piece.first, len(piece))
            owners = np.repeat(np.arange(len(piece)), shared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            minima, documents, starts, ends, grams, sums = _regions(piece)
            minima = minima.view(np.uint64)
            wanted = np.unique(shared.flatten().to_numpy().view(np.uint64) + owners.astype(np.uint64) * salt)
            hit = np.flatnonzero(np.isin(minima + documents.astype(np.uint64) * salt, wanted))
            documents, starts, ends = documents[hit], starts[hit], ends[hit]
            keys = batch.column("key").slice(piece.first, len(piece)).to_numpy()
            data = piece.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[documents], pa.int64()),
                    pa.array(starts - piece.bounds[documents], pa.int32()),
                    pa.array(minima[hit].view(np.int64)),
                    pa.array(span_hashes(sums, starts, ends).view(np.int64)),
                    pa.array(grams[hit] - starts, pa.int32()),
                    pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                ],
                ["key", "at", "minimum", "hash", "gram", "bytes"],
            )


def _later_strings(regions: list[tuple]) -> pa.RecordBatch:
    """Stretches of the regions (minimum, key, at, gram, bytes) whose strings all start earlier in others of them."""
    names, keys, places, grams, contents = zip(*regions, strict=True)
    data = np.frombuffer(b"".join(contents), np.uint8)
    lengths = np.array([len(x) for x in contents])
    ends = np.cumsum(lengths)
    first, sums = ends - lengths, prefix_hashes(data)
    # Whole cells of each region, counted from its gram, and a mark after the last one.
    shift = np.array(grams) % CELL
    cells = (lengths - shift) // CELL
    owner = np.repeat(np.arange(len(cells)), cells + 1)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(cells + 1) - cells - 1, cells + 1)
    at = first[owner] + shift[owner] + number * CELL
    real = number < cells[owner]
    values = np.zeros(len(at), np.uint64)
    values[real] = span_hashes(sums, at[real], at[real] + CELL)
    # The same cells in the regions of another minimum are none of ours.
    minima = np.array(names, np.int64).view(np.uint64)
    values[real] = mix(values[real] + minima[owner[real]])
    _, symbols = np.unique(values, return_inverse=True)
    order = np.array(suffix_array([*(symbols + 1).tolist(), 0])[1:], np.int64)

    order = order[number[order] + WHOLE <= cells[owner[order]]]
    heads = gram_hashes(values, WHOLE)[order]
    group = np.cumsum(np.concatenate([[False], heads[1:] != heads[:-1]]))[: len(order)]
    size = np.bincount(group) if len(group) else group
    order, group = order[size[group] > 1], group[size[group] > 1]

    # A string starts up to a cell before its first whole cell.
    starts = (at[order][:, None] - np.arange(CELL)).ravel()
    own, group = np.repeat(owner[order], CELL), np.repeat(group, CELL)
    fits = (starts >= first[own]) & (starts + LENGTH <= ends[own])
    starts, own, group = starts[fits], own[fits], group[fits]
    same = mix(span_hashes(sums, starts, starts + LENGTH) + group.astype(np.uint64))
    key, place = np.array(keys, np.int64)[own], np.array(places, np.int64)[own] + starts - first[own]
    by = np.lexsort((place, key, same))
    later = by[1:][(same[by][1:] == same[by][:-1])]
    key, place = key[later], place[later]
    by = np.lexsort((place, key))
    key, place = key[by], place[by]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (place[1:] > place[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(key))[: len(heads)] - 1
    stop = place[tails] + LENGTH
    return pa.RecordBatch.from_arrays(
        [pa.array(key[heads]), pa.array(place[heads], pa.int32()), pa.array(stop, pa.int32())], ["key", "first", "end"]
    )


def _compare(batches):
    """Rows arrive in order of their minimum; blocks of whole minima are compared together."""
    block, size, current = [], 0, []

    def close():
        # All strings of a region have the gram at another place, so a region alone repeats nothing.
        if len(current) > 1:
            block.extend(current)
            return sum(len(row[4]) for row in current)
        return 0

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current and row[0] != current[0][0]:
                size += close()
                current = []
                if size >= BLOCK_BYTES:
                    yield _later_strings(block)
                    block, size = [], 0
            current.append(row)
    close()
    if block:
        yield _later_strings(block)


def repeated_stretches(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` with ``spans``, stretches of bytes (``first``, ``end``) made up of strings that start earlier.

    Earlier is a document with a smaller key, or an earlier byte of the same one.  The
    stretches of a document may overlap.  Texts are read as UTF-8; null, empty and
    short texts have none.  Keys are integers and unique; rows without one are ignored.
    """
    ship_package(df.sparkSession)
    texts = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text")).where("key is not null")
    notes = search_notes(texts, _minima, within=True)
    release_shuffles(df.sparkSession)
    # A left join, here as in the final cut, so that the texts can be shuffled once for both.
    noted = texts.join(notes.select("key", "shared"), "key", "left").select("key", "text", "shared")
    schema = "key long, at int, minimum long, hash long, gram int, bytes binary"
    # Used three times below; the table is compressed and small next to the texts.
    folder = new_workspace(df.sparkSession, "regions")
    noted.mapInArrow(_shared_regions, schema).write.option("compression", "zstd").parquet(folder)
    release_shuffles(df.sparkSession)
    regions = df.sparkSession.read.parquet(folder).withColumn("size", F.length("bytes"))
    # Equal regions are compared once, at their first place; all later ones are repeated as a whole.
    sources = regions.groupBy("minimum", "hash", "size").agg(
        F.min(F.struct("key", "at")).alias("source"), F.first("gram").alias("gram"), F.first("bytes").alias("bytes")
    )
    sources = sources.select("minimum", "source.key", "source.at", "gram", "bytes")
    ordered = sources.repartition("minimum").sortWithinPartitions("minimum")
    # Stored, so that the regions' bytes are off the disks before the texts are shuffled for the cut.
    partly = ordered.mapInArrow(_compare, "key long, first int, end int").checkpoint()
    release_shuffles(df.sparkSession)
    places = regions.select("minimum", "hash", "size", "key", "at")
    firsts = places.groupBy("minimum", "hash", "size").agg(F.min(F.struct("key", "at")).alias("source"), F.count("*").alias("n"))
    whole = places.join(firsts.where("n > 1"), ["minimum", "hash", "size"]).where(F.struct("key", "at") > F.col("source"))
    whole = whole.select("key", F.col("at").alias("first"), (F.col("at") + F.col("size")).alias("end"))
    copies = notes.where("first is not null").select("key", F.lit(0).alias("first"), F.col("size").alias("end"))
    copies = copies.where(F.col("end") >= LENGTH)
    spans = partly.unionByName(whole).unionByName(copies)
    return spans.groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans")).withColumnRenamed("key", key)


def _cut(batches):
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            spans = batch.column("spans").slice(piece.first, len(piece))
            lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat, base = spans.flatten(), piece.bounds[np.repeat(np.arange(len(piece)), lengths)]
            marks = np.zeros(len(piece.data) + 1, np.int64)
            np.add.at(marks, flat.field("first").to_numpy() + base, 1)
            np.add.at(marks, flat.field("end").to_numpy() + base, -1)
            gone = np.cumsum(marks[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(gone)), piece.bounds)
            bounds = piece.bounds
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (gone, begins))
            kept = piece.data[~gone].tobytes()
            ends = (bounds - np.concatenate([[0], np.cumsum(removed)])).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").slice(piece.first, len(piece)),
                    pa.array(np.diff(bounds)),
                    pa.array(removed),
                    pa.array(runs),
                    pa.array([kept[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
                ],
                ["key", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def without_repeated_strings(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's remaining bytes (``kept``), with counts of all bytes, removed bytes and removed runs."""
    spans = repeated_stretches(df, key, text).select(F.col(key).alias("key"), "spans")
    texts = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text")).where("key is not null")
    cut = texts.join(spans, "key", "left").select("key", "text", "spans")
    cut = cut.mapInArrow(_cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumnRenamed("key", key)


def document_string_digests(documents: DataFrame) -> DataFrame:
    """Size of every document, how much of it goes as repeated, in how many runs, and a checksum of the rest."""
    cut = without_repeated_strings(documents)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
