"""Token ids of a corpus in binary shards, with keyed access through a minimal perfect hash.

A saved corpus is a folder with two Parquet tables, so any store that Spark writes
to can hold it:

* ``payload``: one row per block of documents in key order: ``shard``, ``block``,
  the block's raw little-endian ids ``payload`` (``width`` bytes each), and the
  number of ids of each of its documents, ``lengths``, with their ``keys``.
* ``index``: one row per bucket of keys: a minimal perfect hash, and for each of
  its slots a 32-bit fingerprint and the document's place (shard, block, first id,
  number of ids) as raw arrays.  A look-up costs one hash and one array access,
  however many documents there are, and no keys are stored.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallspark.llm import perfect_hash
from recallspark.llm.chunk_tables import ChunkTable, worker_table
from recallspark.llm.text_batches import text_slices
from recallspark.session import new_workspace, ship_package

#: Bytes of text in a shard (about), and keys in a bucket of the index.
SHARD_BYTES = 64 << 20
BUCKET_KEYS = 50_000
#: Words that are encoded together.
LINE_WORDS = 100

_PLACE = np.dtype([("shard", "<i4"), ("block", "<i4"), ("first", "<i8"), ("length", "<i8")])


def write_token_shards(
    df: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write shards in ascending key order with their index.

    The tokenizer must drop white space, so that words encode one by one.  A null
    or empty text is stored as its end id alone.  Keys are integers.  Rows without
    a key are stored first but have no index entry; of rows with the same key, the
    index leads to the first one stored.  Other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = 2 if max(_check_tokenizer(definition), end_id) < 1 << 16 else 4
    kind, definition_id = np.dtype(f"<u{width}"), hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)
    rows = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD_BYTES))

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyspark import TaskContext

        table = worker_table((definition_id, width), lambda: ChunkTable(_word_encoder(shared.value, kind)))
        end, block = np.array([end_id], kind).tobytes(), 0
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                texts = [text.split() for text in piece.texts()]
                table.learn(chain.from_iterable(texts))
                parts = [b"".join(map(table.__getitem__, words)) + end for words in texts]
                keys = batch.column("key").slice(piece.first, len(piece))
                lengths = pa.array([len(part) // width for part in parts], pa.int64())
                one = pa.array([0, len(piece)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([TaskContext.get().partitionId()], pa.int32()),
                        pa.array([block], pa.int32()),
                        pa.array([width], pa.int32()),
                        pa.ListArray.from_arrays(one, keys),
                        pa.ListArray.from_arrays(one, lengths),
                        pa.array([b"".join(parts)], pa.binary()),
                    ],
                    ["shard", "block", "width", "keys", "lengths", "payload"],
                )
                block += 1

    in_order = rows.repartitionByRange(shards, "key").sortWithinPartitions("key", "text")
    blocks = in_order.mapInArrow(
        encode, "shard int, block int, width int, keys array<long>, lengths array<long>, payload binary"
    )
    blocks.write.option("compression", "zstd").parquet(f"{path}/payload")
    _write_index(spark, path)


def _word_encoder(definition: str, kind: np.dtype):
    """A function from words to their ids as raw bytes."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    last = np.zeros(tokenizer.get_vocab_size(), bool)  # the tokens that end a word
    if suffix := json.loads(definition)["model"].get("end_of_word_suffix"):
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encoded(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def library(texts: list[str]) -> list[bytes]:
        # Words of letters are encoded many at a time, which is faster, and cut apart where a word ends.
        words = [text for text in texts if text.lower().isalpha()]
        lines = encoded([" ".join(words[i : i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)])
        ids = np.fromiter(chain.from_iterable(lines), kind, sum(map(len, lines)))
        ends, data, known = (np.flatnonzero(last[ids]) + 1) * kind.itemsize, ids.tobytes(), {}
        # Each word has at least one end; with more ends than words, the tokenizer has cut some word in two.
        if len(ends) == len(words):
            known = dict(zip(words, (data[a:b] for a, b in pairwise([0, *ends.tolist()])), strict=True))
        rest = [text for text in texts if text not in known]
        known.update(zip(rest, (np.array(own, kind).tobytes() for own in encoded(rest)), strict=True))
        return [known[text] for text in texts]

    stems = ChunkTable(library)

    def encode(words: list[bytes]) -> list[bytes]:
        # Letters and the full stop or comma after them are merged apart, so "end", "End" and "end." share one entry.
        parts = []
        for word in words:
            if word.isalpha():  # letters from A to Z only
                parts.append((word.lower().decode(), ""))
                continue
            text = word.decode("utf-8", "replace")
            stem = text.rstrip(".,;:!?")
            if stem.isascii() and stem.isalpha():
                parts.append((stem.lower(), text[len(stem) :]))
            elif stem.lower().isalpha():  # a dotted capital I leaves a mark that would join the stop
                parts.append((stem, text[len(stem) :]))
            else:
                parts.append((text, ""))
        stems.learn(chain.from_iterable(parts))
        return [stems[a] + stems[b] if b else stems[a] for a, b in parts]

    return encode


def _check_tokenizer(definition: str) -> int:
    """The largest id; raises unless words and the stops after them encode one by one, whatever white space is used."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    alone = [i for part in ("word", ".,", "'s,c") for i in tokenizer.encode(part, add_special_tokens=False).ids]
    for space in " \t\n\v\f\r":
        if tokenizer.encode(f"{space}Word.,{space}'s,c{space}", add_special_tokens=False).ids != alone:
            raise ValueError("the tokenizer must drop white space, ignore case and keep words and stops apart")
    return max(tokenizer.get_vocab().values())


def _write_index(spark: SparkSession, path: str) -> None:
    places = stored_places(spark, path).where("key is not null").groupBy("key")
    # Of equal keys the first place stays; the partial aggregation also keeps a hot key from meeting in one task.
    first = places.agg(F.min(F.struct("shard", "block", "first", "length")).alias("at")).select("key", "at.*")
    buckets = max(1, -(-first.count() // BUCKET_KEYS))

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().astype(np.int64).view(np.uint64)
        sizes, bits = perfect_hash.build(keys)
        slots = perfect_hash.slots(keys, sizes, bits)
        marks, places = np.empty(len(keys), "<u4"), np.empty(len(keys), _PLACE)
        marks[slots] = perfect_hash.fingerprints(keys)
        for name in _PLACE.names:
            places[name][slots] = table[name].to_numpy()
        return pa.table(
            {
                "bucket": table["bucket"][:1],
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "bits": pa.array([bits], pa.binary()),
                "fingerprints": pa.array([marks.tobytes()], pa.binary()),
                "places": pa.array([places.tobytes()], pa.binary()),
            }
        )

    index = (
        first.withColumn("bucket", _bucket(buckets))
        .groupBy("bucket")
        .applyInArrow(build, "bucket int, sizes array<long>, bits binary, fingerprints binary, places binary")
    )
    index.withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/index")


def _bucket(buckets):
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")


def stored_places(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document's key and place, in storage order: shard, block, first id in the block, length."""
    blocks = spark.read.parquet(f"{path}/payload").select("shard", "block", "keys", "lengths")
    ends = F.expr("transform(lengths, (x, i) -> struct(keys[i] as key, x as length, i))")
    documents = blocks.select("shard", "block", F.inline(ends))
    before = Window.partitionBy("shard", "block").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    return documents.select(
        "key", "shard", "block", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("first"), "length"
    )


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """For each block, the number of ids stored before it (``base``), from the blocks' lengths alone."""
    blocks = spark.read.parquet(f"{path}/payload")
    totals = blocks.select("shard", "block", F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("n"))
    shards = totals.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skip"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(shards, "shard")
        .select("shard", "block", (F.col("skip") + F.col("inside")).alias("base"))
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: its place and its ``ids`` as raw little-endian unsigned 32-bit integers.

    The payload is read once and not shuffled.
    """
    ship_package(spark)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["payload"], f"<u{row['width']}").astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw, first = ids.tobytes(), ends - lengths
                parts = [raw[4 * a : 4 * b] for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
                n = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32())]
                    + [pa.array(first), pa.array(lengths), pa.array(parts, pa.binary())],
                    ["shard", "block", "first", "length", "ids"],
                )

    blocks = spark.read.parquet(f"{path}/payload")
    return blocks.select("shard", "block", "width", "lengths", "payload").mapInArrow(
        documents, "shard int, block int, first long, length long, ids binary"
    )


def find_documents(spark: SparkSession, path: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The place of each row's key, looked up in the perfect hash index; rows whose key isn't stored are left out.

    Adds ``shard``, ``block``, ``first`` and ``length`` to the key column.  A key
    that was never stored passes for a stored one with probability 2**-32.
    """
    ship_package(spark)
    index = spark.read.parquet(f"{path}/index")
    count = index.select("buckets").first()
    wanted = keys.select(keys[key].cast("long").alias("key")).where("key is not null")
    wanted = wanted.withColumn("bucket", _bucket(count[0] if count else 1))

    def look_up(asked: pa.Table, stored: pa.Table) -> pa.Table:
        values = asked["key"].to_numpy().astype(np.int64)
        places, known = np.empty(0, _PLACE), np.empty(0, np.int64)
        if stored.num_rows and len(values):
            row, keys64 = stored.to_pylist()[0], values.view(np.uint64)
            slots = perfect_hash.slots(keys64, row["sizes"], row["bits"])
            marks = np.frombuffer(row["fingerprints"], "<u4")
            hit = (slots >= 0) & (marks[slots] == perfect_hash.fingerprints(keys64))
            places, known = np.frombuffer(row["places"], _PLACE)[slots[hit]], values[hit]
        return pa.table({"key": known} | {name: np.ascontiguousarray(places[name]) for name in _PLACE.names})

    found = wanted.groupBy("bucket").cogroup(index.groupBy("bucket"))
    places = found.applyInArrow(look_up, "key long, shard int, block int, first long, length long")
    return places.withColumnRenamed("key", key)


def document_token_checksums(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token shards, read them back, and describe each document's stored ids."""
    spark = documents.sparkSession
    path = new_workspace(spark, "token-shards")
    write_token_shards(documents, path, tokenizer_file, end_id)
    sums = read_token_shards(spark, path).select("shard", "block", "first", F.crc32("ids").alias("ids_crc32"))
    found = find_documents(spark, path, documents.select("doc_id"))
    return (
        found.join(sums, ["shard", "block", "first"])
        .join(block_starts(spark, path), ["shard", "block"])
        .select("doc_id", (F.col("base") + F.col("first")).alias("start"), F.col("length").alias("n_tokens"), "ids_crc32")
    )
