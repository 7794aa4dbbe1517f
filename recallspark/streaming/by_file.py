"""The file-by-file job: a fixed club index, player CSV files taken as a stream.

Clubs are read and indexed once, before the first batch, and the index (centre
table and inverted lists) is saved beside the stream checkpoint so that a
restart reuses the same centres.  Player files arrive as a Structured
Streaming file source.  Each file is a batch with its own number and its own
``batch=<n>`` folder.  Spark takes small files together, up to a bounded number
of bytes, so that many of them do not cost a round of jobs each.

Batch numbers follow file names, not arrival order: Spark takes new files in
modification-time order, so the job keeps its own file-to-batch table beside
the checkpoint.  Files present at start are numbered in name order after the
ones already known; files that appear while the stream runs get the next
numbers as they are met.  Writes replace only the folder of their own batch,
so the at-least-once retries of ``foreachBatch`` never duplicate rows, and a
restart on the same checkpoint processes only files it has not seen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recallspark.functions.ids import id_digits
from recallspark.functions.schema import RESULT_SCHEMA
from recallspark.functions.vectors import DEFAULT_DIM
from recallspark.operators.index import IvfIndex
from recallspark.operators.knn import DEFAULT_BROADCAST_BYTES, PreparedSearch
from recallspark.operators.training import default_nlist, train_centroids
from recallspark.session import checkpoint_root, list_file_names, path_exists
from recallspark.sources.neighbor_csv import CAP_BY_BATCH, read_neighbors_csv_by_batch, write_neighbors_csv_by_batch
from recallspark.sources.vector_csv import (
    PART_FILE_GLOB,
    ExportRoot,
    folder_path,
    is_part_file,
    parse_lines,
    split_vector_csv,
    stream_lines,
    with_positions,
)


#: Player lines that one task searches before a file is dealt out to all.
ROWS_PER_TASK = 4096
#: Size of the player files that are taken together; a larger file is taken alone.
BYTES_AT_ONCE = 256 << 20


class BatchNumbers:
    """The file-to-batch table kept beside a stream checkpoint (append-only parquet)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.numbers: dict[str, int] = {}
        if path_exists(spark, path):
            for r in spark.read.parquet(path).collect():
                self.numbers[r["file_name"]] = int(r["batch"])

    def assign(self, names: list[str]) -> dict[str, int]:
        """Number the names not seen before, in name order, after the highest number so far."""
        new = sorted(n for n in set(names) if n not in self.numbers)
        if new:
            start = max(self.numbers.values(), default=0)
            rows = [(n, start + i + 1) for i, n in enumerate(new)]
            self.spark.createDataFrame(rows, "file_name string, batch int").coalesce(1).write.mode(
                "append"
            ).parquet(self.path)
            self.numbers.update(dict(rows))
        return {n: self.numbers[n] for n in names}


@dataclass
class StreamRun:
    neighbors: DataFrame
    centroids: DataFrame
    quarantine_path: str
    batches: dict[str, int]


def _club_index(
    spark: SparkSession, root: ExportRoot, index_path: str, nlist: int | None, dim: int
) -> tuple[IvfIndex, DataFrame]:
    if path_exists(spark, f"{index_path}/lists/_SUCCESS"):
        index = IvfIndex.load(spark, index_path, "clubid")
    else:
        valid, faulty = split_vector_csv(spark, root, dim, folders=("clubs",))
        faulty.write.mode("overwrite").parquet(f"{index_path}/quarantine")
        clubs = valid.select(F.col("id").alias("clubid"), "vector").checkpoint()
        total = clubs.count()
        nlist = default_nlist(total) if nlist is None else min(nlist, total)
        trained = train_centroids(clubs, nlist, id_col="clubid")
        trained.to_dataframe(spark).coalesce(1).write.mode("overwrite").parquet(f"{index_path}/trained")
        index = IvfIndex.build(clubs, trained.centroids, "clubid").save(index_path)
    return index, spark.read.parquet(f"{index_path}/centroids")


def _first_lines(spark: SparkSession, splits: list[Row]) -> DataFrame:
    """For each file split the scan position of its first line, and the lines of its file before it."""
    rows, before = [], Counter()
    for split in sorted(splits, key=lambda r: (r["file_path"], r["block"])):
        rows.append((split["file_path"], split["block"], split["first_pos"], before[split["file_path"]]))
        before[split["file_path"]] += split["n"]
    return spark.createDataFrame(rows, "file_path string, block bigint, first_pos bigint, offset bigint")


def retrieve_by_file(
    spark: SparkSession,
    root: ExportRoot,
    output: str,
    checkpoint: str,
    nlist: int | None = None,
    nprobe: int = 4,
    k: int = 100,
    max_rows_per_file: int = CAP_BY_BATCH,
    dim: int = DEFAULT_DIM,
    bytes_at_once: int = BYTES_AT_ONCE,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> StreamRun:
    """Run the stream until every player file present has been processed, then stop.

    ``root`` is a folder with ``players`` and ``clubs`` in it, or maps these names to folders anywhere.
    ``checkpoint`` holds the stream's progress, the batch-number table, the
    saved club index and the faulty lines: those of player files in
    ``quarantine/batch=<n>``, those of club files in ``index/quarantine``.
    Calling it again with the same ``checkpoint`` processes only new files.
    Files of up to ``bytes_at_once`` together are searched side by side.
    """
    checkpoint_root(spark)
    index, centroids = _club_index(spark, root, f"{checkpoint}/index", nlist, dim)
    numbers = BatchNumbers(spark, f"{checkpoint}/batches")
    present = [n for n in list_file_names(spark, folder_path(root, "players"), PART_FILE_GLOB)]
    present = [n for n in present if not n.startswith((".", "_")) and "part-" in n]
    numbers.assign(present)
    searcher = PreparedSearch(index.lists, index.centroids, "clubid", broadcast_bytes=broadcast_bytes, dim=dim)
    quarantine_path = f"{checkpoint}/quarantine"

    def process(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_lines(with_positions(batch), dim, numeric_id_folders=("players",), keep_empty=True).persist()
        try:
            # One row per file split; the rest of the batch needs no shuffle.
            splits = parsed.groupBy("file_name", "file_path", "block").agg(
                F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"), F.count("reason").alias("faulty")
            ).collect()
            if not splits:
                return
            mapping = numbers.assign(sorted({r["file_name"] for r in splits}))
            batch_of = F.broadcast(spark.createDataFrame(list(mapping.items()), "file_name string, batch int"))
            numbered = parsed.join(batch_of, "file_name")
            if any(r["faulty"] for r in splits):
                faulty = numbered.where(F.col("reason").isNotNull())
                (
                    faulty.join(F.broadcast(_first_lines(spark, splits)), ["file_path", "block"])
                    .withColumn("line_no", (F.col("pos") - F.col("first_pos") + F.col("offset") + 1).cast("int"))
                    .select("batch", "path", "line_no", "line", "reason")
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch")
                    .parquet(quarantine_path)
                )
            players = numbered.where(F.col("reason").isNull() & (F.col("text") != "")).select(
                F.struct("batch", id_digits(F.col("id")).alias("roleid")).alias("qkey"), "vector"
            )
            # A small file is searched by one task, which writes one file.
            small = sum(r["n"] for r in splits) <= ROWS_PER_TASK * len(splits)
            found = searcher.search(players, "qkey", k, nprobe, spread=not small)
            rows = found.select(
                F.col("query_id.batch").alias("batch"),
                F.col("query_id.roleid").alias("roleid"),
                *[F.col(f.name if f.name != "clubid" else "item_id").cast(f.dataType).alias(f.name)
                  for f in RESULT_SCHEMA.fields[1:]],
            )
            write_neighbors_csv_by_batch(rows, output, max_rows_per_file)
        finally:
            parsed.unpersist()

    stream = stream_lines(spark, root, "players", bytes_at_once).where(is_part_file(F.col("file_name")))
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    searcher.close()
    return StreamRun(
        neighbors=read_neighbors_csv_by_batch(spark, output),
        centroids=centroids,
        quarantine_path=quarantine_path,
        batches=dict(numbers.numbers),
    )
