"""From raw documents to token ids: drop junk, repeated lines, near copies and benchmark leaks, then encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallspark.llm.benchmark_leaks import drop_leaking
from recallspark.llm.line_runs import drop_later_lines
from recallspark.llm.near_copies import drop_near_copies
from recallspark.llm.piece_codec import with_pieces
from recallspark.llm.quality_rules import keep_good
from recallspark.llm.queries import tokenizer_file
from recallspark.session import new_workspace


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, taken together, find good."""
    return keep_good(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has."""
    return drop_later_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids and the text that these decode to."""
    return with_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near dedup", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sentencepiece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each one to what the one before has written."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
