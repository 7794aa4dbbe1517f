"""Queries over the corpus tables: each reads them from a folder and applies one operator to all of their rows.

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recallspark.llm import (
    benchmark_leaks,
    byte_passages,
    collocations,
    hard_negatives,
    line_runs,
    near_copies,
    ngram_join,
    piece_codec,
    quality_rules,
    token_counts,
    token_shards,
    url_rules,
    word_passages,
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Texts after runs of lines that stand in an earlier document are deleted."""
    return line_runs.documents_without_repeated_runs(_documents(spark, tables))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document is in."""
    return near_copies.document_groups(_documents(spark, tables))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be used, by address rules and by what its aliases are."""
    return url_rules.page_verdicts(spark.read.parquet(f"{tables}/pages.parquet"))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's ids lie in the token shards, with their checksum."""
    return token_shards.document_token_checksums(_documents(spark, tables), tokenizer_file("word_bpe_49k.json"))


def without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that start earlier are removed."""
    return byte_passages.document_string_digests(_documents(spark, tables))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Each document as SentencePiece ids, and the text that they decode to."""
    return piece_codec.document_piece_digests(_documents(spark, tables), tokenizer_file("piece_bpe_32k.model"))


def token_counts_per_document(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens each document has."""
    return token_counts.document_token_counts(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"))


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks.leaked_items(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once passages of 13 words from earlier documents are removed."""
    return word_passages.document_passage_digests(_documents(spark, tables))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and the verdict on each document."""
    return quality_rules.document_quality(_documents(spark, tables))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group that each document's links lead to, by a join on 4-word n-grams."""
    return ngram_join.document_links(_documents(spark, tables))


def negatives_for_training(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of another label that score just below the positives of every fiftieth embedding."""
    return hard_negatives.embedding_negatives(spark.read.parquet(f"{tables}/embeddings.parquet"))


def collocations_per_language(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language that stand together most."""
    return collocations.collocations(_documents(spark, tables))
