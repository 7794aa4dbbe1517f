"""Token counts of whole texts, with a short cut for words that are one token.

A byte-pair tokenizer first cuts a text into pre-tokens and then merges inside
each of them.  Most pre-tokens of ordinary text stand in the vocabulary and
encode to just that entry.  ``whole_tokens`` proves once, on the driver, for which
vocabulary strings this holds.  Tasks then count such pre-tokens as one token
without running any merge, and ask the tokenizer for the rest only.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.chunk_tables import ChunkTable, worker_table
from recallspark.llm.text_batches import TextSlice
from recallspark.llm.text_columns import with_text_columns

#: White space with the text after it.  No pre-token reaches from text into white
#: space that follows, so chunks can be counted one by one.  The characters
#: 1C to 1F are text for the tokenizer, unlike for Python.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

#: A word of Latin letters with the signs after it: two pre-tokens, told apart without the library.
WORD_AND_STOPS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def whole_tokens(tokenizer_json: str) -> set[str]:
    """Vocabulary strings, as plain text, that are one pre-token and encode alone as one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = set(tokenizer.get_added_tokens_decoder())
    ids = [i for i in tokenizer.get_vocab().values() if i not in special]
    texts = [text for text in tokenizer.decode_batch([[i] for i in ids]) if text and "�" not in text]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return {text for text, e in zip(texts, encoded, strict=True) if len(e.ids) == 1 and len(split(text)) == 1}


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each whole text, as the ``tokenizers`` library gives it.

    The tokenizer must be a byte-level BPE whose pre-tokens hold white space only
    at their start, such as the GPT-2 family.  No begin, end or padding tokens are
    counted; special strings inside a text count as the library treats them by
    default.  A null or empty text has 0 tokens.  An input column named like
    ``count`` is replaced.  Rows are neither dropped nor shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name = hashlib.sha256(definition.encode()).hexdigest()
    known = df.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition), name))

    def new_table() -> ChunkTable:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        source, whole, _ = known.value
        tokenizer = Tokenizer.from_str(source)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        split = tokenizer.pre_tokenizer.pre_tokenize_str

        merged = ChunkTable(lambda parts: [len(e.ids) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])

        def pre_tokens(chunk: str) -> list[str]:
            if word := WORD_AND_STOPS.fullmatch(chunk):
                return [part for part in word.groups() if part]
            if any(token in chunk for token in special):
                return [chunk]
            return [chunk[a:b] for _, (a, b) in split(chunk)]

        def count_chunks(chunks: list[str]) -> list[int]:
            parts = list(map(pre_tokens, chunks))
            merged.learn(part for own in parts for part in own if part not in whole)
            return [sum(1 if part in whole else merged[part] for part in own) for own in parts]

        return ChunkTable(count_chunks)

    def start():
        table = worker_table(("counts", known.value[2]), new_table)

        def counts(piece: TextSlice) -> list[pa.Array]:
            texts = [CHUNK.findall(text.decode("utf-8", "replace")) for text in piece.texts()]
            table.learn(chain.from_iterable(texts))
            return [pa.array([sum(map(table.__getitem__, chunks)) for chunks in texts], pa.int64())]

        return counts

    return with_text_columns(df, text, f"`{count}` long", start)


def document_token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    counted = count_tokens(documents.select("doc_id", "text"), tokenizer_file)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
