"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece marks each space with a special character and merges pieces inside
the marked text.  Where no vocabulary piece has a mark after other characters, no
merge can reach over the start of a marked word.  Each distinct marked word then
needs to be segmented once, and a document is its words' ids joined in order.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.chunk_tables import ChunkTable, worker_table
from recallspark.llm.text_batches import TextSlice
from recallspark.llm.text_columns import with_text_columns

MARK = "▁"
_MARKED_WORD = re.compile(r" +[^ ]+| +")


def split_words(text: str) -> list[str]:
    """The marked words of a text, without the first mark of each."""
    text = text.replace(MARK, " ")
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [word[1:] for word in _MARKED_WORD.findall(" " + text)]
    return text.split(" ")


def check_model(model: bytes) -> None:
    """Raise unless words of this model can be encoded one by one."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("the model must keep texts as they are and put a mark before the first word")
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(processor.id_to_piece, range(len(processor))) if MARK in p.lstrip(MARK)]
    if crossing:
        raise ValueError(f"pieces reach over the start of a word, for example {crossing[0]!r}")


def with_pieces(
    df: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """``df`` with the ids of each whole text, an end id last, and the text decoded from them.

    Both are exactly what the ``sentencepiece`` library returns for the whole text.
    A null or empty text gives the end id alone and an empty decoded text.  Input
    columns named like ``ids`` or ``decoded`` are replaced.  Rows are neither
    dropped nor shuffled.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    check_model(model)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        alone = processor.piece_to_id(MARK)
        end = np.array([processor.eos_id()], np.int32).tobytes()

        def segment(words: list[str]) -> list[bytes]:
            # The library puts the first mark before each word itself; of a single space nothing else is left.
            encoded = processor.encode(words, num_threads=1)
            return [np.array(x if word else [alone], np.int32).tobytes() for word, x in zip(words, encoded, strict=True)]

        table = worker_table(hashlib.sha256(shared.value).hexdigest(), lambda: ChunkTable(segment))

        def pieces(piece: TextSlice) -> list[pa.Array]:
            texts = [split_words(text.decode("utf-8", "replace")) for text in piece.texts()]
            table.learn(chain.from_iterable(texts))
            rows = [b"".join(map(table.__getitem__, words)) + end for words in texts]
            back = [processor.decode(np.frombuffer(row, np.int32).tolist()) for row in rows]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            values = pa.array(np.frombuffer(b"".join(rows), np.int32))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(back, pa.string())]

        return pieces

    return with_text_columns(df, text, f"`{ids}` array<int>, `{decoded}` string", start)


def document_piece_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Length and checksum of every document's ids, and the checksum of the text that they decode to."""
    return with_pieces(documents.select("doc_id", "text"), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
