"""Word pairs and triples that stand together more often than their parts suggest, for each language.

Phrases are counted exactly in a burst trie inside each task.  When a trie is full, whole
subtrees leave it as sorted runs, which Spark merges per partition of the first two words.

Most phrases are too rare to matter.  So two passes before count hashes, first of word pairs
and then of triples of frequent pairs, and mark the frequent ones in bitmaps of fixed size.
A full bitmap only lets rare phrases through to the trie; it never loses one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark.llm.finished_steps import release_shuffles
from recallspark.llm.phrase_trie import PhraseTrie
from recallspark.llm.text_batches import TO_LOWER, TextSlice, gram_hashes, text_slices
from recallspark.session import checkpoint_root, ship_package

#: A bitmap of frequent phrases has 2**BITS bits (16 MB), in words of 64.
BITS = 27
#: Text looked at together; its hashes and word numbers take some 70 times as much memory.
SLICE_BYTES = 1 << 19
#: Hashes counted together before they leave a task.
HASHES = 1_000_000
#: Parts in which the best phrases are chosen first, so that no task ranks all phrases of a language.
PARTS = 64

#: Punctuation and line ends, which no phrase crosses.
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True


def phrase_words(piece: TextSlice) -> tuple[TextSlice, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice without punctuation.

    Returns the lower-case slice that they stand in, their spans and hashes, and how many words of
    the same piece of text, up to three, begin at each word.
    """
    breaks = _BREAKS[piece.data]
    plain = TextSlice(piece.first, np.where(breaks, 0x20, TO_LOWER[piece.data]).astype(np.uint8), piece.bounds)
    words = plain.words()
    part = np.cumsum(breaks)[words.starts] if len(words.starts) else np.empty(0, np.int64)
    part = part + words.documents()  # grows with every break and every document
    room = np.ones(len(part), np.int8)
    for n in (1, 2):
        room[: len(part) - n][part[n:] == part[: len(part) - n]] += 1
    return plain, np.stack([words.starts, words.ends]), words.hashes, room


def _is_marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bits = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return bitmap[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1) > 0


def marked_phrases(hashes: np.ndarray, room: np.ndarray, bitmaps: list[np.ndarray]) -> list[np.ndarray]:
    """Where phrases of one, two, ... words begin that the bitmaps let through, and whose parts they let through."""
    found = [np.arange(len(hashes))]
    for size in range(2, len(bitmaps) + 3):
        parts = np.zeros(len(hashes) + 1, bool)
        parts[found[-1]] = True
        starts = found[-1][parts[found[-1] + 1] & (room[found[-1]] >= size)]
        if size < len(bitmaps) + 2:
            starts = starts[_is_marked(gram_hashes(hashes, size)[starts], bitmaps[size - 2])]
        found.append(starts)
    return found


def _start_hashes(marked: Broadcast):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes, with their counts, of the phrases one word longer than those that the last bitmap marks."""

        def counted():
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

        held = []
        for batch in batches:
            for piece in text_slices(batch.column("text"), SLICE_BYTES):
                _, _, own, room = phrase_words(piece)
                held.append(gram_hashes(own, len(marked.value) + 2)[marked_phrases(own, room, marked.value)[-1]])
                if sum(map(len, held)) > HASHES:
                    yield counted()
                    held = []
        if held:
            yield counted()

    return hashes


def frequent_phrases(texts: DataFrame, least: int) -> Broadcast:
    """Two bitmaps: of the word pairs, and of the triples of such pairs, that occur ``least`` times or more."""
    context, bitmaps = texts.sparkSession.sparkContext, []
    for _ in range(2):
        grams = texts.select("text").mapInArrow(_start_hashes(context.broadcast(bitmaps)), "gram long, n long")
        grams = grams.repartition("gram").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        bits = grams.select(F.shiftrightunsigned("gram", 64 - BITS).alias("bit"))
        words = bits.groupBy(F.expr("bit >> 6 as at")).agg(F.expr("bit_or(1L << int(bit & 63)) as bits"))
        found, bitmap = words.toArrow(), np.zeros(1 << BITS - 6, np.uint64)
        bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        bitmaps = [*bitmaps, bitmap]
        release_shuffles(texts.sparkSession)
    return context.broadcast(bitmaps)


def _start_counts(marked: Broadcast):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``key, n`` for the phrases of a task.  A key is the language, a line feed and the phrase.

        The key of the empty phrase has the number of words.
        """
        trie, numbers, totals, singles = PhraseTrie(), {}, Counter(), np.zeros(1, np.int64)

        def rows(phrases: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            firsts = pa.array([None, *numbers], pa.binary()).cast(pa.string())
            words = pa.array([None, *(name.rpartition(b"\n")[2] for name in numbers)], pa.binary()).cast(pa.string())
            for first in range(0, len(n), 100_000):
                some = phrases[first : first + 100_000]
                parts = [source.take(pa.array(some[:, i])) for i, source in enumerate((firsts, words, words))]
                key = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
                yield pa.RecordBatch.from_arrays([key, pa.array(n[first : first + 100_000])], ["key", "n"])

        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            lang_names, langs = [f"{name}\n".encode() for name in langs.dictionary.to_pylist()], langs.indices.to_numpy()
            for piece in text_slices(batch.column("text"), SLICE_BYTES):
                plain, (starts, ends), hashes, room = phrase_words(piece)
                if not len(room):
                    continue
                lang = langs[piece.first + np.searchsorted(plain.bounds, starts, "right") - 1]
                for i, n in enumerate(np.bincount(lang).tolist()):
                    totals[lang_names[i]] += n
                # The same word gets another number in each language.
                order = np.lexsort((hashes, lang))
                new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (lang[order][1:] != lang[order][:-1]))
                distinct, data = order[new], plain.data.tobytes()
                own = [
                    numbers.setdefault(lang_names[i] + data[a:b], len(numbers) + 1)
                    for i, a, b in zip(lang[distinct].tolist(), starts[distinct].tolist(), ends[distinct].tolist(), strict=True)
                ]
                number = np.empty(len(order), np.int64)
                number[order] = np.array(own)[np.cumsum(new) - 1]
                known, singles = singles, np.bincount(number, minlength=len(singles))
                singles[: len(known)] += known
                following = np.append(number, [0, 0])
                for size, at in enumerate(marked_phrases(hashes, room, marked.value)[1:3], 2):
                    trie.add(np.stack([following[at + i] * (i < size) for i in range(3)], axis=1))
                if (run := trie.spill()) is not None:
                    yield from rows(*run)
        yield from rows(*trie.rest())
        yield from rows(np.arange(1, len(singles))[:, None] * [1, 0, 0], singles[1:])
        keys = pa.array(list(totals), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([keys, pa.array(list(totals.values()), pa.int64())], ["key", "n"])

    return counts


def phrase_counts(df: DataFrame, text: str, lang: str, least: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to three words with ``least`` occurrences or more.

    The empty phrase of a language has the number of all its words.
    """
    ship_package(df.sparkSession)
    texts = df.select(df[text].cast("string").alias("text"), F.coalesce(df[lang].cast("string"), F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_start_counts(frequent_phrases(texts, least)), "key string, n long")
    # Grouped by the same prefix, the runs need no second shuffle.
    prefix = F.substring_index("key", " ", 2)
    merged = counted.repartition(prefix).groupBy(prefix, "key").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("key", "\n", -1)
    merged = merged.select(F.expr("left(key, length(key) - length(substring_index(key, '\n', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "n")
    return merged.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(
    df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, share: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases without regard to the case of A to Z, from pieces of text between punctuation
    marks and line ends, that occur ``a >= least`` times.  With ``l`` and ``r`` the counts of
    the two parts, the score is a million times ``a * a / (l * r)``, rounded down, of the cut that scores
    lowest (the first of equal ones); ``n`` is the number of words of the language.  A phrase is left out if
    a longer one that contains it has at least ``share`` hundredths of its occurrences.
    A null language reads as ``und``; null texts have no words.
    """
    checkpoint_root(df.sparkSession)
    counts = phrase_counts(df, text, lang, least).checkpoint()
    release_shuffles(df.sparkSession)
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    found = phrases.where(F.size("words") > 1)

    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = F.expr(
        "explode(transform(sequence(1, size(words) - 1), k -> struct(k, concat_ws(' ', slice(words, 1, k)) as first,"
        " concat_ws(' ', slice(words, k + 1, size(words))) as rest)))"
    )
    cut = found.select("lang", "phrase", F.col("n").alias("a"), cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    cut = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = "decimal({0}, 0)".format
    score = f"(1000000 * cast(a as {exact(15)}) * cast(a as {exact(15)})) div (cast(l as {exact(15)}) * cast(r as {exact(15)}))"
    scored = cut.withColumn("score", F.expr(score)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("explode(array_distinct(array(concat_ws(' ', slice(words, 1, 2)), concat_ws(' ', slice(words, 2, 2)))))")
    longer = found.where(F.size("words") == 3).select("lang", inner.alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {share} * a")
    ranked = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
