"""Find benchmark passages in documents by greedy string tiling, also where their parts were put in another order.

Every run of words that a document shares with a benchmark item starts from a shared
seed of a few words, found with running hashes in the manner of Karp and Rabin.
The longest common runs are marked first, and no word is used twice.  The share of
an item's words that the marked runs cover decides.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.text_batches import TextSlice, text_slices
from recallspark.llm.text_columns import keep_rows, with_text_columns

#: Shortest run of words that counts as common.
SEED_WORDS = 5
#: Share of an item's words that must be found for a leak.
COVERAGE = 0.5
#: Most bytes of benchmark text held in a task at once; larger benchmarks are searched for in several blocks.
BLOCK_BYTES = 16 << 20

Tile = tuple[int, int, int]  # first word in the item, first word in the document, words


def tiles(seeds: list[tuple[int, int]], seed_words: int = SEED_WORDS) -> list[Tile]:
    """Greedy tiling from all places (item word, document word) where both have the same ``seed_words`` words."""
    lanes = defaultdict(list)
    for a, b in set(seeds):
        lanes[b - a].append(a)
    runs = []  # longest first; of equal ones the first in the item, then in the document
    for shift, starts in lanes.items():
        starts.sort()
        first = last = starts[0]
        for a in [*starts[1:], -1]:
            if a != last + 1:
                runs.append((first - last - seed_words, first, first + shift))
                first = a
            last = a
    heapq.heapify(runs)
    used_a, used_b, found = set(), set(), []
    while runs:
        length, a, b = heapq.heappop(runs)
        free = [i for i in range(-length) if a + i not in used_a and b + i not in used_b]
        if len(free) == -length:
            used_a.update(range(a, a - length))
            used_b.update(range(b, b - length))
            found.append((a, b, -length))
            continue
        start = 0  # what is left of a run that was partly used goes back, where it is long enough
        for i in range(1, len(free) + 1):
            if i == len(free) or free[i] != free[i - 1] + 1:
                if i - start >= seed_words:
                    heapq.heappush(runs, (start - i, a + free[start], b + free[start]))
                start = i
    return found


def _with_block(df: DataFrame, items: list[tuple[int, str]], text: str, coverage: float) -> DataFrame:
    hashes, owners, places, lengths = [], [], [], []
    for piece in text_slices(pa.array([x for _, x in items], pa.string())):
        words = piece.words(lower=True)
        grams, starts, documents = words.grams(SEED_WORDS)
        hashes.append(grams)
        owners.append(documents + piece.first)
        places.append(starts - words.bounds[documents])
        lengths.append(np.diff(words.bounds))
    hashes, owners, places = map(np.concatenate, (hashes, owners, places))
    order = np.argsort(hashes, kind="stable")
    ids = np.array([i for i, _ in items], np.int64)
    block = (hashes[order], owners[order], places[order], np.concatenate(lengths), ids)
    shared = df.sparkSession.sparkContext.broadcast(block)

    def start():
        seeds, owners, places, lengths, ids = shared.value

        def leaks(piece: TextSlice) -> list[pa.Array]:
            words = piece.words(lower=True)
            grams, starts, documents = words.grams(SEED_WORDS)
            low = np.searchsorted(seeds, grams)
            hit = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == grams) if len(seeds) else low[:0]
            high = np.searchsorted(seeds, grams[hit], "right")
            common = defaultdict(list)
            for i, a, b in zip(hit.tolist(), low[hit].tolist(), high.tolist(), strict=True):
                document = int(documents[i])
                for j in range(a, b):
                    place = int(starts[i] - words.bounds[document])
                    common[document, int(owners[j])].append((int(places[j]), place))
            found = [[] for _ in range(len(piece))]
            for (document, item), pairs in sorted(common.items()):
                own = tiles(pairs)
                share = sum(n for _, _, n in own) / int(lengths[item])
                if share >= coverage:
                    runs = [{"item_word": a, "document_word": b, "words": n} for a, b, n in own]
                    found[document].append({"item_id": int(ids[item]), "coverage": share, "runs": runs})
            return [pa.array(found, _LEAKS)]

        return leaks

    return with_text_columns(df, text, f"_found {_LEAKS_DDL}", start)


_LEAKS_DDL = "array<struct<item_id:long,coverage:double,runs:array<struct<item_word:int,document_word:int,words:int>>>>"
_RUN = pa.struct([("item_word", pa.int32()), ("document_word", pa.int32()), ("words", pa.int32())])
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("runs", pa.list_(_RUN))]))


def with_leaks(
    df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", coverage: float = COVERAGE
) -> DataFrame:
    """``df`` with ``leaks``: the benchmark items that each whole text holds, with the coverage and the common runs.

    Words are compared without regard to the case of A to Z.  Documents are not
    shuffled.  The benchmark is taken in blocks of bounded size, one after the other
    in the same pass.  Items with no id or under five words, and null or empty
    texts, match nothing; a repeated item is reported as often as it occurs.  An
    input column named ``leaks`` is replaced.
    """
    items = benchmark.select(F.col(item).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    out = df.drop("leaks", "_found").withColumn("leaks", F.expr(f"cast(array() as {_LEAKS_DDL})"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        if part:
            found = _with_block(out, [tuple(row) for row in part], text, coverage)
            out = found.withColumn("leaks", F.concat("leaks", "_found")).drop("_found")
    return out


def drop_leaking(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text holds no benchmark item, unchanged."""
    return keep_rows(df, text, lambda rows: with_leaks(rows, benchmark, text), F.size("leaks") == 0)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    marked = with_leaks(documents.select("doc_id", "text"), benchmark)
    return marked.select("doc_id", F.inline("leaks"))
