"""Quality filtering by weak supervision: rules vote on each document, and the data tell how far to trust each rule.

A rule calls a document good or bad, or abstains.  Expectation-maximisation over the
whole corpus estimates how often each rule votes which way on good and on bad
documents, without any labels.  A document is kept if the probability that it is
good, given all votes, is high enough, instead of having to pass every rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallspark.llm.text_batches import IS_SPACE, TextSlice, mix, prefix_hashes, span_hashes
from recallspark.llm.text_columns import keep_rows, with_text_columns

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_stops", "n_other", "n_stutters")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

#: Name, measured share, good up to, bad from; in between a rule abstains.  Most rules look for one defect.
#: That a text lacks a certain defect says little for it, so these never vote good.
RULES = (
    ("repeated_words", ("n_repeat_words", "n_words"), -1, 0.5),
    ("stutters", ("n_stutters", "n_words"), -1, 0.2),
    ("repeated_lines", ("n_dup_lines", "n_lines"), -1, 0.6),
    ("symbols", ("n_symbols", "word_chars"), -1, 0.04),
    ("capitals", ("n_upper", "word_chars"), -1, 0.3),
    ("stops", ("n_stops", "n_words"), -1, 0.8),
    ("plain_letters", ("n_other", "word_chars"), 0.08, 0.3),
)
#: Added to what a share is taken of, so that a few words are no proof of a defect.
SHORT = 5
#: Mean characters in a word: good within the inner bounds, bad outside the outer ones.
WORD_LENGTH = (2.0, 3.0, 9.0, 14.0)

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_OTHER = (np.arange(256) < 128) & ~((np.arange(256) >= 97) & (np.arange(256) <= 122)) & ~IS_SPACE
_STOP = np.isin(np.arange(256), list(b".,;:!?"))


def _per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values stand twice or more in their document, and which of them are not the first there."""
    keys = mix(hashes + documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, later


def measure(piece: TextSlice) -> list[pa.Array]:
    """The MEASURES of each document of a slice, in that order."""
    data, bounds, words = piece.data, piece.bounds, piece.words()
    sums = prefix_hashes(data)

    several, _ = _repeats(*(grams := words.grams(REPEAT_WINDOW))[::2])
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, grams[1][several], 1)
    np.add.at(covered, grams[1][several] + REPEAT_WINDOW, -1)
    covered = np.cumsum(covered[:-1]) > 0

    stutters = np.zeros(len(words.hashes), bool)
    stutters[1:] = words.hashes[1:] == words.hashes[:-1]
    stutters[words.bounds[:-1][words.bounds[:-1] < len(stutters)]] = False

    # A line runs from a line feed or a document's start to the next; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    documents = np.searchsorted(bounds, starts, "right") - 1
    at = np.searchsorted(breaks, starts)
    ends = np.minimum(np.append(breaks, len(data))[at], bounds[documents + 1])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, documents = starts[filled], ends[filled], documents[filled]
    _, later = _repeats(span_hashes(sums, starts, ends), documents)

    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    count = len(piece)
    return [
        pa.array(x.astype(np.int64))
        for x in (
            np.diff(words.bounds),
            _per_document(inside & ((data & 0xC0) != 0x80), bounds),
            _per_document(_SYMBOL[data], bounds),
            np.bincount(documents[later], minlength=count),
            _per_document(covered, words.bounds),
            np.bincount(documents, minlength=count),
            _per_document(_UPPER[data], bounds),
            _per_document(_STOP[data], bounds),
            _per_document(_OTHER[data], bounds),
            _per_document(stutters, words.bounds),
        )
    ]


def votes() -> Column:
    """All rules' votes as one number: a digit in base three per rule, 0 bad, 1 abstains, 2 good."""
    digits = []
    for _, (part, whole), good, bad in RULES:
        share = F.col(part) / (F.col(whole) + SHORT)
        digits.append(F.when(share >= bad, 0).when(share <= good, 2).otherwise(1))
    low, inner, outer, high = WORD_LENGTH
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    digits.append(F.when((length < low) | (length > high), 0).when(length.between(inner, outer), 2).otherwise(1))
    total = F.lit(0)
    for digit in digits:
        total = total * 3 + digit
    return total


def estimate(patterns: np.ndarray, counts: np.ndarray, rules: int, rounds: int = 500) -> np.ndarray:
    """Probability that a document is good, for each pattern of votes, from how often the patterns occur.

    Starts from the votes that were cast, a defect counting twice as much as a good
    vote.  One document's worth of plain expectations is kept in each estimate, so no
    rule is ever taken as certain.
    """
    cast = patterns[:, None] // 3 ** np.arange(rules)[::-1] % 3
    margin = (cast == 2).sum(1) - 2 * (cast == 0).sum(1)
    good = 1 / (1 + np.exp(-2.0 * margin))
    # How rules vote before anything is known: right four times as often as wrong.
    before = np.array([[0.4, 0.5, 0.1], [0.1, 0.5, 0.4]])
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        share = (weight.sum(1) + 1) / (counts.sum() + 2)
        log_odds = np.log(share[1] / share[0])
        chance = np.stack([(weight[:, :, None] * (cast == v)[None]).sum(1) for v in range(3)], -1) + before[:, None]
        chance /= chance.sum(-1, keepdims=True)
        for rule in range(rules):
            log_odds = log_odds + np.log(chance[1, rule] / chance[0, rule])[cast[:, rule]]
        last, good = good, 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(good - last).max() < 1e-9:
            break
    return good


def judge_quality(df: DataFrame, text: str = "text", keep_from: float = 0.5) -> DataFrame:
    """``df`` with the MEASURES of each whole text, ``quality`` (probability of being good) and ``kept``.

    The corpus is read twice, once for the estimate and once for the verdicts, and
    never shuffled.  What reaches the driver is one count for each pattern of
    votes, 6,561 at most.  A null or empty text has no words and gets the verdict
    of its votes like any other.  Input columns named like a new one are replaced.
    """
    measured = with_text_columns(df, text, ", ".join(f"{name} long" for name in MEASURES), lambda: measure)
    measured = measured.drop("quality", "kept", "_votes").withColumn("_votes", votes())
    counts = measured.groupBy("_votes").count().orderBy("_votes").collect()
    patterns = np.array([row[0] for row in counts], np.int64)
    good = estimate(patterns, np.array([row[1] for row in counts], float), len(RULES) + 1) if counts else []
    schema = "_votes int, quality double"
    table = df.sparkSession.createDataFrame(list(zip(patterns.tolist(), map(float, good), strict=True)), schema)
    return (
        measured.join(F.broadcast(table), "_votes", "left")
        .drop("_votes")
        .withColumn("kept", F.coalesce(F.col("quality") >= keep_from, F.lit(False)))
    )


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text the votes find good, unchanged."""
    return keep_rows(df, text, lambda rows: judge_quality(rows, text), F.col("kept"))


def base_failed() -> Column:
    """Texts of under ten words, or with over a fifth of their words in repeated windows, are not worth judging."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def document_quality(documents: DataFrame) -> DataFrame:
    """The measures of every document, whether it fails the plain minimum, and whether it is kept."""
    judged = judge_quality(documents.select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (F.col("kept") & ~base_failed()).alias("kept"),
        "quality",
    )
