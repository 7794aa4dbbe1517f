"""N-gram join, hard negatives and collocations on small made-up rows, compared with plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from recallspark.llm import collocations, hard_negatives, ngram_join
from recallspark.llm.phrase_trie import PhraseTrie


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def plain_links(docs, size, percent):
    """n_shingles, component_id and n_links of every key, by comparing all pairs."""
    sets = {}
    for key, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[key] = grams or ({tuple(words)} if words else set())
    group, links = {key: key for key in sets}, Counter()
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links.update([a, b])
                old, new = sorted([group[a], group[b]], reverse=True)
                group = {key: new if own == old else own for key, own in group.items()}
    return {key: (len(sets[key]), group[key], links[key]) for key in sets}


@pytest.fixture(scope="module")
def near_copies_of_some_texts():
    """Made-up texts of 1 to 60 words, most with a few words changed, and texts without words."""
    chance = random.Random(3)
    words = [f"w{i}" if i % 2 else f"W{i}é" for i in range(60)]
    texts = [chance.choices(words, k=chance.choice([1, 2, 3, 4, 5, 8, 30, 60])) for _ in range(25)]
    docs = [(5001, None), (5002, ""), (5003, " \n")]
    for i in range(300):
        text = list(chance.choice(texts))
        for _ in range(chance.choice([0, 0, 1, 1, 2, 5])):
            text[chance.randrange(len(text))] = chance.choice(words)
        docs.append((i * 3 - 50, " ".join(text)))
    return docs


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 512), (2, 50, 8)])
def test_ngram_join(spark, monkeypatch, near_copies_of_some_texts, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    docs = spark.createDataFrame(near_copies_of_some_texts, "doc_id long, text string").selectExpr("*", "1 as n", "2 as key")
    got = ngram_join.similar_documents(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == plain_links(
        near_copies_of_some_texts, size, percent
    )


def test_ngram_join_takes_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert sorted(ngram_join.similar_documents(docs).collect()) == [(1, 2, 1, 2), (1, 2, 1, 2), (2, 2, 1, 2)]
    assert not ngram_join.similar_documents(docs.limit(0)).collect()


def test_overlaps_of_two_sides():
    left, right = [{1, 2, 3}, {4}], [{2, 3, 9}, set(), {1, 4}]
    grams = np.array([gram for own in left + right for gram in own], np.int64)
    documents = np.repeat(np.arange(5), [len(own) for own in left + right])
    assert ngram_join.overlaps(grams, documents, 2, 5).tolist() == [[len(a & b) for b in right] for a in left]


def plain_negatives(rows, every, positives, negatives, low, high):
    found = []
    for key, label, vector in rows:
        if key % every:
            continue
        others = sorted((-sum(x * y for x, y in zip(vector, other[2], strict=True)), *other[:2]) for other in rows if other[0] != key)
        for score, positive, own in [other for other in others if other[2] == label][:positives]:
            fitting = [o for o in others if o[2] != label and low * -score <= 100 * -o[0] <= high * -score]
            found += [(key, positive, i + 1, o[1], -score, -o[0]) for i, o in enumerate(fitting[:negatives])]
    return sorted(found)


def test_hard_negatives(spark, monkeypatch):
    """Made-up vectors with many ties, negative scores and zero vectors, over several blocks and tiles."""
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 9)
    chance = random.Random(5)
    rows = [(i, i % 3, [chance.randrange(-3, 6) * (i % 11 > 0) for _ in range(7)]) for i in range(260)]
    odd = [(900, None, [1] * 7), (903, 1, None), (906, 1, [1, None, 1, 1, 1, 1, 1]), (909, 1, [1]), (None, 1, [1] * 7), rows[6]]
    df = spark.createDataFrame(rows + odd, "id long, kind int, v array<long>").selectExpr("*", "1 as key", "2 as a")
    for low, high in ((50, 95), (0, 100)):
        got = hard_negatives.mine_negatives(df, df.id % 6 == 0, "id", "v", "kind", 4, 3, low, high)
        assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 6, 4, 3, low, high)
    assert not hard_negatives.mine_negatives(df.limit(0), df.id % 6 == 0, "id", "v", "kind").collect()


def plain_collocations(docs, least, share, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for part in re.split(r"[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", part)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {phrase: n for phrase, n in counts.items() if len(phrase) > 2 and n >= least}
    hidden = {
        (lang, *pair)
        for (lang, *words), n in found.items()
        for pair in (words[:2], words[1:])
        if len(words) == 3 and 100 * n >= share * found[(lang, *pair)]
    }
    ranked = {}
    for (lang, *words), a in found.items():
        if (lang, *words) not in hidden:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, own in ranked.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(own)[:top])
    )


def test_collocations(spark):
    """Made-up texts from few words, so that many phrases repeat and overlap."""
    chance = random.Random(7)
    words = ["the", "The", "new", "york", "é", "a|b", "x", "x"]
    docs = [(None, "en"), ("", None), (". , \n", "en"), ("one two " * 30, "")]
    for i in range(150):
        parts = (" ".join(chance.choices(words, k=9)) for _ in range(4))
        docs.append((chance.choice([". ", "\n", "\t", " ", "!"]).join(parts), ["en", "de", None][i % 3]))
    df = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 as n", "2 as phrase").repartition(3)
    for least, share, top in ((10, 50, 2000), (40, 80, 12)):
        got = collocations.collocations(df, least=least, share=share, top=top)
        assert sorted(map(tuple, got.collect())) == plain_collocations(docs, least, share, top)
    assert not collocations.collocations(df.limit(0)).collect()


def test_phrase_trie_counts_across_bursts_and_spills():
    chance, trie, got, want, runs = np.random.default_rng(1), PhraseTrie(burst=8, held=300), Counter(), Counter(), 0
    for _ in range(30):
        phrases = chance.integers(0, 9, (200, 3)) + [1, 0, 0]
        want.update(map(tuple, phrases.tolist()))
        trie.add(phrases)
        while (run := trie.spill()) is not None:
            runs += 1
            assert run[0].tolist() == sorted(run[0].tolist())
            for phrase, n in zip(run[0].tolist(), run[1].tolist(), strict=True):
                got[tuple(phrase)] += n
    for phrase, n in zip(*(part.tolist() for part in trie.rest()), strict=True):
        got[tuple(phrase)] += n
    assert runs > 5 and trie.split.any() and got == want
