"""Each operator on small made-up rows, compared with a plain version of what it promises."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallspark.llm import (
    benchmark_leaks,
    byte_passages,
    line_runs,
    near_copies,
    perfect_hash,
    piece_codec,
    quality_rules,
    token_counts,
    token_shards,
    url_rules,
    word_passages,
)
from recallspark.llm.components import connected_components
from recallspark.llm.queries import tokenizer_file
from recallspark.llm.suffix_groups import suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i % 37} and{i}" for i in range(120))
LINES = "\n".join(f"line {i} of the text" for i in range(8))

#: Made-up texts: nulls, empty and odd white space, copies, near copies, shared passages and lines, one very long text.
TEXTS = [
    "", None, " \t\n ", "one", "one two", "One  two", PROSE, PROSE, PROSE.replace("and50", "changed"),
    "intro " + PROSE[300:900] + " outro", LINES, "top\n" + LINES + "\nbottom", LINES + "\n" + LINES,
    "a" * 450, "é" * 160, "x<|endoftext|> y  z\x1c　▁▁ w", "don't STOP... 日本語 🙂", "TARİHİ. ŞİİR, İ! ŉ; ǅungla. ﬁne. ΟΔΟΣ.", (PROSE + "\n") * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, text, "own", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, start int").repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {i * 3 + 1: text or "" for i, text in enumerate(TEXTS)}


def test_word_passages(docs, texts):
    first, got = {}, {r.doc_id: r for r in word_passages.without_repeated_passages(docs).collect()}
    words = {key: WORD.findall(text) for key, text in texts.items()}
    for key, own in words.items():
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i : i + 13]), key)
    for key, own in words.items():
        gone = {i + j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < key for j in range(13)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        assert (got[key].n_words, got[key].n_removed, got[key].kept) == (len(own), len(gone), kept), key


def test_byte_passages(docs, texts):
    seen, got = set(), {r.doc_id: r for r in byte_passages.without_repeated_strings(docs).collect()}
    for key, text in texts.items():
        data, gone = text.encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        runs = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        row = got[key]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), len(gone), runs, kept), key


def test_suffix_array():
    numbers = np.random.default_rng(5)
    for _ in range(300):
        text = [*numbers.integers(1, 4, numbers.integers(0, 30)).tolist(), 0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_line_runs_of_a_text_with_many_lines(spark):
    """Two made-up texts that share 60,000 lines, in a table whose columns are named like those used inside."""
    shared = "\n".join(f"line {i} of many" for i in range(60_000))
    docs = spark.createDataFrame([(1, shared, 5), (2, f"new\n{shared}\nend", 6), (3, None, 7)], "doc_id long, text string, _lines int")
    docs = docs.selectExpr("*", "_lines as _key", "_lines as _text", "_lines as _row")
    got = {r.doc_id: tuple(r)[1:] for r in line_runs.drop_later_lines(docs).collect()}
    assert got == {1: (shared, 5, 5, 5, 5), 2: ("new\nend", 6, 6, 6, 6), 3: (None, 7, 7, 7, 7)}
    removed = {r.doc_id: r.n_removed for r in line_runs.documents_without_repeated_runs(docs).collect()}
    assert removed == {1: 0, 2: 60_000, 3: 0}


def test_line_runs(spark, texts):
    long, half = PROSE[:700], " ".join(f"half{i}" for i in range(30))
    # Made-up texts: long passages of one and two lines within other lines, and short documents that occur again.
    more = [
        f"{half}\n\n{half} more\nend", f"start\n{half}\n\n{half} more", f"{half}\nother", f"a\n{long}\nb", f"c\n{long}\nd",
        "one", "one\n", "short\ntext", "short\n \ntext", "short\ntext\nwith more", "short", f"{half}\n{half}\n{half}",
        " ".join(["w"] * 49) + "\nx y", "z\n" + " ".join(["w"] * 49), " ".join(["w"] * 49) + "\nx", " ".join(["w"] * 49) + "\nx\nq",
    ]
    texts = texts | {1000 + i: text for i, text in enumerate(more)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text or "" for r in line_runs.drop_later_lines(docs).collect()}
    seen = set()
    for key, text in texts.items():
        lines, gone = text.split("\n"), set()
        filled = [i for i, line in enumerate(lines) if WORD.search(line)]
        for s in range(len(filled)):
            for n in range(1, min(3, len(filled) - s) + 1):
                run = tuple(lines[i] for i in filled[s : s + n])
                if n < 3 and n < len(filled) and len(WORD.findall(" ".join(run))) < 50:
                    continue
                if run in seen:
                    gone.update(range(filled[s], filled[s + n - 1] + 1))
                seen.add(run)
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        assert got.get(key) == (None if gone and not left.strip() else left), key


def test_near_copy_groups(docs, texts):
    def shingles(text):
        words = WORD.findall(text.lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, groups = {key: shingles(text) for key, text in texts.items()}, {key: key for key in texts}
    for _ in texts:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    groups[a] = groups[b] = min(groups[a], groups[b])
    got = near_copies.document_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), groups[k]) for k in texts}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() < len(texts)


def test_large_cluster_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    rows = [(i, PROSE.replace(f"and{i} ", f"other{i} ")) for i in range(40)]
    groups = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(20, 60)] + [(5, 9), (9, 5), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 20 for i in range(20, 61)} | {5: 5, 9: 5}


def test_quality(docs, texts):
    got = {r.doc_id: r for r in quality_rules.document_quality(docs).collect()}
    for key, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[key])[1:6] == expected, key
        assert got[key].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_quality_against_labels(spark):
    """Without having seen a label, the votes agree with nearly all of them."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    judged = quality_rules.judge_quality(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    judged = judged.select("doc_id", "kept")
    right = F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))
    shares = {r.quality: r.right for r in judged.join(labels, "doc_id").groupBy("quality").agg(right.alias("right")).collect()}
    assert shares[0] > 0.95 and shares[1] > 0.99


def test_benchmark_leaks_in_another_order(spark):
    item = " ".join(f"fact{i}" for i in range(40))
    words = item.split()
    moved = " ".join([*words[20:], "then", *words[:20]])
    rows = [(1, f"so {item.upper()} ends"), (2, moved), (3, " ".join(words[:10])), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.coverage, len(r.runs)) for r in benchmark_leaks.leaked_items(docs, bench).collect()}
    assert got == {1: (7, 1.0, 1), 2: (7, 1.0, 2)}
    assert benchmark_leaks.drop_leaking(docs, bench).count() == 3
    assert benchmark_leaks.leaked_items(docs, bench.limit(0)).count() == 0


def test_page_rules_and_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    rows = [
        (1, "http://a.net/x", link.format("https://m.com/de/1")),  # alias of a blocked page
        (2, "HTTPS://WWW.Example.ORG/es/1?q#f", None),
        (3, "http://b.org/y", link.format("http://a.net/x")),  # allowed by a rule although its alias is blocked
        (4, "http://example.org/en/2", ""),
        (5, None, None),
        (6, "no address", "<link rel=canonical href=/x>"),
        (7, "http://c.net/", '<meta http-equiv="refresh" content="0; url=http://a.net/x#top">'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.page_verdicts(pages).collect()}
    assert got == {
        1: ("a.net", "/x", None, "block"),
        2: ("www.example.org", "/es/1", "example.org/es/", "block"),
        3: ("b.org", "/y", "org/", "allow"),
        4: ("example.org", "/en/2", "org/", "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("c.net", "/", None, "block"),
    }


def test_token_counts(docs, texts):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, file).collect()}
    assert got == {key: len(tokenizer.encode(text, add_special_tokens=False).ids) for key, text in texts.items()}


def test_pieces(docs, texts):
    import sentencepiece

    file = tokenizer_file("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in piece_codec.with_pieces(docs, file).collect():
        ids = [*processor.encode(texts[row.doc_id]), processor.eos_id()]
        assert (row.ids, row.decoded) == (ids, processor.decode(ids))


def test_token_shards(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    file, path = tokenizer_file("word_bpe_49k.json"), f"{scratch}/shards"
    token_shards.write_token_shards(docs, path, file, end_id=2)
    tokenizer, start = Tokenizer.from_file(file), 0
    places = token_shards.find_documents(spark, path, docs.select("doc_id").union(spark.range(900, 950)))
    stored = token_shards.read_token_shards(spark, path).join(token_shards.block_starts(spark, path), ["shard", "block"])
    rows = {r.doc_id: r for r in places.join(stored.drop("length"), ["shard", "block", "first"]).collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        row = rows[key]
        assert (row.base + row.first, row.length, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    sizes, bits = perfect_hash.build(keys)
    assert sorted(perfect_hash.slots(keys, sizes, bits)) == list(range(len(keys)))


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json")]
    for result in (
        word_passages.document_passage_digests(none),
        byte_passages.document_string_digests(none),
        line_runs.documents_without_repeated_runs(none),
        near_copies.document_groups(none),
        quality_rules.document_quality(none),
        token_counts.document_token_counts(none, files[0]),
        piece_codec.document_piece_digests(none, files[1]),
        token_shards.document_token_checksums(none, files[2]),
        url_rules.page_verdicts(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
