"""The corpus pipeline on small made-up documents: what each stage takes out, and what stays."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def article(chance, sentences=12):
    """Plain made-up prose that no other article shares a sentence with."""
    common = "the and of to in is it that was for on with as this are from which have not by".split()
    names = ["".join(chance.choices("abcdefghilmnoprstuv", k=chance.randint(4, 9))) for _ in range(60)]
    lines = (" ".join(chance.choice(common if i % 2 else names) for i in range(chance.randint(8, 14))) for _ in range(sentences))
    return "\n".join(line.capitalize() + "." for line in lines)


def test_stages(spark, scratch):
    chance = random.Random(11)
    texts = [article(chance) for _ in range(60)]
    item = " ".join(article(chance, 4).split())
    first = texts[0].split("\n")
    texts[2] = texts[2].replace("\n", " ")  # one line, so that line dedup leaves its near copy whole
    odd = {
        "leak": texts[3] + " " + item,
        "copy": texts[1],
        "near copy": texts[2].replace(texts[2].split()[5], "another", 1),
        "lines": article(chance) + "\n" + "\n".join(first[2:9]),
        "junk": "$$$ ### buy buy buy buy buy buy " * 20,
        "empty": "",
        "null": None,
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate([*texts, *odd.values()])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    number = {name: 60 + i for i, name in enumerate(odd)}

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{i}")
        docs = spark.read.parquet(f"{scratch}/stage{i}")
        left.append({row.doc_id: row for row in docs.collect()})
        assert i == 4 or docs.columns == [field.split()[0] for field in COLUMNS.split(", ")]
    good, lines, distinct, clean, encoded = left
    assert number["junk"] not in good and len(good.keys() & range(60)) >= 58
    assert lines[number["lines"]].text == rows[number["lines"]][1].rsplit("\n", 7)[0]
    assert not {number["copy"], number["near copy"]} & distinct.keys()
    assert number["leak"] not in clean and clean.keys() <= distinct.keys() and len(clean.keys() & range(60)) >= 57
    assert encoded.keys() == clean.keys()
    assert {row.doc_id for row in corpus_pipeline.run(spark, scratch).collect()} == encoded.keys()


def test_no_documents(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, "some words")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).agg(F.count("*")).first()[0] == 0
