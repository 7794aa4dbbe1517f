"""The file-by-file stream: name-ordered batches, restart from the checkpoint, and the CSV job."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from recallspark.streaming.by_file import retrieve_by_file

DIM = 64


def vec_line(ident, rng):
    return ",".join([ident] + [f"{v:.6f}" for v in rng.normal(size=DIM)])


def make_export(root, rng, names, clubs=40):
    os.makedirs(f"{root}/players", exist_ok=True)
    os.makedirs(f"{root}/clubs", exist_ok=True)
    with open(f"{root}/clubs/part-00000.csv", "w") as fh:
        fh.write("\n".join(vec_line(str(4000 + i), rng) for i in range(clubs)) + "\n")
    for n, name in enumerate(names):
        add_player_file(root, name, rng, start=100 * (n + 1), when=2_000_000_000 - n * 1000)


def add_player_file(root, name, rng, start, when):
    path = f"{root}/players/{name}"
    lines = [vec_line(f"00{start + i}", rng) for i in range(5)] + ["", "bad,line", vec_line(f"{start}.0", rng)]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    # Later names get older times, so arrival order is the reverse of name order.
    os.utime(path, (when, when))


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_follow_names_and_restart_processes_only_new_files(spark, scratch):
    rng = np.random.default_rng(5)
    root, out, ck = f"{scratch}/export", f"{scratch}/out", f"{scratch}/ck"
    make_export(root, rng, ["part-00000.csv", "part-00001.csv"])
    first = retrieve_by_file(spark, root, out, ck, nlist=4, nprobe=2, k=10)
    assert first.batches == {"part-00000.csv": 1, "part-00001.csv": 2}
    add_player_file(root, "part-00002.csv", rng, start=900, when=1_000_000_000)
    second = retrieve_by_file(spark, root, out, ck, nlist=4, nprobe=2, k=10)
    assert second.batches["part-00002.csv"] == 3
    rows = second.neighbors
    counts = {r["batch"]: r["count"] for r in rows.groupBy("batch").count().collect()}
    # Six valid player lines per file (the "start.0" spelling included), ten neighbours each.
    assert counts == {1: 60, 2: 60, 3: 60}
    assert rows.where(F.col("roleid").startswith("0")).count() == 0
    # One uninterrupted run over all three files gives the same rows.
    fresh = retrieve_by_file(spark, root, f"{scratch}/out2", f"{scratch}/ck2", nlist=4, nprobe=2, k=10)
    assert result(fresh.neighbors) == result(rows)
    # A small file gives a single output file.
    assert [len([n for n in os.listdir(f"{out}/batch={b}") if n.startswith("part-")]) for b in (1, 2, 3)] == [1, 1, 1]
    # The faulty lines were set aside per batch.
    quarantine = spark.read.parquet(first.quarantine_path)
    assert sorted(r["reason"] for r in quarantine.where("batch = 1").collect()) == ["field_count"]
    assert [r["line_no"] for r in quarantine.collect()] == [7, 7, 7]


def test_small_files_are_taken_together_and_stay_apart_in_the_output(spark, scratch):
    rng = np.random.default_rng(7)
    root, names = f"{scratch}/export", [f"part-{n:05d}.csv" for n in range(4)]
    make_export(root, rng, names)
    runs = []
    for run, size in (("together", 1 << 20), ("alone", 1)):
        out, ck = f"{scratch}/{run}", f"{scratch}/{run}-ck"
        found = retrieve_by_file(spark, root, out, ck, nlist=4, nprobe=2, k=10, bytes_at_once=size)
        assert found.batches == {name: n + 1 for n, name in enumerate(names)}
        assert sorted(name for name in os.listdir(out) if name.startswith("batch=")) == [f"batch={n + 1}" for n in range(4)]
        rounds = [name for name in os.listdir(f"{ck}/stream/commits") if name.isdigit()]
        assert len(rounds) == (1 if run == "together" else 4)
        runs.append(result(found.neighbors))
    assert runs[0] == runs[1] and len(runs[0]) == 4 * 60
