"""CSV export reading, faulty-line quarantine, exact line numbers, and the neighbour sinks."""

from __future__ import annotations

import gzip
import os
from recallspark.sources.vector_csv import quarantine_lines, read_vector_csv, select_part_files

DIM = 3


def line(ident, *coords):
    return ",".join([ident, *coords])


def write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


def export(root):
    good = line("1", "0.5", "1", "-2") + "\n"
    write(f"{root}/players/part-0", good)
    write(f"{root}/players/x-part-1.csv", line("007", "1e-3", " 2 ", "+3.") + "\n")
    write(f"{root}/players/part-2.gz", line("9007199254740993", ".5", "0", "0") + "\n", compress=True)
    # Files that are not read: hidden, marker, wrong name, nested.
    write(f"{root}/players/.part-0.crc", "junk\n")
    write(f"{root}/players/_SUCCESS", "")
    write(f"{root}/players/other.csv", good)
    write(f"{root}/players/sub/part-9", good)
    write(f"{root}/clubs/part-00000.csv", line("abc", "1", "2", "3") + "\r\n")


def test_only_part_files_directly_in_the_folders_are_read(spark, scratch):
    export(scratch)
    rows = read_vector_csv(spark, scratch, DIM).collect()
    got = sorted((r["folder"], r["path"], r["line_no"], r["id"]) for r in rows)
    assert got == [
        ("clubs", "clubs/part-00000.csv", 1, "abc"),
        ("players", "players/part-0", 1, "1"),
        ("players", "players/part-2.gz", 1, "9007199254740993"),
        ("players", "players/x-part-1.csv", 1, "007"),
    ]
    vectors = {r["id"]: r["vector"] for r in rows}
    assert vectors["007"] == [0.0010000000474974513, 2.0, 3.0]
    assert vectors["abc"] == [1.0, 2.0, 3.0]


def test_faulty_lines_get_the_first_reason_that_applies(spark, scratch):
    lines = [
        line("1", "1", "2", "3"),
        line("2", "1", "2"),
        line("3", "1", "2", "3", "4"),
        line(" ", "1", "2", "3"),
        line("5", "1", "", "3"),
        line("6", "NaN", "x", ""),
        line("7", "1", "-Infinity", "3"),
        line("8", "1", "inf", "x"),
        "roleid,v1,v2,v3",
        "",
        line("9", "1", "2", "3") + "\r",
        line("10", "1", "2 3", "4"),
    ]
    write(f"{scratch}/players/part-00001.csv", "\n".join(lines) + "\n")
    bad = {r["line_no"]: r["reason"] for r in quarantine_lines(spark, scratch, DIM).collect()}
    assert bad == {
        2: "field_count",
        3: "field_count",
        4: "empty_id",
        5: "empty_value",
        6: "empty_value",
        7: "not_finite",
        8: "not_finite",
        9: "not_a_number",
        12: "not_a_number",
    }
    good = sorted(r["line_no"] for r in read_vector_csv(spark, scratch, DIM).collect())
    assert good == [1, 11]


def test_numeric_player_ids_when_required(spark, scratch):
    write(f"{scratch}/players/part-0", "\n".join([line("npc_1", "1", "2", "3"), line("7.0", "1", "2", "3")]) + "\n")
    bad = quarantine_lines(spark, scratch, DIM, numeric_id_folders=("players",)).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(1, "bad_id")]


def test_line_numbers_are_exact_when_a_file_is_split(spark, scratch):
    n = 400
    text = "\n".join(line(str(i), "1", "2", "3") if i % 7 else "" for i in range(1, n + 1)) + "\n"
    write(f"{scratch}/players/part-0", text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_vector_csv(spark, scratch, DIM).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((r["line_no"], r["id"]) for r in rows)
    assert got == [(i, str(i)) for i in range(1, n + 1) if i % 7]


def test_select_part_files_numbers_by_name_not_time(spark):
    paths = spark.createDataFrame(
        [("players/part-b",), ("players/part-a",), ("players/.part-c",), ("players/sub/part-d",), ("clubs/part-z",)],
        "path string",
    )
    got = sorted((r["path"], r["file_order"]) for r in select_part_files(paths).collect())
    assert got == [("clubs/part-z", 1), ("players/part-a", 1), ("players/part-b", 2)]


def neighbours(spark, n):
    rows = [(str(i), str(100 + i), i % 100, i * 0.5) for i in range(n)]
    return spark.createDataFrame(rows, "roleid string, clubid string, ranking int, distance double")
