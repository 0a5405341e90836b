"""Text files read whole and as numbered lines."""

from __future__ import annotations

import os

from streamlens.operators.pages import whole_texts
from streamlens.sources.files import read_source_lines, read_text_files, read_text_lines, write_text_files


def test_line_ends_and_blank_lines(spark, scratch):
    stored = {"a.txt": "one\r\n\r\ntwo\r\n", "b.txt": "\nlast without end", "c.txt": "", "d.txt": "\n", "é.txt": "x\n\n"}
    for name, text in stored.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    assert sorted(r.text for r in read_text_files(spark, scratch).collect() if r.text) == sorted(t for t in stored.values() if t)
    lines = read_text_lines(spark, scratch)
    found = {}
    for r in lines.orderBy("source_id", "line_no").collect():
        found.setdefault(r.source_id.rsplit("/", 1)[1][0], []).append((r.line_no, r.line))
    assert found.pop("a") == [(0, "one"), (1, ""), (2, "two")]
    assert found.pop("b") == [(0, ""), (1, "last without end")]
    assert found.pop("d") == [(0, "")]
    assert list(found.values()) == [[(0, "x"), (1, "")]]
    texts = {r.text for r in whole_texts(lines).collect()}
    assert texts == {"one\n\ntwo", "\nlast without end", "", "x\n"}


def test_a_large_file_is_numbered_across_its_splits(spark, scratch):
    stored = [f"{i} {'x' * (i % 90)}" for i in range(40_000)]
    for name, end in (("a.txt", "\n"), ("b.txt", "\r\n")):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(end.join(stored))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        lines = read_text_lines(spark, scratch)
        assert spark.read.text(scratch, lineSep="\n").rdd.getNumPartitions() > 20
        assert lines.count() == 2 * len(stored)
        assert lines.where("line_no <> cast(split(line, ' ')[0] as long) or line like '%\r'").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_written_files_give_the_sources_back(spark, scratch):
    rows = [("lib/a b=c.txt", i, line) for i, line in enumerate([" one ", "", "two\r", ""])] + [("007", 0, "é"), ("x%2Fy", 0, "")]
    path = write_text_files(spark.createDataFrame(rows, "source_id string, line_no long, line string"), os.path.join(scratch, "out"))
    got = sorted(map(tuple, read_source_lines(spark, path).collect()))
    assert got == sorted((source, i, line.rstrip("\r")) for source, i, line in rows)
    assert sorted(r.text for r in read_text_files(spark, f"{path}/*").collect()) == ["\n", " one \n\ntwo\r\n\n", "é\n"]
