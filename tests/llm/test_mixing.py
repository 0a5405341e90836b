"""Source mixing against a direct calculation of the targets, with hot, tiny, empty and missing sources."""

from __future__ import annotations

import random
import re

from streamlens.llm import mixing


def direct_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = left / sum(weight[n] for n in free)
        full = {n for n in free if share * weight[n] > 3 * sizes[n]}
        if not full:
            return target | {n: share * weight[n] for n in free}
        for n in full:
            target[n] = 3 * sizes[n]
            left -= target[n]
        free -= full
    return target


def made_up_rows() -> list[tuple]:
    """Made-up texts: one source holds most rows, one has a single long text, one no words."""
    draw = random.Random(3)
    rows = []
    for i in range(900):
        source = "hot" if i % 3 else draw.choice(["a", "b", "é", "\U0001f600", None])
        rows.append((i, source, " \n".join(["w w"] * draw.randint(0, 60)), "x"))
    rows += [(1000, "long", "word " * 30_000, "x"), (1001, "none", None, "x"), (1002, "none", " \t ", "x"), (1003, None, "", None)]
    return rows + [rows[1], (None, "a", "no id", "x"), (None, "a", "none either", "x")]


SCHEMA = "doc_id long, source string, text string, `taken` string"


def test_each_source_takes_its_target(spark):
    rows = made_up_rows()
    got = mixing.mix_sources(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(mixing.WORD, text or ""))
    targets = direct_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for row in got:
        assert row.source_size == sizes[row.source] and abs(row.target - targets[row.source]) < 1e-6 * (1 + row.target)
        assert 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 2, source  # rows that share an id may lose a word each to rounding


def test_reruns_agree_and_texts_hold_the_words_taken(spark):
    rows = [row for row in made_up_rows()[:-3] if row[0] is not None]
    documents = spark.createDataFrame(rows, SCHEMA)
    first, second = (mixing.mix_sources(spark, frame) for frame in (documents, documents.repartition(5)))
    taken = {row.doc_id: row.taken for row in first.collect()}
    assert taken == {row.doc_id: row.taken for row in second.collect()}
    words: dict[int, int] = {}
    for row in mixing.mixed_texts(documents, first).collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(re.findall(mixing.WORD, row.text))
    assert words == {doc: n for doc, n in taken.items() if n}


def test_a_larger_budget_takes_all_that_a_smaller_one_does(spark):
    sized = spark.range(500).selectExpr("id as doc_id", "'s' as source", "id % 7 as size")
    total = sum(i % 7 for i in range(500))
    taken = []
    for part in (0.2, 0.55, 1.3):
        targets = spark.createDataFrame([("s", total, part * total)], "source string, source_size long, target double")
        taken.append({row.doc_id: row.taken for row in mixing.take_words(spark, sized, targets).collect()})
    assert all(a[doc] <= b[doc] for a, b in zip(taken, taken[1:]) for doc in a)


def test_an_empty_table(spark):
    assert mixing.mix_sources(spark, spark.createDataFrame([], SCHEMA)).collect() == []
