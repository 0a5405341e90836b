"""Spelling groups against all pairs of a small vocabulary."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from streamlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_counts() -> dict[str, int]:
    """Made-up words around a few stems, with accents, runs of one letter, ties and a very long word."""
    draw = random.Random(11)
    counts = {}
    for stem in ["banane", "tomate", "àéîõüÿ", "aaaaaa", "bookkeeper", "x" * 70, "日本語日本語", "\U0001f600abcdef"]:
        for _ in range(40):
            word = stem
            for _ in range(draw.randint(0, 3)):
                i = draw.randrange(len(word))
                word = word[:i] + draw.choice(["", draw.choice("aboé"), word[i] + draw.choice("ntoÿ")]) + word[i + 1 :]
            counts[word] = draw.choice([5, 5, 6, 25, 30, 150, 900, 5000])
    return counts | {"y" * 30_000: 9, "y" * 29_999: 90}


@pytest.fixture(params=[1 << 22, 64], ids=["roomy filters", "crowded filters"])
def most_blocks(request, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", request.param)


def test_forms_equal_all_pairs(spark, most_blocks):
    counts = made_up_counts()
    got = {row.word: row for row in spelling.spelling_forms(spark, spark.createDataFrame([*counts.items(), (None, 9), ("", 9)], "word string, n long")).collect()}
    assert got.keys() == counts.keys()
    near = {word: [other for other in counts if abs(len(other) - len(word)) <= 1 and one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    assert sum(f is not None for f in form.values()) > 50
    for word, row in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (counts[word], len(near[word]), form[word], counts.get(form[word]), root)


def test_words_of_texts(spark):
    texts = ["Éclair éclair ÉCLAIR x1abcdefg", None, "", "Zebras,zebras\nZEBRAS zebra", "a" * 50_000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = Counter(row.word for row in spelling.text_words(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect())
    lowered = [run.translate({c: c + 32 for c in range(65, 91)}) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    assert got == Counter(word for word in lowered if len(word) >= 6)


def test_an_empty_vocabulary(spark):
    assert spelling.spelling_forms(spark, spark.createDataFrame([], "word string, n long")).collect() == []
