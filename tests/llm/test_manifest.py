"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest

from streamlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, `leaf` string, `a.b` int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings on the way up."""
    siblings: list[list[str]] = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    row = leaves
    while len(row) > 1:
        runs = [range(i, min(i + 8, len(row))) for i in range(0, len(row), 8)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    siblings[i] += [row[other] for other in run if other != own]
        below = [[i for own in run for i in below[own]] for run in runs]
        row = [digest(*(row[own] for own in run)) for run in runs]
    return row[0], siblings


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_a_plain_tree(spark, height):
    rows = []
    for i in range(150):
        lang = [None, "de", "en", "é", "z"][0 if i == 3 else 1 + (i % 7 > 0) + (i % 50 == 9) + (i % 75 == 0)]
        text = [None, "", "AbÉ " * (i % 9), "x" * 100_000][min(i % 20, 2) if i != 77 else 3]
        rows.append((1000 - i, "s" if i % 3 else None, lang, i if i % 4 else None, text, text.lower() if text and i % 5 == 0 else text, "x", i))
    rows.append(rows[9])  # a repeated row
    got = {r.doc_id: r for r in manifest.check_documents(spark, spark.createDataFrame(rows, SCHEMA), "received", height).collect()}

    by_lang: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(*row[:5]) for row in by_lang[lang]]) for lang in langs}
    root, top = tree([trees[lang][0] for lang in langs])
    for lang, above in zip(langs, top):
        for row, below in zip(by_lang[lang], trees[lang][1]):
            own = got[row[0]]
            assert (own.leaf, own.subroot, own.root) == (leaf(*row[:5]), trees[lang][0], root)
            if row[0] != 1000 - 9:  # equal rows have different places, and so different proofs
                assert own.proof_sha256 == digest(*below, *above)
            assert own.verified == (own.folded_root == root) == (row[4] == row[5])


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(1, None, None, None, None, None, "", 0)], SCHEMA)
    only = manifest.check_documents(spark, rows).first()
    assert only.root == only.subroot == only.leaf == only.folded_root == leaf(1, None, None, None, None)
    assert only.proof_sha256 == digest()
    assert manifest.check_documents(spark, rows.where("false")).collect() == []


def test_subtree_places_are_a_permutation_with_the_root_first():
    places = manifest.node_places(4)
    assert sorted(p for level in places for p in level) == list(range(1 + 8 + 64 + 512))
    assert places[0][0] == 0 and list(places[1]) == list(range(1, 9))
    assert list(places[3][:8]) == list(range(10, 18))  # below the first lower part's root
