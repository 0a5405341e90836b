"""Tokenizers, text cleaning and page splitting on small hand-made inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamlens.functions.text import nonword_tokens, space_tokens, whitespace_tokens, word_tokens
from streamlens.operators import pages as pg


def _tokens(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


CASES = ["", "...", '"Harry!" said Ron.', "café naïve", "a_b 12"]


def test_nonword_follows_java_split(spark):
    assert _tokens(spark, nonword_tokens, CASES) == [
        [""], [], ["", "harry", "said", "ron"], ["caf", "na", "ve"], ["a_b", "12"],
    ]


def test_words_keep_unicode_letters(spark):
    got = _tokens(spark, lambda c: word_tokens(c, lower=True), CASES)
    assert got == [[], [], ["harry", "said", "ron"], ["café", "naïve"], ["a_b", "12"]]


def test_decomposed_accent_splits_a_word(spark):
    assert _tokens(spark, word_tokens, ["cafe\u0301 x"]) == [["cafe", "x"]]


def test_whitespace_keeps_punctuation(spark):
    got = _tokens(spark, whitespace_tokens, CASES + ["a b\tc  d　e"])
    assert got == [[], ["..."], ['"Harry!"', "said", "Ron."], ["café", "naïve"], ["a_b", "12"], ["a", "b", "c", "d", "e"]]


def test_space_keeps_empty_pieces(spark):
    assert _tokens(spark, space_tokens, ["", " a  b ", "x\ty"]) == [[""], ["", "a", "", "b", ""], ["x\ty"]]


def test_null_line_gives_null_array(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(F.size(nonword_tokens(F.col("t")))).first()[0] in (None, -1)


BOOK = [
    ("The owl flew.", 2),
    ("Page | 2 Title", 3),
    ("A cat sat.", 3),
    ("left | right", 3),
    ("Page | 9 3 Title", 4),
    ("The end.", 4),
]


def _book(spark, crlf=False):
    end = "\r" if crlf else ""
    return spark.createDataFrame([("b.txt", i, line + end) for i, (line, _) in enumerate(BOOK)], "source_id string, line_no long, line string")


def test_footer_lines_start_the_next_page(spark):
    for crlf in (False, True):
        paged = pg.assign_pages(_book(spark, crlf)).orderBy("line_no").collect()
        assert [r.page for r in paged] == [p for _, p in BOOK]
        assert all(not r.line.endswith("\r") for r in paged)


def test_footer_scan_is_the_same_with_tiny_blocks(spark):
    big = spark.createDataFrame(
        [("s", i, f"x | {i}" if i % 7 == 3 else "text") for i in range(60)], "source_id string, line_no long, line string"
    )
    a = {(r.line_no, r.page) for r in pg.assign_pages(big, block_lines=4).collect()}
    b = {(r.line_no, r.page) for r in pg.assign_pages(big, block_lines=1000).collect()}
    assert a == b


def test_page_texts_and_line_counts(spark):
    pages = {r.page: r for r in pg.page_texts(pg.assign_pages(_book(spark))).collect()}
    assert pages[3].text == "Page | 2 Title A cat sat. left | right"
    assert [pages[p].n_lines for p in (2, 3, 4)] == [1, 3, 2]


def test_delimiter_pages_then_cleaning(spark):
    pieces = pg.split_pages(_book(spark), drop_tail=False)
    cleaned = {r.page: r.c for r in pieces.select("page", pg.clean_text(F.col("text"), ["a", "the"]).alias("c")).collect()}
    assert cleaned == {2: "owl flew page", 3: "2 title cat sat left", 4: "right page", 5: "9 3 title end"}
    assert sorted(r.page for r in pg.split_pages(_book(spark)).collect()) == [2, 3, 4]


def test_delimiter_pieces_equal_a_split_of_the_whole_text(spark):
    lines = ["a|b", "", "c", "||d|", "e", "f|"]
    book = spark.createDataFrame([("s", i, l) for i, l in enumerate(lines)], "source_id string, line_no long, line string")
    whole = " ".join(lines).split("|")
    got = {r.page: r.text for r in pg.split_pages(book, drop_tail=False).collect()}
    assert got == {i + 2: t for i, t in enumerate(whole)}


def test_whole_text_normalises_line_ends(spark):
    row = pg.whole_texts(_book(spark, crlf=True)).first()
    assert row.text == "\n".join(line for line, _ in BOOK)
    assert row.n_lines == len(BOOK)
