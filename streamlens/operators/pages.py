"""Books as ordered lines: whole texts, pages from footer lines, pages cut at a delimiter.

A book is a table of ``(source_id, line_no, line)``.  Lines may keep a trailing carriage
return, which is removed first.

Two ways to find pages:

* Footer lines (``assign_pages``): a line holding the marker and a number ends a page; the
  last all-digit token ``n`` starts page ``n + 1`` on that line.  The current page is carried
  forward line by line with a blocked scan, so one huge book is still scanned by many tasks.
* A literal delimiter (``delimiter_segments``): the book's lines, joined by spaces, are cut
  at every delimiter.  Instead of building the book as one string, each line is cut into
  segments and the number of delimiters before the line (a running sum) tells which piece
  each segment belongs to; a piece is the space-joined segments of consecutive lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import NON_WHITESPACE, word_tokens
from streamlens.operators.scan import blocked_scan

FIRST_PAGE = 2
MARKER = "|"
BLOCK_LINES = 100_000


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def clean_lines(book: DataFrame) -> DataFrame:
    """``(source_id, line_no, line)`` with trailing carriage returns removed."""
    return book.select("source_id", "line_no", strip_cr(F.col("line")).alias("line"))


def ordered_join(parts: Column, order: Column, sep: str) -> Column:
    """Aggregate: the ``parts`` of a group joined by ``sep`` in ``order``."""
    collected = F.array_sort(F.collect_list(F.struct(order.alias("o"), parts.alias("p"))))
    return F.array_join(F.transform(collected, lambda x: x["p"]), sep)


def whole_texts(book: DataFrame) -> DataFrame:
    """``(source_id, text, n_lines)``: each file as one string joined by line feeds, blank lines kept."""
    lines = clean_lines(book)
    return lines.groupBy("source_id").agg(
        ordered_join(F.col("line"), F.col("line_no"), "\n").alias("text"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def footer_page(line: Column, marker: str = MARKER) -> Column:
    """``n + 1`` for a marker line whose last all-ASCII-digit token is ``n``, else null."""
    numbers = F.filter(F.regexp_extract_all(line, F.lit(NON_WHITESPACE), 0), lambda t: t.rlike(r"^[0-9]+$"))
    last = F.element_at(numbers, -1).try_cast("long")
    return F.when(line.contains(marker) & (F.size(numbers) > 0), F.try_add(last, F.lit(1)))


def assign_pages(book: DataFrame, marker: str = MARKER, first_page: int = FIRST_PAGE, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(source_id, line_no, line, page)``: the page of every line, read from footer lines."""
    lines = clean_lines(book).withColumn("_footer", footer_page(F.col("line"), marker))
    lines = lines.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    scanned = blocked_scan(
        lines, keys=["source_id"], block="_block", order=["line_no"], value="_footer", out="_page", how="last"
    )
    return scanned.select("source_id", "line_no", "line", F.coalesce("_page", F.lit(first_page)).cast("long").alias("page"))


def page_texts(paged: DataFrame, sep: str = " ") -> DataFrame:
    """``(source_id, page, text, n_lines)``: each page's lines joined in order; equal page numbers merge."""
    return paged.groupBy("source_id", "page").agg(
        ordered_join(F.col("line"), F.col("line_no"), sep).alias("text"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def delimiter_segments(
    book: DataFrame,
    delimiter: str = MARKER,
    first_page: int = FIRST_PAGE,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """``(source_id, line_no, page, segment, is_last)``: every line cut at the delimiter.

    ``page`` numbers the pieces of the space-joined book from ``first_page``; ``is_last``
    marks segments of each book's final piece (the text after its last delimiter).
    """
    pattern = re.escape(delimiter)
    lines = clean_lines(book).withColumn("_cuts", F.split(F.col("line"), pattern, -1))
    lines = lines.withColumn("_n", (F.size("_cuts") - 1).cast("long")).withColumn(
        "_block", F.floor(F.col("line_no") / F.lit(block_lines))
    )
    scanned = blocked_scan(
        lines, keys=["source_id"], block="_block", order=["line_no"], value="_n", out="_before", how="sum",
        include_current=False,
    )
    totals = lines.groupBy("source_id").agg(F.sum("_n").alias("_total"))
    segs = scanned.join(totals, "source_id").select(
        "source_id",
        "line_no",
        "_before",
        "_total",
        F.posexplode("_cuts").alias("_i", "segment"),
    )
    return segs.select(
        "source_id",
        "line_no",
        (F.lit(first_page) + F.col("_before") + F.col("_i")).cast("long").alias("page"),
        "segment",
        ((F.col("_before") + F.col("_i")) == F.col("_total")).alias("is_last"),
    )


def split_pages(book: DataFrame, delimiter: str = MARKER, first_page: int = FIRST_PAGE, drop_tail: bool = True) -> DataFrame:
    """``(source_id, page, text)``: the pieces of each book cut at ``delimiter``, numbered from ``first_page``.

    With ``drop_tail`` the final piece of each book is dropped, so a book without the
    delimiter yields nothing.  Pieces are not trimmed and empty pieces are kept.
    """
    segs = delimiter_segments(book, delimiter, first_page)
    if drop_tail:
        segs = segs.where(~F.col("is_last"))
    return segs.groupBy("source_id", "page").agg(ordered_join(F.col("segment"), F.col("line_no"), " ").alias("text"))


def clean_words(text: Column, stop_words: list[str]) -> Column:
    """Lower-cased word tokens of ``text`` without the stop words, order and repeats kept."""
    words = word_tokens(text, lower=True)
    if not stop_words:
        return words
    return F.filter(words, lambda t: ~t.isin(stop_words))


def clean_text(text: Column, stop_words: list[str]) -> Column:
    """``clean_words`` joined by single spaces."""
    return F.array_join(clean_words(text, stop_words), " ")
