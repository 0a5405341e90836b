"""Book preparation and important words over ``book_lines`` and ``stop_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import pages as pg
from streamlens.operators import tfidf as tf
from streamlens.operators.scan import global_row_number
from streamlens.sources.runs import RunFolder
from streamlens.sources.sinks import read_records, write_records
from streamlens.sources.tables import read_table, work_dir


def _book(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Book jobs partition lines by source (and line block) themselves.
    return read_table(spark, tables_dir, "book_lines", spread_narrow=False)


def stop_word_list(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stop words, a small fixed list."""
    words = read_table(spark, tables_dir, "stop_words", spread_narrow=False).select("word").distinct()
    return sorted(r.word for r in words.collect() if r.word is not None)


def read_book_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file as one string, lines joined by line feeds without carriage returns."""
    return pg.whole_texts(_book(spark, tables_dir))


def publish_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as an unkeyed text record, written in file order and read back."""
    lines = pg.clean_lines(_book(spark, tables_dir))
    records = lines.select(
        "source_id", "line_no", F.lit(None).cast("binary").alias("key"), F.encode("line", "UTF-8").alias("value")
    )
    path = write_records(records, work_dir(spark, "book-lines"), order=["source_id", "line_no"])
    return read_records(spark, path)


def publish_paged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line keyed by the page its footer lines give it, written in line order."""
    paged = pg.assign_pages(_book(spark, tables_dir))
    records = paged.select("source_id", "line_no", F.col("page").cast("string").alias("key"), F.col("line").alias("value"))
    path = write_records(records, work_dir(spark, "paged-lines"), order=["source_id", "line_no"])
    return read_records(spark, path)


def page_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per footer-delimited page, keyed by page number, written and read back."""
    pages = pg.page_texts(pg.assign_pages(_book(spark, tables_dir)))
    records = pages.select("source_id", "page", F.col("page").cast("string").alias("key"), "text", "n_lines")
    path = write_records(records, work_dir(spark, "pages"), order=["source_id", "page"])
    return read_records(spark, path)


def split_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of each book cut at the delimiter, numbered from 2, the final piece dropped."""
    return pg.split_pages(_book(spark, tables_dir))


def clean_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source_id, page, value)``: every delimiter piece cleaned of case, punctuation and stop words."""
    pieces = pg.split_pages(_book(spark, tables_dir), drop_tail=False)
    return pieces.select("source_id", "page", pg.clean_text(F.col("text"), stop_word_list(spark, tables_dir)).alias("value"))


def clean_page_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned pages as records keyed by page number."""
    records = clean_pages(spark, tables_dir).select("source_id", "page", F.col("page").cast("string").alias("key"), "value")
    path = write_records(records, work_dir(spark, "clean-pages"), order=["source_id", "page"])
    return read_records(spark, path)


PAGE = ["source_id", "page"]


def _page_terms(spark: SparkSession, tables_dir: str, parts: DataFrame, text: str) -> tuple[DataFrame, int]:
    """``(source_id, page, term, tf)`` without stop words, and the number of pages, empty ones included.

    ``parts`` are pieces of pages.  A piece without words leaves a row without a term, so one
    written table, made in one pass over the lines, gives both.
    """
    words = pg.clean_words(F.col(text), stop_word_list(spark, tables_dir))
    words = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(None).cast("string")))
    counts = RunFolder(spark, "page-terms").write(tf.term_frequency(parts, PAGE, terms=words), "terms")
    return counts.where("term is not null"), counts.select(*PAGE).distinct().count()


def important_words_by_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delimiter piece's best cleaned word by TF-IDF."""
    segments = pg.delimiter_segments(_book(spark, tables_dir)).where(~F.col("is_last"))
    terms, n = _page_terms(spark, tables_dir, segments, "segment")
    return tf.best_terms(tf.score(terms, PAGE, n, materialize=False), PAGE)


def important_words_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each footer-delimited page's best cleaned word by TF-IDF, all pages ranked by it."""
    terms, n = _page_terms(spark, tables_dir, pg.assign_pages(_book(spark, tables_dir)), "line")
    best = tf.best_terms(tf.score(terms, PAGE, n, materialize=False), PAGE)
    return global_row_number(best, [tf.rounded().desc(), F.col("source_id"), F.col("page")], "rank")


def book_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The back-of-the-book index of each book: its pages' most characteristic words and where they occur.

    ``pages`` lists every page of the book with the word, ``main_page`` the one that has it most often.
    """
    terms, n = _page_terms(spark, tables_dir, pg.assign_pages(_book(spark, tables_dir)), "line")
    best = tf.best_terms(tf.score(terms, PAGE, n, materialize=False), PAGE)
    entries = terms.join(best.select("source_id", "term").distinct(), ["source_id", "term"], "left_semi")
    return entries.groupBy("source_id", "term").agg(
        F.sort_array(F.collect_list("page")).alias("pages"),
        F.max_by("page", F.struct("tf", -F.col("page"))).alias("main_page"),
    )


# Reference SQL (DuckDB), built on whole book strings.
_CLEAN_LINES_SQL = "SELECT source_id, line_no, regexp_replace(line, '\\r$', '') AS line FROM book_lines"

READ_BOOK_TEXT_SQL = f"""
SELECT source_id, string_agg(line, chr(10) ORDER BY line_no) AS text, count(*) AS n_lines
FROM ({_CLEAN_LINES_SQL}) GROUP BY source_id
"""

PUBLISH_BOOK_LINES_SQL = f"SELECT source_id, line_no, NULL::BLOB AS key, encode(line) AS value FROM ({_CLEAN_LINES_SQL})"

_PAGED_LINES_SQL = f"""
SELECT source_id, line_no, line,
       coalesce(last_value(footer IGNORE NULLS) OVER (PARTITION BY source_id ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS page
FROM (SELECT *, CASE WHEN contains(line, '|') THEN TRY_CAST(list_last(list_filter(
             regexp_extract_all(line, '[^\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{{85}}\\p{{Z}}]+'),
             lambda t: regexp_full_match(t, '[0-9]+'))) AS BIGINT) + 1 END AS footer
      FROM ({_CLEAN_LINES_SQL}))
"""

PUBLISH_PAGED_LINES_SQL = f"SELECT source_id, line_no, page::VARCHAR AS key, line AS value FROM ({_PAGED_LINES_SQL})"

PAGE_PUBLISHER_SQL = f"""
SELECT source_id, page, page::VARCHAR AS key, string_agg(line, ' ' ORDER BY line_no) AS text, count(*) AS n_lines
FROM ({_PAGED_LINES_SQL}) GROUP BY source_id, page
"""

_PIECES_SQL = f"""
SELECT source_id, unnest(generate_series(2, len(parts) + 1)) AS page, unnest(parts) AS text, len(parts) + 1 AS last_page
FROM (SELECT source_id, str_split(string_agg(line, ' ' ORDER BY line_no), '|') AS parts
      FROM ({_CLEAN_LINES_SQL}) GROUP BY source_id)
"""

SPLIT_PAGES_SQL = f"SELECT source_id, page, text FROM ({_PIECES_SQL}) WHERE page < last_page"

CLEAN_PAGE_PUBLISHER_SQL = f"""
SELECT source_id, page, page::VARCHAR AS key,
       array_to_string(list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'),
                                   lambda w: NOT list_contains(sw.words, w)), ' ') AS value
FROM ({_PIECES_SQL}), (SELECT list(word) AS words FROM stop_words) sw
"""

_SCORES_SQL = """
WITH d AS ({docs}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT source_id, page FROM d)),
t AS (SELECT source_id, page, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) AS term FROM d),
tf AS (SELECT source_id, page, term, count(*) AS tf FROM t
       WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (SELECT source_id, page, term, tf * log10(n.n / df) AS tfidf FROM tf JOIN df USING (term), n),
best AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY source_id, page ORDER BY round(tfidf, 9) DESC, term) = 1)
"""
_BEST_SQL = _SCORES_SQL + "SELECT source_id, page, term, tfidf FROM best"

IMPORTANT_WORDS_BY_DELIMITER_SQL = _BEST_SQL.format(docs=SPLIT_PAGES_SQL)

IMPORTANT_WORDS_BATCH_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(tfidf, 9) DESC, source_id, page) AS rank
FROM ({_BEST_SQL.format(docs=f"SELECT source_id, page, line AS text FROM ({_PAGED_LINES_SQL})")})
"""

BOOK_INDEX_SQL = f"""
{_SCORES_SQL.format(docs=f"SELECT source_id, page, line AS text FROM ({_PAGED_LINES_SQL})")}
SELECT source_id, term, list(page ORDER BY page) AS pages, first(page ORDER BY tf DESC, page) AS main_page
FROM tf SEMI JOIN best USING (source_id, term) GROUP BY source_id, term
"""

IMPORTANT_WORDS_PUBLISHED_BOOKS_SQL = f"""
WITH tf AS (SELECT source_id, page, term, count(*) AS tf
            FROM (SELECT source_id, page, unnest(string_split(value, ' ')) AS term FROM ({CLEAN_PAGE_PUBLISHER_SQL}))
            WHERE term <> '' GROUP BY ALL),
scored AS (SELECT source_id, page, term, tf * log10(347 / count(*) OVER (PARTITION BY source_id, term)) AS tfidf FROM tf),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY source_id, page ORDER BY round(tfidf, 9) DESC, term) = 1)
SELECT source_id, page, term, tfidf, row_number() OVER (PARTITION BY source_id ORDER BY round(tfidf, 9) DESC, page) AS rank
FROM best QUALIFY rank <= 400
"""
