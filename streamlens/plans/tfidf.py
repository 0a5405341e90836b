"""Important words of the page topic ``page_records`` by TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import tumbling_start
from streamlens.operators import tfidf as tf
from streamlens.operators.pages import ordered_join
from streamlens.sources.tables import RECORD_ID, read_table

# A fixed corpus size N, used instead of counting pages, so scores stay comparable across windows.
FIXED_N = 347
WINDOW = "30 seconds"
TOP_PAGES = 400


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Documents are repartitioned by their key straight away, so no spreading first.
    return read_table(spark, tables_dir, "page_records", spread_narrow=False)


def page_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per page key: record values joined by spaces in arrival order."""
    recs = _pages(spark, tables_dir).where(F.col("key").isNotNull())
    once = recs.select("key", *RECORD_ID, "ts", F.coalesce("value", F.lit("")).alias("value")).repartition("key")
    once = once.dropDuplicates(["key", *RECORD_ID])
    return once.groupBy(F.col("key").alias("doc_id")).agg(
        ordered_join(F.col("value"), F.struct("ts", "partition", "offset"), " ").alias("text"),
        F.count(F.lit(1)).alias("n_records"),
    )


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (page, term) score with N counted over the page table."""
    return tf.tfidf(tf.record_documents(_pages(spark, tables_dir)))


def tfidf_scores_fixed_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (page, term) score with N fixed at 347."""
    return tf.tfidf(tf.record_documents(_pages(spark, tables_dir)), n_docs=FIXED_N)


def term_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency of every term."""
    docs = tf.record_documents(_pages(spark, tables_dir))
    n = tf.count_documents(docs, ["doc_id"])
    dfs = tf.document_frequency(tf.term_frequency(docs, ["doc_id"]))
    return dfs.select("term", "df", F.log10(F.lit(float(n)) / F.col("df")).alias("idf"))


def top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 highest pairs, those above 3, listed by numeric page."""
    return tf.top_scores(tfidf_scores(spark, tables_dir), k=2000, min_score=3.0)


def best_term_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single best term of every page with any term."""
    return tf.best_terms(tfidf_scores(spark, tables_dir), ["doc_id"])


def rank_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 400 pages by their best score."""
    top = tf.top_documents(best_term_per_page(spark, tables_dir), ["doc_id"], TOP_PAGES)
    return top.select("rank", "doc_id", "term", "tfidf")


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page the five pages most like it in wording."""
    docs = tf.record_documents(_pages(spark, tables_dir))
    n = tf.count_documents(docs, ["doc_id"])
    return tf.related_documents(tf.tfidf(docs, n_docs=n), n)


def window_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records (not distinct pages) per 30-second window."""
    recs = _pages(spark, tables_dir)
    per_record = recs.select(*RECORD_ID, tumbling_start(F.col("ts"), WINDOW).alias("window_start"))
    once = per_record.groupBy(*RECORD_ID).agg(F.max("window_start").alias("window_start"))
    return once.groupBy("window_start").agg(F.count(F.lit(1)).alias("count"))


def windowed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(window_start, doc_id, text)``: page records in 30-second windows of record time."""
    recs = _pages(spark, tables_dir).withColumn("window_start", tumbling_start(F.col("ts"), WINDOW))
    return tf.record_documents(recs, by=["window_start"])


def windowed_tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window scores of every (page, term) with N fixed at 347."""
    return tf.tfidf(windowed_documents(spark, tables_dir), n_docs=FIXED_N, by=["window_start"])


def _windowed_top(scores: DataFrame) -> DataFrame:
    best = tf.best_terms(scores, ["window_start", "doc_id"])
    ranked = tf.rank_within(best, ["window_start"], ["doc_id"], TOP_PAGES)
    return ranked.select("window_start", "doc_id", "term", "tfidf", "rank")


def important_words_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, each page's best term with N fixed at 347, top 400 pages."""
    return _windowed_top(windowed_tfidf_scores(spark, tables_dir))


def important_words_stream_counted_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, each page's best term with N counted per window, top 400 pages."""
    return _windowed_top(tf.tfidf(windowed_documents(spark, tables_dir), by=["window_start"]))


# Reference SQL (DuckDB).  Terms are runs of characters other than Unicode white space.
WHITESPACE_TERM_SQL = "'[^\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{85}\\p{Z}]+'"
_DOCS_SQL = """
SELECT key AS doc_id, coalesce(value, '') AS text
FROM (SELECT DISTINCT partition, "offset", key, value FROM page_records WHERE key IS NOT NULL)
"""
_SCORES_SQL = f"""
WITH d AS ({_DOCS_SQL}),
n AS (SELECT count(DISTINCT doc_id) AS n FROM d),
tf AS (SELECT doc_id, term, count(*) AS tf
       FROM (SELECT doc_id, unnest(regexp_extract_all(text, {WHITESPACE_TERM_SQL})) AS term FROM d)
       GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT doc_id, term, tf, log10(@N@ / df) AS idf, tf * log10(@N@ / df) AS tfidf
FROM tf JOIN df USING (term), n
"""
TFIDF_SCORES_SQL = _SCORES_SQL.replace("@N@", "n.n")
TFIDF_SCORES_FIXED_N_SQL = _SCORES_SQL.replace("@N@", "347.0")

TERM_IDF_SQL = f"SELECT DISTINCT term, count(*) OVER (PARTITION BY term) AS df, idf FROM ({TFIDF_SCORES_SQL})"

BEST_TERM_PER_PAGE_SQL = f"""
SELECT doc_id, term, tfidf FROM ({TFIDF_SCORES_SQL})
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, term) = 1
"""

RANK_PAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY round(tfidf, 9) DESC, doc_id) AS rank, doc_id, term, tfidf
FROM ({BEST_TERM_PER_PAGE_SQL}) ORDER BY rank LIMIT 400
"""

TOP_SCORES_SQL = f"""
SELECT doc_id, CASE WHEN regexp_full_match(trim(doc_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(doc_id) AS BIGINT) END AS page,
       term, tfidf
FROM (SELECT * FROM ({TFIDF_SCORES_SQL}) ORDER BY round(tfidf, 9) DESC, doc_id, term LIMIT 2000)
WHERE tfidf > 3
"""

PAGE_DOCUMENTS_SQL = """
SELECT key AS doc_id, string_agg(coalesce(value, ''), ' ' ORDER BY ts, partition, "offset") AS text,
       count(*) AS n_records
FROM (SELECT DISTINCT partition, "offset", ts, key, value FROM page_records WHERE key IS NOT NULL)
GROUP BY key
"""

WINDOW_RECORD_COUNTS_SQL = """
SELECT make_timestamp(epoch_us(ts) // 30000000 * 30000000) AS window_start, count(*) AS count
FROM (SELECT DISTINCT partition, "offset", ts FROM page_records) GROUP BY ALL
"""

_WINDOWED_SCORES_SQL = f"""
WITH d AS (SELECT epoch_us(ts) // 30000000 * 30000000 AS ws, key AS doc_id, coalesce(value, '') AS text
           FROM (SELECT DISTINCT partition, "offset", ts, key, value FROM page_records WHERE key IS NOT NULL)),
n AS (SELECT ws, count(DISTINCT doc_id) AS n FROM d GROUP BY ws),
tf AS (SELECT ws, doc_id, term, count(*) AS tf
       FROM (SELECT ws, doc_id, unnest(regexp_extract_all(text, {WHITESPACE_TERM_SQL})) AS term FROM d)
       GROUP BY ALL),
df AS (SELECT ws, term, count(*) AS df FROM tf GROUP BY ws, term)
SELECT make_timestamp(ws) AS window_start, doc_id, term, tf, log10(@N@ / df) AS idf, tf * log10(@N@ / df) AS tfidf
FROM tf JOIN df USING (ws, term) JOIN n USING (ws)
"""
WINDOWED_TFIDF_SCORES_SQL = _WINDOWED_SCORES_SQL.replace("@N@", "347.0")

_WINDOWED_TOP_SQL = """
SELECT window_start, doc_id, term, tfidf,
       row_number() OVER (PARTITION BY window_start ORDER BY round(tfidf, 9) DESC, doc_id) AS rank
FROM (SELECT * FROM (@SCORES@)
      QUALIFY row_number() OVER (PARTITION BY window_start, doc_id ORDER BY round(tfidf, 9) DESC, term) = 1)
QUALIFY rank <= 400
"""
IMPORTANT_WORDS_WINDOWED_SQL = _WINDOWED_TOP_SQL.replace("@SCORES@", WINDOWED_TFIDF_SCORES_SQL)
IMPORTANT_WORDS_STREAM_COUNTED_N_SQL = _WINDOWED_TOP_SQL.replace("@SCORES@", _WINDOWED_SCORES_SQL.replace("@N@", "n.n"))
