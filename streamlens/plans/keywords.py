"""Keyword monitor and word counts over ``line_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.codecs import binary_window_key, long_to_bytes
from streamlens.operators import keywords as kw
from streamlens.operators.topwords import frequent_terms
from streamlens.sources.sinks import read_records, write_records
from streamlens.sources.tables import read_table, work_dir

KEYWORD = "harry"
WINDOW = "5 seconds"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_records")


def keyword_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens containing the keyword, and all others, per 5-second window; late records count."""
    return kw.keyword_window_counts(_lines(spark, tables_dir), KEYWORD, WINDOW)


def keyword_window_counts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens equal to the keyword, and all other non-empty tokens, per 5-second window."""
    return kw.keyword_window_counts(_lines(spark, tables_dir), KEYWORD, WINDOW, match="exact", keep_empty=False)


def keyword_window_counts_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of ``keyword_window_counts`` for each topic partition, to see how evenly they advance."""
    return kw.keyword_window_counts(_lines(spark, tables_dir), KEYWORD, WINDOW, by=["partition"])


def label_keyword_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nonword token labelled as the keyword when equal to it, else as the catch-all."""
    toks = kw.tokenize(_lines(spark, tables_dir), "nonword")
    return kw.label_keyword(toks, KEYWORD, match="exact")


def filter_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the nonword tokens that contain the keyword, with their position in the line."""
    with_keyword = read_table(spark, tables_dir, "line_records").where(F.lower("value").contains(KEYWORD))
    return kw.filter_keyword(kw.tokenize(with_keyword, "nonword"), KEYWORD)


def count_keyword_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive count of the word ``Harry`` in every line."""
    return kw.count_keyword_per_line(_lines(spark, tables_dir), "Harry")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode word tokens of every line, case kept."""
    return kw.tokenize(_lines(spark, tables_dir), "words")


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every line cut at single spaces, empty pieces kept."""
    return kw.tokenize(_lines(spark, tables_dir), "space")


def word_count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every nonword token over the whole stream."""
    return kw.word_count(_lines(spark, tables_dir))


def word_count_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every nonword token per 5-second window."""
    return kw.word_count(_lines(spark, tables_dir), size=WINDOW)


def late_line_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a final-results monitor ignores because their window had closed; also written aside."""
    late = kw.late_records(_lines(spark, tables_dir), WINDOW)
    path = write_records(late, work_dir(spark, "late_line_records"))
    return read_records(spark, path)


def keyword_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword's count per closed window of the final-results monitor, 0 where absent."""
    counts = kw.final_keyword_window_counts(_lines(spark, tables_dir), KEYWORD, WINDOW)
    return kw.keyword_series(counts, KEYWORD)


def export_keyword_counts_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword window counts as binary records, written to a folder and read back."""
    counts = kw.keyword_window_counts(_lines(spark, tables_dir), KEYWORD, WINDOW)
    records = counts.select(
        binary_window_key(F.col("label"), F.col("window_start")).alias("key"),
        long_to_bytes(F.col("count")).alias("value"),
    )
    path = write_records(records, work_dir(spark, "keyword-window-counts"))
    return read_records(spark, path)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent non-empty nonword tokens, counted with bounded-memory summaries."""
    toks = kw.tokenize(_lines(spark, tables_dir), "nonword").where(F.col("term") != F.lit(""))
    return frequent_terms(toks, k=100)


# Reference SQL (DuckDB) over the tables registered as views under their names.  Tokens
# follow Java's regex split: a leading separator gives a leading empty token, trailing
# empty pieces are dropped, an empty line is one empty token.
_DISTINCT_LINES_SQL = 'SELECT DISTINCT partition, "offset", ts, value FROM line_records'
_SPLIT_SQL = "string_split_regex(lower(value), '[^a-z0-9_]+')"
NONWORD_TOKENS_SQL = f"""CASE WHEN lower(value) = '' THEN ['']
  WHEN regexp_full_match(lower(value), '[^a-z0-9_]+') THEN []::VARCHAR[]
  WHEN list_last({_SPLIT_SQL}) = '' THEN list_slice({_SPLIT_SQL}, 1, -2)
  ELSE {_SPLIT_SQL} END"""
_WINDOW_US_SQL = "(epoch_us(ts) // 5000000 * 5000000)"

KEYWORD_WINDOW_COUNTS_SQL = f"""
WITH r AS ({_DISTINCT_LINES_SQL}),
t AS (SELECT {_WINDOW_US_SQL} AS ws, unnest({NONWORD_TOKENS_SQL}) AS term FROM r)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CASE WHEN contains(term, 'harry') THEN 'harry' ELSE 'temp' END AS label, count(*) AS count
FROM t GROUP BY ALL
"""

KEYWORD_WINDOW_COUNTS_BY_PARTITION_SQL = f"""
WITH r AS ({_DISTINCT_LINES_SQL}),
t AS (SELECT partition, {_WINDOW_US_SQL} AS ws, unnest({NONWORD_TOKENS_SQL}) AS term FROM r)
SELECT partition, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CASE WHEN contains(term, 'harry') THEN 'harry' ELSE 'temp' END AS label, count(*) AS count
FROM t GROUP BY ALL
"""

KEYWORD_WINDOW_COUNTS_EXACT_SQL = f"""
WITH r AS ({_DISTINCT_LINES_SQL}),
t AS (SELECT {_WINDOW_US_SQL} AS ws, unnest({NONWORD_TOKENS_SQL}) AS term FROM r)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CASE WHEN term = 'harry' THEN 'harry' ELSE 'temp' END AS label, count(*) AS count
FROM t WHERE term <> '' GROUP BY ALL
"""

_TOKEN_ROWS_SQL = """
WITH r AS ({lines}),
k AS (SELECT partition, "offset", {tokens} AS toks FROM r)
SELECT partition, "offset", unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS term FROM k
"""

LABEL_KEYWORD_EXACT_SQL = f"""
SELECT partition, "offset", pos, term, CASE WHEN term = 'harry' THEN 'harry' ELSE 'temp' END AS label
FROM ({_TOKEN_ROWS_SQL.format(lines=_DISTINCT_LINES_SQL, tokens=NONWORD_TOKENS_SQL)})
"""

FILTER_KEYWORD_SQL = f"""
SELECT partition, "offset", pos, term
FROM ({_TOKEN_ROWS_SQL.format(lines=_DISTINCT_LINES_SQL, tokens=NONWORD_TOKENS_SQL)})
WHERE contains(term, 'harry')
"""

TOKENIZE_WORDS_SQL = _TOKEN_ROWS_SQL.format(
    lines=_DISTINCT_LINES_SQL, tokens="regexp_extract_all(value, '[\\p{L}\\p{N}_]+')"
)

TOKENIZE_SPACE_SQL = _TOKEN_ROWS_SQL.format(lines=_DISTINCT_LINES_SQL, tokens="str_split(value, ' ')")

COUNT_KEYWORD_PER_LINE_SQL = f"""
SELECT partition, "offset",
       coalesce(len(list_filter(regexp_extract_all(value, '[\\p{{L}}\\p{{N}}_]+'), lambda x: x = 'Harry')), 0)::BIGINT AS n
FROM ({_DISTINCT_LINES_SQL})
"""

WORD_COUNT_TOTAL_SQL = f"""
SELECT term, count(*) AS count
FROM (SELECT unnest({NONWORD_TOKENS_SQL}) AS term FROM ({_DISTINCT_LINES_SQL})) GROUP BY term
"""

WORD_COUNT_WINDOWED_SQL = f"""
SELECT make_timestamp(ws) AS window_start, term, count(*) AS count
FROM (SELECT {_WINDOW_US_SQL} AS ws, unnest({NONWORD_TOKENS_SQL}) AS term FROM ({_DISTINCT_LINES_SQL}))
GROUP BY ALL
"""

_STREAM_TIME_SQL = """
SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
FROM (SELECT DISTINCT partition, "offset", ts, value FROM line_records)
"""

LATE_LINE_RECORDS_SQL = f"""
SELECT partition, "offset", ts, make_timestamp({_WINDOW_US_SQL}) AS window_start, stream_time
FROM ({_STREAM_TIME_SQL})
WHERE {_WINDOW_US_SQL} + 5000000 <= epoch_us(stream_time)
"""

KEYWORD_SERIES_SQL = f"""
WITH ok AS (SELECT * FROM ({_STREAM_TIME_SQL})
            WHERE stream_time IS NULL OR {_WINDOW_US_SQL} + 5000000 > epoch_us(stream_time)),
mx AS (SELECT max(epoch_us(ts)) AS m FROM line_records),
t AS (SELECT {_WINDOW_US_SQL} AS ws, unnest({NONWORD_TOKENS_SQL}) AS term FROM ok)
SELECT make_timestamp(ws) AS window_start,
       sum(CASE WHEN contains(term, 'harry') THEN 1 ELSE 0 END)::BIGINT AS hits
FROM t, mx WHERE ws + 5000000 <= mx.m GROUP BY ws
"""

EXPORT_KEYWORD_COUNTS_BINARY_SQL = f"""
SELECT encode(label) || unhex(lpad(hex(epoch_ms(window_start)), 16, '0')) AS key,
       unhex(lpad(hex(count), 16, '0')) AS value
FROM ({KEYWORD_WINDOW_COUNTS_SQL})
"""

KEYWORD_MONITOR_SQL = f"""
WITH ok AS (SELECT * FROM ({_STREAM_TIME_SQL})
            WHERE stream_time IS NULL OR {_WINDOW_US_SQL} + 5000000 > epoch_us(stream_time)),
mx AS (SELECT max(epoch_us(ts)) AS m FROM line_records),
t AS (SELECT {_WINDOW_US_SQL} AS ws, unnest({NONWORD_TOKENS_SQL}) AS term FROM ok)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CASE WHEN contains(term, 'harry') THEN 'harry' ELSE 'temp' END AS label, count(*) AS count
FROM t, mx WHERE ws + 5000000 <= mx.m GROUP BY ALL
"""
