"""Keyword labels, window counts, late records and word counts on timed lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from helpers import LINE_SCHEMA, at, micros, seconds_after_base
from streamlens.operators import keywords as kw
from streamlens.operators.topwords import frequent_terms

LINES = [(0, '"Harry!" said Ron.'), (1, ""), (2, "..."), (4, "Harry's harrying"), (5, "no match here"), (15, "HARRY")]


def _lines(spark, extra=()):
    rows = [(0, i, at(t), v) for i, (t, v) in enumerate(LINES)]
    # A repeated delivery and a null line must not change any count.
    rows += [rows[3], (0, 99, at(16), None), *extra]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _counts(df):
    return {(seconds_after_base(r.window_start), r.label): r["count"] for r in df.collect()}


def test_keyword_window_counts(spark):
    assert _counts(kw.keyword_window_counts(_lines(spark))) == {
        (0, "harry"): 3, (0, "temp"): 5, (5, "temp"): 3, (15, "harry"): 1,
    }


def test_exact_match_and_dropped_empty_tokens(spark):
    exact = _counts(kw.keyword_window_counts(_lines(spark), match="exact"))
    assert exact == {(0, "harry"): 2, (0, "temp"): 6, (5, "temp"): 3, (15, "harry"): 1}
    no_empty = _counts(kw.keyword_window_counts(_lines(spark), keep_empty=False))
    assert no_empty == {(0, "harry"): 3, (0, "temp"): 3, (5, "temp"): 3, (15, "harry"): 1}


def test_series_has_zero_for_windows_without_the_keyword(spark):
    series = kw.keyword_series(kw.keyword_window_counts(_lines(spark)))
    assert {seconds_after_base(r.window_start): r.hits for r in series.collect()} == {0: 3, 5: 0, 15: 1}


def test_count_keyword_per_line_is_case_sensitive(spark):
    got = {r.offset: r.n for r in kw.count_keyword_per_line(_lines(spark)).collect()}
    assert [got[i] for i in range(6)] == [1, 0, 0, 1, 0, 0] and got[99] == 0


def test_late_records_follow_partition_stream_time(spark):
    # Arrival order 1, 2, 6, 3, 11 in one partition: the row at t=3 is late.
    rows = [(0, i, at(t), "x") for i, t in enumerate([1, 2, 6, 3, 11])]
    rows += [(1, 0, at(3), "y")]  # another partition has its own stream time
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    late = kw.late_records(df).collect()
    assert [(r.partition, r.offset, seconds_after_base(r.stream_time)) for r in late] == [(0, 3, 6)]
    final = _counts(kw.final_keyword_window_counts(df))
    assert final == {(0, "temp"): 3, (5, "temp"): 1}  # window 10 is still open


def test_stream_time_does_not_depend_on_block_size(spark):
    rows = [(p, o, at((o * 7919 + p * 31) % 97), "x") for p in range(3) for o in range(40)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    small = {(r.partition, r.offset, r.stream_time) for r in kw.with_stream_time(df, block_offsets=3).collect()}
    large = {(r.partition, r.offset, r.stream_time) for r in kw.with_stream_time(df, block_offsets=10**9).collect()}
    assert small == large
    brute = {}
    for p, o, ts, _ in rows:
        earlier = [micros(t) for q, u, t, _ in rows if q == p and u < o]
        brute[(p, o)] = max(earlier) if earlier else None
    assert {(p, o): (micros(t) if t else None) for p, o, t in small} == brute


def test_word_counts_total_and_windowed(spark):
    total = {r.term: r["count"] for r in kw.word_count(_lines(spark)).collect()}
    assert total == {
        "": 2, "harry": 3, "said": 1, "ron": 1, "s": 1, "harrying": 1, "no": 1, "match": 1, "here": 1,
    }
    windowed = kw.word_count(_lines(spark), size="5 seconds").collect()
    got = {(seconds_after_base(r.window_start), r.term): r["count"] for r in windowed}
    assert got[(15, "harry")] == 1 and got[(0, "")] == 2 and got[(0, "harry")] == 2


def test_frequent_terms_stay_within_the_error_bound(spark):
    words = [f"w{i % 50}" for i in range(3000)] + [f"r{i}" for i in range(2000)] + ["hot"] * 900
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(4)
    counters = 20
    got = {r.term: r["count"] for r in frequent_terms(df, k=10, counters=counters).collect()}
    true = Counter(words)
    bound = len(words) / (counters + 1)
    assert "hot" in got
    for term, est in got.items():
        assert abs(est - true[term]) <= bound
