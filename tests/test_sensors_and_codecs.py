"""Strict reading parser, window maxima and the result-topic layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import at, seconds_after_base
from streamlens.functions.parsing import strict_long
from streamlens.sources import results


def test_strict_integer_parsing(spark):
    texts = [" 21 ", "+7", "-3", "23.5", "1e3", "NaN", "bad", "", "１２", "12345678901234567890", "9223372036854775807", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_long(F.col("t"))).collect()]
    assert got == [21, 7, -3, None, None, None, None, None, None, None, 9223372036854775807, None]


def test_result_readers(spark):
    key = bytes.fromhex("68617272790000018CC251F400")
    bad_label = b"h\xffrry" + key[-8:]
    rows = [
        ("keyword-window-counts", 0, 0, at(1), key, bytes.fromhex("000000000000012C")),
        ("keyword-window-counts", 0, 1, at(2), key, bytes.fromhex("0000000000000140")),  # newer update wins
        ("keyword-window-counts", 0, 2, at(3), bad_label, None),
        ("region-window-counts", 0, 0, at(1), b'{"window-start":1704067200000,"region":"asia"}', b'{"count":300}'),
        ("region-window-counts", 0, 1, at(2), b'{"window-start":1704067200000,"region":"asia"}', None),
        ("region-window-counts", 0, 2, at(3), b'{"region":5}', b"not json"),
        ("sensor-window-max", 0, 0, at(1), b"max" + key[-8:], b" 300 "),
        ("sensor-window-max", 0, 1, at(2), b"max" + key[-8:], None),
        ("sensor-window-max", 0, 2, at(3), b"max" + key[-8:], b"3.5"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, key binary, value binary")
    kw = {r.offset: (r.label, r["count"]) for r in results.keyword_results(df).collect()}
    assert kw == {0: ("harry", 300), 1: ("harry", 320), 2: ("h�rry", 0)}
    assert [(seconds_after_base(r.window_start), r.hits) for r in results.keyword_hits(results.keyword_results(df)).collect()] == [(0, 320)]
    region = {r.offset: (r.region, r["count"]) for r in results.region_results(df).collect()}
    assert region == {0: ("asia", 300), 1: ("asia", 0), 2: (None, None)}
    peaks = results.region_peaks_from_results(results.region_results(df)).collect()
    assert [tuple(r) for r in peaks] == [("asia", 300)]
    sensor = [r.max_reading for r in results.sensor_max_results(df).orderBy("offset").collect()]
    assert sensor == [300, -1, None]
