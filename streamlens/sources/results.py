"""Reading result topics back into typed tables.

A result topic table holds ``(topic, partition, offset, ts, key, value)`` with binary key and
value.  Each reader selects one topic and decodes its layout (see ``functions.codecs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.codecs import (
    bytes_to_long,
    json_count,
    split_binary_window_key,
    split_json_window_key,
    text_integer,
)

REGION_COUNTS_TOPIC = "region-window-counts"
KEYWORD_COUNTS_TOPIC = "keyword-window-counts"
SENSOR_MAX_TOPIC = "sensor-window-max"


def topic(results: DataFrame, name: str) -> DataFrame:
    """Rows of one topic."""
    return results.where(F.col("topic") == F.lit(name))


def keyword_results(results: DataFrame, name: str = KEYWORD_COUNTS_TOPIC) -> DataFrame:
    """``(partition, offset, ts, key, label, window_start, count)``; a null value counts 0."""
    label, start = split_binary_window_key(F.col("key"))
    count = F.when(F.col("value").isNull(), F.lit(0).cast("long")).otherwise(bytes_to_long(F.col("value")))
    return topic(results, name).select(
        "partition", "offset", "ts", "key", label.alias("label"), start.alias("window_start"), count.alias("count")
    )


def region_results(results: DataFrame, name: str = REGION_COUNTS_TOPIC) -> DataFrame:
    """``(partition, offset, ts, window_start, region, count)``; a null value counts 0."""
    start, region = split_json_window_key(F.col("key"))
    return topic(results, name).select(
        "partition", "offset", "ts", start.alias("window_start"), region.alias("region"),
        json_count(F.col("value")).alias("count"),
    )


def sensor_max_results(results: DataFrame, name: str = SENSOR_MAX_TOPIC, missing: int = -1) -> DataFrame:
    """``(partition, offset, label, window_start, max_reading)``; a null value reads as ``missing``."""
    label, start = split_binary_window_key(F.col("key"))
    return topic(results, name).select(
        "partition", "offset", label.alias("label"), start.alias("window_start"),
        text_integer(F.col("value"), missing).alias("max_reading"),
    )


def latest_per_key(decoded: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per raw key: the record with the largest ``ts``, then partition, then offset."""
    order = order or ["ts", "partition", "offset"]
    cols = [c for c in decoded.columns if c != "key"]
    won = decoded.groupBy("key").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return won.select("r.*")


def keyword_hits(decoded: DataFrame, keyword: str = "harry") -> DataFrame:
    """``(window_start, hits)`` from decoded keyword results: the winning count of ``keyword``, else 0."""
    latest = latest_per_key(decoded.where(F.col("window_start").isNotNull()))
    return latest.groupBy("window_start").agg(
        F.coalesce(F.max(F.when(F.col("label") == F.lit(keyword), F.col("count"))), F.lit(0)).cast("long").alias("hits")
    )


def region_peaks_from_results(decoded: DataFrame) -> DataFrame:
    """``(region, peak)``: the largest count of every region over all its records."""
    return (
        decoded.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.max("count").cast("long").alias("peak"))
    )
