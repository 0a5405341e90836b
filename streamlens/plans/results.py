"""Consumers of the result topics in ``result_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.sources import results
from streamlens.sources.tables import read_table


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_records")


def import_keyword_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binary keyword-count topic as ``(partition, offset, label, window_start, count)``."""
    return results.keyword_results(_results(spark, tables_dir)).select(
        "partition", "offset", "label", "window_start", "count"
    )


def import_region_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON region-count topic as ``(partition, offset, window_start, region, count)``."""
    return results.region_results(_results(spark, tables_dir)).select(
        "partition", "offset", "window_start", "region", "count"
    )


def sensor_max_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor-maximum topic as a typed table, -1 for missing values."""
    return results.sensor_max_results(_results(spark, tables_dir))


def keyword_hits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword's latest count per window from the keyword-count topic, 0 where absent."""
    return results.keyword_hits(results.keyword_results(_results(spark, tables_dir)))


def regional_peaks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's highest count over every update in the region-count topic."""
    return results.region_peaks_from_results(results.region_results(_results(spark, tables_dir)))


# Reference SQL (DuckDB).  Binary keys end in 8 big-endian bytes of epoch milliseconds.
_BE_LONG_SQL = "TRY_CAST(('0x' || {h}) AS UBIGINT)::HUGEINT"
_SIGNED_SQL = f"(CASE WHEN {_BE_LONG_SQL} >= 9223372036854775808 THEN {_BE_LONG_SQL} - 18446744073709551616 ELSE {_BE_LONG_SQL} END)::BIGINT"
_KEY_MS_SQL = _SIGNED_SQL.format(h="right(hex(key), 16)")
_VALUE_LONG_SQL = _SIGNED_SQL.format(h="hex(value)")

KEYWORD_HITS_REPORT_SQL = f"""
WITH k AS (SELECT *, {_KEY_MS_SQL} AS ms,
                  TRY(decode(unhex(left(hex(key), 2 * (octet_length(key) - 8))))) AS label,
                  CASE WHEN value IS NULL THEN 0 ELSE {_VALUE_LONG_SQL} END AS count
           FROM result_records WHERE topic = 'keyword-window-counts' AND octet_length(key) >= 8),
w AS (SELECT ms, arg_max(label, (ts, partition, "offset")) AS label, arg_max(count, (ts, partition, "offset")) AS count
      FROM k GROUP BY key, ms)
SELECT epoch_ms(ms) AS window_start, coalesce(max(CASE WHEN label = 'harry' THEN count END), 0)::BIGINT AS hits
FROM w GROUP BY ms
"""

_REGION_ROWS_SQL = """
SELECT partition, "offset",
       CASE WHEN json_type(decode(key), '$."window-start"') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms(json_extract(decode(key), '$."window-start"')::BIGINT) END AS window_start,
       CASE WHEN json_type(decode(key), '$.region') = 'VARCHAR' THEN json_extract_string(decode(key), '$.region') END AS region,
       CASE WHEN value IS NULL THEN 0
            WHEN json_valid(decode(value)) AND json_type(decode(value), '$.count') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(decode(value), '$.count')::BIGINT END AS count,
       json_valid(decode(key)) AS key_ok
FROM result_records WHERE topic = 'region-window-counts'
"""

IMPORT_REGION_RESULTS_SQL = f"""
SELECT partition, "offset", CASE WHEN key_ok THEN window_start END AS window_start,
       CASE WHEN key_ok THEN region END AS region, count
FROM ({_REGION_ROWS_SQL})
"""

REGIONAL_PEAKS_REPORT_SQL = f"""
SELECT region, max(count) AS peak FROM ({_REGION_ROWS_SQL}) WHERE key_ok AND region IS NOT NULL GROUP BY region
"""

SENSOR_MAX_VALUES_SQL = """
SELECT partition, "offset",
       CASE WHEN value IS NULL THEN -1
            WHEN regexp_full_match(decode(value), '[\\t\\n\\x0B\\f\\r ]*[+-]?[0-9]+[\\t\\n\\x0B\\f\\r ]*')
            THEN TRY_CAST(regexp_extract(decode(value), '[+-]?[0-9]+') AS BIGINT) END AS max_reading
FROM result_records WHERE topic = 'sensor-window-max'
"""
