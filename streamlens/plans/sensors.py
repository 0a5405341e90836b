"""Sensor maxima over ``sensor_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import sensors
from streamlens.sources.sinks import write_records
from streamlens.sources.tables import read_table, work_dir

WINDOW = "5 seconds"
ALERT_ABOVE = 40
LONGEST_SILENCE = "30 minutes"


def parse_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its integer reading; malformed ones are also written to a reject table."""
    parsed, rejects = sensors.parse_readings(read_table(spark, tables_dir, "sensor_records"))
    write_records(rejects, work_dir(spark, "sensor_rejects"))
    return parsed


def sensor_window_max_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's largest valid reading per 5-second window; unkeyed readings form their own group."""
    return sensors.window_max(read_table(spark, tables_dir, "sensor_records"), WINDOW, keys=["sensor"])


def sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor windows whose largest valid reading is above the alert threshold."""
    return sensors.window_max(read_table(spark, tables_dir, "sensor_records"), WINDOW, keys=["sensor"], above=ALERT_ABOVE)


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a sensor sent no valid reading for over 30 minutes."""
    return sensors.outages(read_table(spark, tables_dir, "sensor_records"), LONGEST_SILENCE)


# Reference SQL (DuckDB): a reading is an optional sign and ASCII digits within ASCII white space.
READING_SQL = (
    "CASE WHEN regexp_full_match(value, '[\\t\\n\\x0B\\f\\r ]*[+-]?[0-9]+[\\t\\n\\x0B\\f\\r ]*') "
    "THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS BIGINT) END"
)

PARSE_SENSOR_READINGS_SQL = f"""
SELECT partition, "offset", ts, sensor, reading, reading IS NOT NULL AS valid
FROM (SELECT DISTINCT partition, "offset", ts, key AS sensor, {READING_SQL} AS reading FROM sensor_records)
"""

_WINDOW_MAX_SQL = f"""
SELECT sensor, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       max(reading) AS max_reading
FROM (SELECT key AS sensor, epoch_us(ts) // 5000000 * 5000000 AS ws, {READING_SQL} AS reading
      FROM sensor_records)
WHERE reading IS NOT NULL GROUP BY sensor, ws
"""

SENSOR_WINDOW_MAX_PER_SENSOR_SQL = _WINDOW_MAX_SQL
SENSOR_ALERTS_SQL = f"SELECT * FROM ({_WINDOW_MAX_SQL}) WHERE max_reading > 40"

SENSOR_MAX_MONITOR_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, max(reading) AS max_reading
FROM (SELECT epoch_us(ts) // 5000000 * 5000000 AS ws, {READING_SQL} AS reading FROM sensor_records)
WHERE reading IS NOT NULL GROUP BY ws
"""

SENSOR_ALERTS_STREAM_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", ts, key AS sensor, {READING_SQL} AS reading FROM sensor_records),
timed AS (SELECT *, epoch_us(ts) // 5000000 * 5000000 AS ws, max(epoch_us(ts)) OVER () AS latest, max(epoch_us(ts)) OVER (
            PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS met FROM r)
SELECT sensor, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, max(reading) AS max_reading
FROM timed WHERE ws + 5000000 <= latest AND (met IS NULL OR ws + 5000000 > met)
GROUP BY sensor, ws HAVING max(reading) > 40
"""

SENSOR_OUTAGES_SQL = f"""
WITH parsed AS ({PARSE_SENSOR_READINGS_SQL}),
silences AS (SELECT sensor, ts AS silent_from, lead(ts) OVER (PARTITION BY sensor ORDER BY ts) AS silent_until
             FROM parsed WHERE valid AND sensor IS NOT NULL),
long AS (SELECT * FROM silences
         WHERE coalesce(silent_until, (SELECT max(ts) FROM parsed)) - silent_from > INTERVAL 30 MINUTES)
SELECT long.*, count(bad.ts) AS malformed
FROM long LEFT JOIN (SELECT sensor, ts FROM parsed WHERE NOT valid) bad
  ON bad.sensor = long.sensor AND bad.ts > silent_from AND (silent_until IS NULL OR bad.ts < silent_until)
GROUP BY ALL
"""
