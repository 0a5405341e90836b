"""Regional traffic of a site that keeps one event log instead of view and profile topics.

The log's events are published as the two topics that the regional traffic job follows, and
the job's counts as records to a sink of the caller's choice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from streamlens.functions.codecs import json_count_value, json_window_key
from streamlens.functions.parsing import json_integer, parse_json
from streamlens.operators.events import PROFILE_TAG, VIEW_TAG
from streamlens.operators.scan import global_row_number
from streamlens.sources.sinks import publish_records, write_records
from streamlens.sources.tables import read_table, work_dir
from streamlens.streaming.jobs import regional_traffic

REGIONS = 5
TOPIC_PARTITIONS = 4
RECORD = "partition int, offset long, ts timestamp, key string, value string"


def _utc(df: DataFrame, name: str) -> Column:
    """The time ``name`` as an instant; one stored without a zone is UTC, whatever the session's zone."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp")
    return F.col(name)


def _records(events: DataFrame, tag: str, *fields: Column) -> DataFrame:
    """Topic records keyed by user, with ``fields``, the event time and ``tag`` as their JSON value."""
    value = F.to_json(F.struct(F.lit(tag).alias("_t"), *fields, F.unix_millis("at").alias("timestamp")))
    partition = F.pmod(F.hash("user"), F.lit(TOPIC_PARTITIONS)).alias("partition")
    return events.select(partition, "offset", F.col("at").alias("ts"), F.col("user").alias("key"), value.alias("value"))


def event_topics(events: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Page-view and profile records from ``view`` and ``signup`` events; equal rows are one event.

    Events without a time or user are left out, and so are signups without an integer ``k`` in
    their ``props``, which names the region: the one in ``regions`` whose key is ``k`` modulo 5.
    Profile offsets rise with ``event_id``, then region name, so of changes at one moment the last
    by that order counts.
    """
    timed = events.distinct().select(
        "event_id", "event_type", "props", F.col("user_id").cast("string").alias("user"), _utc(events, "ts").alias("at")
    ).where("at is not null and user is not null")
    views = timed.where("event_type = 'view'").withColumn("offset", F.monotonically_increasing_id())
    key = F.pmod(json_integer(parse_json(F.col("props")), "k"), F.lit(REGIONS)).alias("r_regionkey")
    signups = timed.where("event_type = 'signup'").select("event_id", "user", "at", key)
    named = signups.join(regions.where("r_name is not null").select("r_regionkey", F.col("r_name").alias("region")), "r_regionkey")
    changes = global_row_number(named, ["event_id", "region", "user", "at"], "offset")
    return _records(views, VIEW_TAG, F.col("user")), _records(changes, PROFILE_TAG, F.col("region"))


def regional_traffic_event_log(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    view_topic: str | None = None,
    profile_topic: str | None = None,
    sink: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Views per region in 7-second windows advancing by 1 second, from the site's event log.

    Publishes the log's views and profile changes to the folders ``view_topic`` and
    ``profile_topic``, follows both as streams, and hands the final counts, as JSON
    ``region-window-counts`` records, to ``sink``: ``write_kafka`` with a topic, for one.  What isn't
    named goes under ``out_dir``.  A run that stopped halfway goes on with what is published.
    """
    out = out_dir.rstrip("/") if out_dir else work_dir(spark, "regional_traffic_event_log")
    log, regions = (read_table(spark, tables_dir, name, spread_narrow=False) for name in ("events", "region"))
    records = event_topics(log, regions)
    named = view_topic or f"{out}/page-views", profile_topic or f"{out}/user-profiles"
    topics = [publish_records(rows, topic.rstrip("/"), "event-log") for rows, topic in zip(records, named)]
    views, profiles = (spark.readStream.schema(RECORD).parquet(topic) for topic in topics)
    counts = regional_traffic(spark, tables_dir, f"{out}/traffic", views=views, profiles=profiles)
    published = counts.select(
        json_window_key(F.col("window_start"), F.col("region")).alias("key"), json_count_value(F.col("count")).alias("value")
    )
    if sink:
        sink(published)
    else:
        write_records(published, f"{out}/region-window-counts")
    return counts


# Reference SQL (DuckDB).
REGIONAL_TRAFFIC_EVENT_LOG_SQL = """
WITH log AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
views AS (SELECT row_number() OVER () AS id, user_id, epoch_us(ts) // 1000 AS ms FROM log WHERE event_type = 'view'),
changes AS (SELECT user_id, epoch_us(ts) // 1000 AS ms, event_id, r_name
            FROM log JOIN region ON r_regionkey = ((json_extract(props, '$.k')::BIGINT % 5) + 5) % 5
            WHERE event_type = 'signup' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')),
placed AS (SELECT v.id, v.ms, coalesce(arg_max(r_name, (c.ms, event_id, r_name)), 'UNKNOWN') AS region
           FROM views v LEFT JOIN changes c ON c.user_id = v.user_id AND c.ms < v.ms GROUP BY v.id, v.ms)
SELECT make_timestamp((ms // 1000 - k) * 1000000) AS window_start, make_timestamp((ms // 1000 - k + 7) * 1000000) AS window_end,
       region, count(*) AS count
FROM placed, range(7) r(k) GROUP BY ALL
"""
