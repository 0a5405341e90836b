"""A site's event log published as topics, counted as regional traffic and handed to a sink."""

from __future__ import annotations

import json

from helpers import at, ms
from streamlens.streaming.event_log import event_topics, regional_traffic_event_log

EVENTS = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"
ROWS = [
    (1, at(1), 7, "signup", 0.0, '{"k": 6}'),
    (2, at(2), 7, "signup", 0.0, '{"k": 2}'),
    (9, at(2), 7, "signup", 0.0, '{"k": -1}'),  # same moment, later event: region 4
    (3, at(2), 7, "view", 0.0, "{}"),  # only changes strictly before it count: region 1
    (4, at(3), 7, "view", 0.0, None),
    (4, at(3), 7, "view", 0.0, None),  # the same event again
    (5, at(3), 8, "view", 0.0, "{}"),
    (6, at(3), None, "view", 0.0, "{}"),
    (7, None, 7, "view", 0.0, "{}"),
    (8, at(1), 8, "signup", 0.0, '{"k": "1"}'),  # not an integer
    (10, at(1), 8, "signup", 0.0, "{broken"),
    (11, at(1), 8, "click", 0.0, '{"k": 1}'),
]


def _tables(spark, folder, rows):
    spark.createDataFrame(rows, EVENTS).write.parquet(f"{folder}/events.parquet")
    regions = spark.createDataFrame([(i, f"region-{i}") for i in range(5)], "r_regionkey int, r_name string")
    regions.write.parquet(f"{folder}/region.parquet")
    return folder


def test_events_become_records_of_two_topics(spark, scratch):
    _tables(spark, scratch, ROWS)
    views, changes = event_topics(spark.read.parquet(f"{scratch}/events.parquet"), spark.read.parquet(f"{scratch}/region.parquet"))
    found = sorted((row.key, json.loads(row.value)["timestamp"]) for row in views.collect())
    assert found == [("7", ms(2)), ("7", ms(3)), ("8", ms(3))]
    ordered = [json.loads(row.value)["region"] for row in changes.orderBy("offset").collect()]
    assert ordered == ["region-1", "region-2", "region-4"]


def test_counts_reach_the_chosen_sink_and_a_second_run_adds_nothing(spark, scratch):
    _tables(spark, scratch, ROWS)
    named = {"view_topic": f"{scratch}/topics/views", "profile_topic": f"{scratch}/topics/profiles"}
    for _ in range(2):
        received = []
        counts = regional_traffic_event_log(spark, scratch, f"{scratch}/out", sink=lambda r: received.extend(r.collect()), **named)
        total = {}
        for row in received:
            region = json.loads(row.key)["region"]
            total[region] = total.get(region, 0) + json.loads(row.value)["count"]
        assert total == {"region-1": 7, "region-4": 7, "UNKNOWN": 7}
        assert counts.count() == len(received)
    assert spark.read.parquet(named["view_topic"]).count() == 3


def test_a_log_without_events(spark, scratch):
    assert regional_traffic_event_log(spark, _tables(spark, scratch, []), f"{scratch}/out").count() == 0
