"""Page views, profile changelog, the temporal join and hopping-window counts."""

from __future__ import annotations

import json

from helpers import RECORD_SCHEMA, at, ms, seconds_after_base
from streamlens.operators import events as ev


def _view(offset, user, t, **extra):
    body = {"user": user, "page": "page1", "timestamp": ms(t), **extra}
    return (0, offset, at(t), user, json.dumps(body))


def _profile(offset, user, t, region):
    value = None if region is None else json.dumps({"region": region, "timestamp": ms(t)})
    return (0, offset, at(t), user, value)


def _inputs(spark, materialize=False):
    views = [
        _view(0, "user1", 10), _view(1, "user1", 11, _t="pv"), _view(2, "user2", 12), _view(3, "user1", 12),
        _view(4, "user1", 14), _view(5, "user1", 16),
    ]
    views += [views[2]]  # a repeated delivery
    views += [  # invalid views, rejected
        (0, 10, at(1), "user1", '{"user": "user1", "page": "p", "timestamp": "1"}'),
        (0, 11, at(1), "user1", '{"user": "user1", "page": "p", "timestamp": 1, "_t": "up"}'),
        (0, 12, at(1), None, json.dumps({"user": "u", "page": "p", "timestamp": ms(1)})),
        (0, 13, at(1), "user1", '{"user": "user1", "page": "p", "timest'),
    ]
    profiles = [
        _profile(0, "user1", 10, "asia"), _profile(1, "user1", 13, "europe"), _profile(2, "user1", 15, None),
        _profile(3, "user2", 17, "africa"),
        (0, 4, at(11), "user2", '{"region": 7, "timestamp": 1}'),  # malformed: never a deletion
        (0, 5, at(11), "user2", '{"region": null, "timestamp": 1}'),
    ]
    v, v_rejects = ev.parse_views(spark.createDataFrame(views, RECORD_SCHEMA), materialize=materialize)
    p, p_rejects = ev.parse_profiles(spark.createDataFrame(profiles, RECORD_SCHEMA), materialize=materialize)
    return v, p, v_rejects, p_rejects


def test_parsing_rejects_malformed_payloads(spark):
    for materialize in (False, True):
        v, p, v_rejects, p_rejects = _inputs(spark, materialize)
        assert v.count() == 6 and sorted(r.offset for r in v_rejects.collect()) == [10, 11, 12, 13]
        assert p.count() == 4 and sorted(r.offset for r in p_rejects.collect()) == [4, 5]
        assert all(r.value is not None for r in v_rejects.collect())
    deletion = p.where("is_delete").first()
    assert deletion.region is None and deletion.event_ts == deletion.ts


def test_enrich_takes_the_region_strictly_before(spark):
    v, p, _, _ = _inputs(spark)
    strict = {r.offset: r.region for r in ev.enrich_views(v, p).collect()}
    assert strict == {0: "UNKNOWN", 1: "asia", 2: "UNKNOWN", 3: "asia", 4: "europe", 5: "UNKNOWN"}
    inclusive = {r.offset: r.region for r in ev.enrich_views(v, p, inclusive=True).collect()}
    assert inclusive[0] == "asia" and inclusive[5] == "UNKNOWN"


def test_enrich_does_not_depend_on_bucket_size(spark):
    v, p, _, _ = _inputs(spark)
    one = {tuple(r) for r in ev.enrich_views(v, p, bucket="1 second").collect()}
    big = {tuple(r) for r in ev.enrich_views(v, p, bucket="1 day").collect()}
    assert one == big


def test_current_regions_drop_deleted_users(spark):
    _, p, _, _ = _inputs(spark)
    assert [tuple(r) for r in ev.current_regions(p).collect()] == [("user2", "africa")]


def test_hopping_counts_updates_and_peaks(spark):
    v, p, _, _ = _inputs(spark)
    enriched = ev.enrich_views(v, p)
    counts = ev.region_window_counts(enriched).collect()
    assert len(counts) == 28 and sum(r["count"] for r in counts) == 42
    by_region = {}
    for r in sorted(counts, key=lambda r: r.window_start):
        by_region.setdefault(r.region, []).append((seconds_after_base(r.window_start), r["count"]))
    assert by_region["europe"] == [(s, 1) for s in range(8, 15)]
    assert [c for _, c in by_region["UNKNOWN"]] == [1, 1, 2, 2, 2, 2, 3, 2, 2, 1, 1, 1, 1]
    peaks = {r.region: r.peak for r in ev.region_peaks(ev.region_window_counts(enriched)).collect()}
    assert peaks == {"UNKNOWN": 3, "asia": 2, "europe": 1}
    with_ts = ev.enrich_views(v, p, keep=["ts"])
    updates = ev.window_count_updates(with_ts, ["ts", "partition", "offset"]).collect()
    assert len(updates) == 42
    finals = {}
    for r in updates:
        key = (r.window_start, r.region)
        finals[key] = max(finals.get(key, 0), r["count"])
    assert finals == {(r.window_start, r.region): r["count"] for r in counts}


def test_region_history_with_ties_deletions_and_distant_events(spark):
    day = 86_400
    rows = [
        _profile(0, "u1", 1, "asia"), _profile(1, "u1", 1, "europe"),  # one moment: the larger offset counts
        _profile(2, "u1", 3 * day, None), _profile(3, "u1", 9 * day, "europe"), _profile(4, "u1", 9 * day + 1, "europe"),
        _profile(5, "u2", 5, None), _profile(6, "u2", 4, "africa"),
    ]
    profiles, _ = ev.parse_profiles(spark.createDataFrame(rows + rows[:3], RECORD_SCHEMA))
    seconds = lambda t: None if t is None else seconds_after_base(t)
    got = {(r.user_key, seconds(r.valid_from), seconds(r.valid_to), r.region) for r in ev.region_history(profiles).collect()}
    assert got == {
        ("u1", 1, 3 * day, "europe"), ("u1", 9 * day, 9 * day + 1, "europe"), ("u1", 9 * day + 1, None, "europe"), ("u2", 4, 5, "africa"),
    }


def test_each_task_sends_only_its_best_pages_of_a_region(spark):
    views = [(r, p) for r in ("asia", "UNKNOWN") for i, p in enumerate("abcd") for _ in range(5 - i // 2)] + [("asia", None)] * 9
    top = ev.top_pages(spark.createDataFrame(views, "region string, page string"), k=3)
    assert sorted(map(tuple, top.collect())) == [(r, i + 1, p, n) for r in ("UNKNOWN", "asia") for i, (p, n) in enumerate([("a", 5), ("b", 5), ("c", 4)])]
    plan = top._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_missed_windows_of_late_views(spark):
    times = [10.0, 20.4, 14.9, 13.2, 19.9, 12.0]
    views = spark.createDataFrame([(0, i, at(t)) for i, t in enumerate(times)], "partition int, offset long, event_ts timestamp")
    missed = lambda **options: {r.offset: r.missed_windows for r in ev.late_views(views, **options).collect()}
    assert missed() == {2: 6, 3: 7, 4: 1, 5: 7}  # windows that end at 15 to 20, 14 to 20, 20, and 13 to 19
    assert missed(grace="2 seconds") == {2: 4, 3: 5, 5: 6}
    assert missed(size="7 seconds", slide="3 seconds") == {2: 2, 3: 2, 5: 3}  # ends: 16 and 19 twice, then 13, 16 and 19


def test_panes_give_the_counts_of_hopping_windows(spark):
    views = spark.createDataFrame([(at(t / 3), "r" if t % 4 else None) for t in range(100)], "event_ts timestamp, region string")
    plain = views.groupBy(ev.hopping_windows(views.event_ts, "7 seconds", "1 second").alias("w"), "region").count()
    expected = sorted(((r.w.start, r.region, r["count"]) for r in plain.collect()), key=str)
    assert sorted(((r.window_start, r.region, r["count"]) for r in ev.region_window_counts(views).collect()), key=str) == expected


ENRICHED = "user_key string, event_ts timestamp, partition int, offset long, page string, region string"


def test_visits_end_after_the_gap(spark):
    minute = 60
    rows = [
        ("a", at(0), 0, 5, "in", "x"), ("a", at(29 * minute), 0, 4, "b", "x"), ("a", at(58 * minute), 0, 3, None, "x"),
        ("a", at(88 * minute), 0, 2, "late", "x"),  # exactly 30 minutes later: a new visit
        ("a", at(88 * minute), 0, 9, "out", "x"), ("A", at(1), 0, 1, "p", "x"),
    ]
    visits = ev.user_visits(spark.createDataFrame(rows, ENRICHED)).collect()
    found = {
        (v.user_key, seconds_after_base(v.visit_start) / 60, seconds_after_base(v.visit_end) / 60, v.views, v.entry_page, v.exit_page)
        for v in visits
    }
    assert found == {("a", 0, 58, 3, "in", None), ("a", 88, 88, 2, "late", "out"), ("A", 1 / 60, 1 / 60, 1, "p", "p")}


def test_visitors_count_once_in_each_total(spark):
    day = 86_400
    rows = [
        ("a", at(0), 0, 1, "p", "asia"), ("a", at(1), 0, 2, "p", "europe"), ("a", at(day), 0, 3, "p", "asia"),
        ("b", at(day - 1), 0, 4, "p", "asia"),
    ]
    report = ev.audience(spark.createDataFrame(rows, ENRICHED))
    found = {(r.day and r.day.day, r.region): (r.views, r.visitors) for r in report.collect()}
    assert found == {
        (1, "asia"): (2, 2), (1, "europe"): (1, 1), (2, "asia"): (1, 1),
        (1, None): (3, 2), (2, None): (1, 1), (None, "asia"): (3, 2), (None, "europe"): (1, 1), (None, None): (4, 2),
    }
    assert ev.audience(spark.createDataFrame([], ENRICHED)).count() == 0


def test_count_updates_exchange_each_view_once_and_not_for_each_window(spark):
    # Views around the ends of minutes, where neighbouring windows are counted by two tasks.
    rows = [(i, at(56 + i * 0.37), "asia" if i % 3 else "europe") for i in range(40)]
    views = spark.createDataFrame(rows, "offset long, event_ts timestamp, region string")
    updates = ev.window_count_updates(views, ["offset"])
    final = updates._jdf.queryExecution().executedPlan().toString()
    assert "explode(sequence" in final[final.index("Window") : final.index("Exchange")]
    expected = []
    for start in range(40, 80):
        for region in ("asia", "europe"):
            n = sum(at(start) <= t < at(start + 7) for _, t, r in rows if r == region)
            expected += [(start, region, count) for count in range(1, n + 1)]
    assert sorted((seconds_after_base(r.window_start), r.region, r["count"]) for r in updates.collect()) == sorted(expected)


def test_count_updates_sort_windows_and_regions_only(spark):
    # Busy seconds, a view without region, one without time, and windows that don't start at every view's second.
    rows = [(i, at(i // 20 * 0.9), "asia" if i % 3 else "europe") for i in range(200)] + [(200, at(3), None), (201, None, "asia")]
    views = spark.createDataFrame(rows, "offset long, event_ts timestamp, region string")
    for slide in (1, 3):
        updates = ev.window_count_updates(views, ["offset"], "7 seconds", f"{slide} seconds")
        plan = updates._jdf.queryExecution().executedPlan().toString()
        assert "offset" not in plan[plan.index("Window") : plan.index("Exchange")]
        expected = []
        for start in range(-9, 12, slide):
            for region in ("asia", "europe", None):
                n = sum(at(start) <= t < at(start + 7) for _, t, r in rows if t and r == region)
                expected += [(start, region, count) for count in range(1, n + 1)]
        found = [(seconds_after_base(r.window_start), r.region, r["count"]) for r in updates.collect()]
        assert sorted(found, key=str) == sorted(((float(s), r, c) for s, r, c in expected), key=str)
