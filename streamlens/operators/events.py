"""Page views joined to the region their user had at the moment of the view.

Views and profile changes are two record topics keyed by user.  The profile topic is a
changelog: each record sets the user's region, and a record without a value deletes the
profile.  A view takes the region of the latest profile event before it in event time
(``enrich_views``); later changes never revise it.  Views are then counted per region in
hopping windows.

Malformed payloads are kept out of the results and returned separately, so that a job can
write them to a reject table; a malformed profile change is never mistaken for a deletion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.parsing import json_field, json_type, millis_to_timestamp, parse_json
from streamlens.functions.time import duration_micros, tumbling_start
from streamlens.operators.keywords import with_stream_time
from streamlens.operators.scan import blocked_scan, top_within
from streamlens.sources.runs import RunFolder
from streamlens.sources.tables import distinct_records

UNKNOWN_REGION = "UNKNOWN"
VIEW_TAG = "pv"
PROFILE_TAG = "up"
WINDOWS_AT_ONCE = 60

VIEW_COLUMNS = ["partition", "offset", "ts", "user_key", "user", "page", "event_ts"]
PROFILE_COLUMNS = ["partition", "offset", "ts", "user_key", "region", "event_ts", "is_delete"]


def _is_object(doc: Column) -> Column:
    return F.coalesce(json_type(doc).startswith("OBJECT"), F.lit(False))


def _with_fields(records: DataFrame, names: list[str]) -> DataFrame:
    """Add ``_doc`` (the payload parsed once as a variant) and one variant column ``_f_<name>`` per field.

    Each step is its own projection so that the parse runs once per row, not once per use.
    """
    parsed = records.withColumn("_doc", parse_json(F.col("value")))
    fields = [json_field(F.col("_doc"), n).alias(f"_f_{n}") for n in names]
    return parsed.select("*", json_type(F.col("_doc")).alias("_doc_type"), *fields)


def _string_of(field: str) -> Column:
    f = F.col(field)
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def _integer_of(field: str) -> Column:
    f = F.col(field)
    return F.when(json_type(f) == "BIGINT", F.try_variant_get(f, "$", "long"))


def _absent_or_equal(field: str, value: str) -> Column:
    return F.col(field).isNull() | F.coalesce(_string_of(field) == F.lit(value), F.lit(False))


def _string_null_or_absent(field: str) -> Column:
    t = json_type(F.col(field))
    return t.isNull() | t.isin("STRING", "VOID")


def _view_fields(records: DataFrame, tag: str) -> DataFrame:
    fields = _with_fields(records, ["timestamp", "_t", "user", "page"])
    typed = fields.select(
        "*", millis_to_timestamp(_integer_of("_f_timestamp")).alias("_event_ts"),
    )
    valid = (
        F.col("key").isNotNull()
        & F.coalesce(F.col("_doc_type").startswith("OBJECT"), F.lit(False))
        & F.col("_event_ts").isNotNull()
        & _absent_or_equal("_f__t", tag)
        & _string_null_or_absent("_f_user")
        & _string_null_or_absent("_f_page")
    )
    return typed.select(
        "partition",
        "offset",
        "ts",
        F.col("key").alias("user_key"),
        _string_of("_f_user").alias("user"),
        _string_of("_f_page").alias("page"),
        F.col("_event_ts").alias("event_ts"),
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        "value",
    )


def _profile_fields(records: DataFrame, tag: str) -> DataFrame:
    fields = _with_fields(records.where(F.col("key").isNotNull()), ["region", "timestamp", "_t"])
    typed = fields.select(
        "*",
        _string_of("_f_region").alias("_region"),
        millis_to_timestamp(_integer_of("_f_timestamp")).alias("_event_ts"),
    )
    is_delete = F.col("value").isNull()
    change = (
        F.coalesce(F.col("_doc_type").startswith("OBJECT"), F.lit(False))
        & F.col("_region").isNotNull()
        & F.col("_event_ts").isNotNull()
        & _absent_or_equal("_f__t", tag)
    )
    parsed = typed.select(
        "partition",
        "offset",
        "ts",
        F.col("key").alias("user_key"),
        F.when(~is_delete, F.col("_region")).alias("region"),
        F.when(is_delete, F.col("ts")).otherwise(F.col("_event_ts")).alias("event_ts"),
        is_delete.alias("is_delete"),
        (is_delete | F.coalesce(change, F.lit(False))).alias("_valid"),
        "value",
    )
    return parsed


def _split_once(parsed: DataFrame) -> DataFrame:
    """Write parsed records, payloads kept only for rejects, so both outputs read one parse."""
    slim = parsed.withColumn("value", F.when(~F.col("_valid"), F.col("value")))
    return RunFolder(parsed.sparkSession, "parsed").write(slim, "records")


def _after_parse(parsed: DataFrame, dedupe: bool) -> DataFrame:
    """Keep the validity filter that follows above the payload parse, so it runs once per row.

    Pushed below the parse, the filter would repeat it for every field it tests.  With
    ``dedupe`` the copies are collapsed first (a filter on an aggregate's output stays above
    it).  Otherwise the flag also tests the task's partition id, which always holds but is
    nondeterministic, and a filter on a nondeterministic column is not pushed below it.
    """
    if dedupe:
        return distinct_records(parsed)
    return parsed.withColumn("_valid", F.col("_valid") & (F.spark_partition_id() >= 0))


def parse_views(
    records: DataFrame, tag: str = VIEW_TAG, dedupe: bool = True, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Typed page views and rejected records from a page-view topic.

    A view is valid when its key is set and its value is a JSON object with an integer
    ``timestamp`` (epoch ms), ``_t`` absent or equal to ``tag``, and ``user`` and ``page``
    strings, JSON null or absent.  Returns ``(views, rejects)``; views have one row per
    record, columns ``VIEW_COLUMNS``.  Rejects keep the raw record.  Without ``dedupe``
    (for streams, which drop copies in their state) every delivered row is returned.  With
    ``materialize`` the parse is written once so that both outputs can be written.
    """
    parsed = _after_parse(_view_fields(records, tag), dedupe)
    if materialize:
        parsed = _split_once(parsed)
    views = parsed.where("_valid").select(*VIEW_COLUMNS)
    rejects = parsed.where(~F.col("_valid")).select("partition", "offset", "ts", F.col("user_key").alias("key"), "value")
    return views, rejects


def parse_profiles(
    records: DataFrame, tag: str = PROFILE_TAG, dedupe: bool = True, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Typed profile changes and deletions, and rejected records, from a profile changelog.

    A null value is a deletion at the record time.  A change is a JSON object with a string
    ``region`` (kept exactly), an integer ``timestamp`` and ``_t`` absent or equal to ``tag``.
    Anything else is rejected, never read as a deletion.  Records without a key are dropped.
    Returns ``(profiles, rejects)`` with profile columns ``PROFILE_COLUMNS``.
    """
    parsed = _profile_fields(records, tag)
    parsed = _after_parse(parsed, dedupe)
    if materialize:
        parsed = _split_once(parsed)
    profiles = parsed.where("_valid").select(*PROFILE_COLUMNS)
    rejects = parsed.where(~F.col("_valid")).select("partition", "offset", "ts", F.col("user_key").alias("key"), "value")
    return profiles, rejects


def view_rows(records: DataFrame, tag: str = VIEW_TAG) -> DataFrame:
    """Every delivered view row, parsed once, with its ``_valid`` flag and raw ``value``.

    For streams that route malformed records themselves instead of filtering them out.
    """
    return _view_fields(records, tag)


def profile_rows(records: DataFrame, tag: str = PROFILE_TAG) -> DataFrame:
    """Every delivered profile row with a key, parsed once, with its ``_valid`` flag and raw ``value``."""
    return _profile_fields(records, tag)


def current_regions(profiles: DataFrame) -> DataFrame:
    """``(user_key, region)``: each user's latest profile event by offset, deleted users left out.

    A key stays in one partition of the changelog, so offsets order its events.  The
    arg-max aggregates partially on each map task before the shuffle, so a hot user sends one
    row per task.
    """
    latest = profiles.groupBy("user_key").agg(
        F.max_by(F.struct("region", "is_delete"), F.col("offset")).alias("last")
    )
    return latest.where(~F.col("last.is_delete")).select("user_key", F.col("last.region").alias("region"))


def enrich_views(
    views: DataFrame,
    profiles: DataFrame,
    default: str = UNKNOWN_REGION,
    inclusive: bool = False,
    bucket: str = "1 hour",
    checkpoint: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each view with the region its user had at the view's event time.

    The profile event taken is the user's latest with ``event_ts`` strictly before the
    view's (at or before with ``inclusive``), ties going to the larger offset.  No event, or
    a deletion, gives ``default``.  One row per view:
    ``(partition, offset, user_key, page, event_ts, region, *keep)``, where ``keep`` names
    further view columns to carry along.

    Views and profile events are merged into one ordered stream per user and the latest
    profile is carried forward.  Each user's stream is cut into ``bucket``-long pieces of
    event time that are scanned in parallel, so a user with a third of all views does not
    end up in a single task (see ``blocked_scan``).
    """
    view_side, profile_side = (1, 0) if inclusive else (0, 1)
    bucket_us = duration_micros(bucket)
    keep = list(keep)
    v = views.select(
        "user_key", "event_ts", "partition", "offset", "page", *keep,
        F.lit(view_side).alias("_side"),
        F.lit(None).cast("struct<region:string,is_delete:boolean>").alias("_profile"),
    )
    p = profiles.select(
        "user_key", "event_ts", "partition", "offset",
        F.lit(None).cast("string").alias("page"),
        *[F.lit(None).cast(views.schema[c].dataType).alias(c) for c in keep],
        F.lit(profile_side).alias("_side"),
        F.struct("region", "is_delete").alias("_profile"),
    )
    merged = v.unionByName(p).withColumn("_bucket", F.floor(F.unix_micros("event_ts") / F.lit(bucket_us)))
    if checkpoint:
        # The scan reads its input twice; a written table keeps the payload parsing and
        # de-duplication to one pass.
        merged = RunFolder(merged.sparkSession, "views-and-profiles").write(merged, "merged")
    scanned = blocked_scan(
        merged,
        keys=["user_key"],
        block="_bucket",
        order=["event_ts", "_side", "offset", "partition"],
        value="_profile",
        out="_latest",
        how="last",
    )
    region = F.when(
        F.col("_latest").isNull() | F.col("_latest.is_delete"), F.lit(default)
    ).otherwise(F.col("_latest.region"))
    return scanned.where(F.col("_side") == F.lit(view_side)).select(
        "partition", "offset", "user_key", "page", "event_ts", region.alias("region"), *keep
    )


def region_history(profiles: DataFrame, bucket: str = "1 day") -> DataFrame:
    """``(user_key, valid_from, valid_to, region)``: which region each user had, from when until when.

    Of a user's events at one moment the one with the largest offset counts.  A change holds
    until the user's next event; a deletion ends it and has no row.  ``valid_to`` is null for
    the last one.  The next event is carried backwards through ``bucket``-long pieces of time
    that are scanned in parallel, whichever user they belong to.
    """
    last = F.max_by(F.struct("region", "is_delete"), "offset").alias("last")
    moments = profiles.groupBy("user_key", "event_ts").agg(last)
    back = -F.unix_micros("event_ts")
    moments = moments.withColumns({"_back": back, "_bucket": F.floor(back / F.lit(duration_micros(bucket)))})
    moments = RunFolder(profiles.sparkSession, "region-history").write(moments, "moments")  # read twice by the scan
    scanned = blocked_scan(moments, ["user_key"], "_bucket", ["_back"], "event_ts", "valid_to", include_current=False)
    return scanned.where(~F.col("last.is_delete")).select(
        "user_key", F.col("event_ts").alias("valid_from"), "valid_to", F.col("last.region").alias("region")
    )


def top_pages(enriched: DataFrame, k: int = 10) -> DataFrame:
    """``(region, rank, page, count)``: the ``k`` most viewed pages of each region; views without a page are left out."""
    counts = enriched.where(F.col("page").isNotNull()).groupBy("region", "page").agg(F.count("*").alias("count"))
    return top_within(counts, ["region"], [F.col("count").desc(), F.col("page")], k).select("region", "rank", "page", "count")


def user_visits(views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """``(user_key, visit_start, visit_end, views, entry_page, exit_page)``: each user's views in visits.

    A view ``gap`` or more after the user's previous one (by event time, partition, offset) starts
    a new visit.  Views within the same ``gap``-long piece of time always share a visit, so they are
    first summed up by user and piece, partially on the map side.  Only these sums are put in order,
    and a user has no more of them than the time span has pieces, however many views they made.
    """
    gap_us = duration_micros(gap)
    if gap_us == 0:
        raise ValueError("the gap between visits must be longer than zero")
    at, order = F.col("event_ts"), F.struct("event_ts", "partition", "offset")
    piece = F.floor(F.unix_micros(at) / F.lit(gap_us)).alias("piece")
    pieces = views.groupBy("user_key", piece).agg(
        F.min(at).alias("start"), F.max(at).alias("end"), F.count("*").alias("n"),
        F.min_by("page", order).alias("entry"), F.max_by("page", order).alias("exit"),
    )
    by_time = Window.partitionBy("user_key").orderBy("piece")
    since_last = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_time))
    pieces = pieces.withColumn("opens", F.coalesce(since_last >= gap_us, F.lit(True)).cast("int"))
    visits = pieces.withColumn("visit", F.sum("opens").over(by_time)).groupBy("user_key", "visit")
    return visits.agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("n").alias("views"),
        F.min_by("entry", "piece").alias("entry_page"), F.max_by("exit", "piece").alias("exit_page"),
    ).drop("visit")


def audience(enriched: DataFrame) -> DataFrame:
    """``(day, region, views, visitors)`` per UTC day and region, with totals where one or both are null.

    ``visitors`` is exact.  Views are first counted by day, region and user, so the four levels of
    totals repeat a user's sums and not their views, and no level gathers its users in one task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_ts") / F.lit(duration_micros("1 day"))).cast("int"))
    per_user = enriched.groupBy(day.alias("day"), "region", "user_key").agg(F.count("*").alias("n"))
    return per_user.cube("day", "region").agg(F.sum("n").alias("views"), F.count_distinct("user_key").alias("visitors"))


def late_views(views: DataFrame, size: str = "7 seconds", slide: str = "1 second", grace: str | int = 0) -> DataFrame:
    """Views that came too late for some of their hopping windows, and for how many: ``missed_windows``.

    A view meets its partition's stream time, the largest event time at lower offsets, and misses
    the windows whose end plus ``grace`` is at or before it.  Their ends are ``slide`` apart, so
    the number follows from the first end without a row for each window.
    """
    size_us, slide_us, grace_us = (duration_micros(d) if d else 0 for d in (size, slide, grace))
    timed = with_stream_time(views.select("partition", "offset", F.col("event_ts").alias("ts")))
    since_start = F.pmod(F.unix_micros("ts"), F.lit(slide_us))  # of the latest window that holds the view
    windows = F.floor((F.lit(size_us - 1) - since_start) / slide_us) + 1
    first_end = F.unix_micros("ts") - since_start - (windows - 1) * slide_us + size_us
    passed = F.floor((F.unix_micros("stream_time") - grace_us - first_end) / slide_us) + 1
    missed = F.least(passed, windows).cast("long")
    return timed.withColumn("missed_windows", missed).where("stream_time is not null and missed_windows > 0").select(
        "partition", "offset", F.col("ts").alias("event_ts"), "stream_time", "missed_windows"
    )


def hopping_windows(ts: Column, size: str, slide: str) -> Column:
    """The ``window`` struct column of Spark's hopping windows: epoch-aligned, half-open."""
    return F.window(ts, f"{duration_micros(size)} microseconds", f"{duration_micros(slide)} microseconds")


def region_window_counts(enriched: DataFrame, size: str = "7 seconds", slide: str = "1 second") -> DataFrame:
    """``(window_start, window_end, region, count)``: views per region and hopping window of event time.

    Each view falls in ``size / slide`` windows.  Views are counted once, in panes of one
    ``slide``, and a window adds up its panes; a ``size`` that isn't a multiple counts views directly.
    Both steps aggregate partially on the map side, so the few regions never skew the shuffle.
    """
    views, n = enriched.select("event_ts", "region", F.lit(1).alias("n")), F.sum("n").cast("long")
    if duration_micros(size) % duration_micros(slide) == 0:
        views = views.groupBy(tumbling_start(F.col("event_ts"), slide).alias("event_ts"), "region").agg(n.alias("n"))
    w = hopping_windows(F.col("event_ts"), size, slide)
    return (
        views.groupBy(w.alias("window"), "region")
        .agg(n.alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "region", "count")
    )


def window_count_updates(
    enriched: DataFrame,
    arrival: Sequence[str] = (),
    size: str = "7 seconds",
    slide: str = "1 second",
) -> DataFrame:
    """Every running count a per-record counter emits: ``(window_start, region, count)``.

    For each view and each of its windows there is one row, whose ``count`` is the number of views of
    that window and region so far.  In whatever order views come, a window with n views gives the counts
    1 to n.  So ``arrival``, the columns of that order, changes nothing, and only window and region are
    exchanged and sorted.

    Views are exchanged before they are repeated for each of their windows: a task gets the views of
    a region for ``WINDOWS_AT_ONCE`` neighbouring windows, so few are needed by two tasks, and no
    key grows with the data's time span.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    span = WINDOWS_AT_ONCE * slide_us
    views = enriched.select("region", F.unix_micros("event_ts").alias("_at"))
    last = F.col("_at") - F.pmod("_at", F.lit(slide_us))
    first = last - F.floor((F.lit(size_us - 1) - F.pmod("_at", F.lit(slide_us))) / slide_us) * slide_us
    views = views.select("region", first.alias("_first"), last.alias("_last")).where("_first <= _last")
    spans = F.sequence(F.floor(F.col("_first") / span), F.floor(F.col("_last") / span))
    # A fixed number of tasks: merged by the size of what is exchanged, they would have to sort many times that.
    tasks = int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = views.withColumn("_span", F.explode(spans)).repartition(tasks, "_span", "region")
    starts = F.sequence(
        F.greatest("_first", F.col("_span") * span), F.least("_last", F.col("_span") * span + (span - slide_us)), F.lit(slide_us)
    )
    per_window = dealt.select("_span", "region", F.explode(starts).alias("_start"))
    any_order = Window.partitionBy("_start", "region", "_span").orderBy("_start")
    return per_window.select(
        F.timestamp_micros("_start").alias("window_start"),
        "region",
        F.row_number().over(any_order).cast("long").alias("count"),
    )


def region_peaks(counts: DataFrame) -> DataFrame:
    """``(region, peak)``: the largest window count of each region."""
    return counts.groupBy("region").agg(F.max("count").cast("long").alias("peak"))
