"""Keyword monitor and word counts over a text stream.

Lines arrive as records ``(partition, offset, ts, value)``.  Tokens come from one of the
tokenizers in ``streamlens.functions.text``; the keyword monitor uses ``nonword`` tokens,
labels each one as the keyword or a catch-all label, and counts labels per tumbling window
of record time.

Counting jobs avoid shuffling tokens where they can: a line's label counts are computed in
place from its token array, copies of a record are collapsed on fixed-width per-record
results, and the window totals are summed with partial (map-side) aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import tokens, word_tokens
from streamlens.functions.time import duration_micros, tumbling_start
from streamlens.operators.scan import blocked_scan
from streamlens.sources.runs import RunFolder
from streamlens.sources.tables import RECORD_ID, distinct_records

KEYWORD = "harry"
OTHER_LABEL = "temp"
# A maximal run of the characters the nonword tokenizer keeps, and a line starting with a separator.
WORD_RUN = "[A-Za-z0-9_]+"
LEADING_SEPARATOR = "^[^A-Za-z0-9_]"


def tokenize(records: DataFrame, mode: str = "nonword", text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``(*keep, pos, term)``; ``pos`` is the 0-based token position.

    Copies of a record are collapsed first; a null line yields no rows.
    """
    keep = list(keep if keep is not None else RECORD_ID)
    lines = distinct_records(records.select(*dict.fromkeys([*keep, *RECORD_ID, text])))
    return lines.select(*keep, F.posexplode(tokens(text, mode)).alias("pos", "term")).withColumn(
        "pos", F.col("pos").cast("long")
    )


def keyword_label(term: Column, keyword: str = KEYWORD, match: str = "substring", other: str = OTHER_LABEL) -> Column:
    """The keyword when ``term`` contains it (``substring``) or equals it (``exact``), else ``other``."""
    if match == "substring":
        hit = term.contains(keyword)
    elif match == "exact":
        hit = term == F.lit(keyword)
    else:
        raise ValueError("match must be 'substring' or 'exact'")
    return F.when(hit, F.lit(keyword)).otherwise(F.lit(other))


def label_keyword(token_rows: DataFrame, keyword: str = KEYWORD, match: str = "substring", other: str = OTHER_LABEL) -> DataFrame:
    """Add ``label`` to token rows."""
    return token_rows.withColumn("label", keyword_label(F.col("term"), keyword, match, other))


def filter_keyword(token_rows: DataFrame, keyword: str = KEYWORD, match: str = "substring") -> DataFrame:
    """Keep token rows whose term contains (or equals) the keyword."""
    term = F.col("term")
    return token_rows.where(term.contains(keyword) if match == "substring" else term == F.lit(keyword))


def record_keyword_counts(
    records: DataFrame,
    keyword: str = KEYWORD,
    size: str = "5 seconds",
    match: str = "substring",
    keep_empty: bool = True,
) -> DataFrame:
    """Per record: ``(partition, offset, ts, window_start, n_keyword, n_other)``.

    The counts equal those of the line's nonword tokens (see ``nonword_tokens``) but are
    computed with regular-expression counts that stay inside generated code: non-empty
    tokens are the maximal runs of word characters; an empty token is the whole of an empty
    line or the piece before a leading separator.
    """
    if match not in ("substring", "exact"):
        raise ValueError("match must be 'substring' or 'exact'")
    lowered = F.lower(F.col("value"))
    runs = F.size(F.regexp_extract_all(lowered, F.lit(WORD_RUN), 0))
    leading_empty = lowered.rlike(LEADING_SEPARATOR) & (runs > 0)
    n_empty = F.when(lowered == F.lit(""), 1).when(leading_empty, 1).otherwise(0)
    n_all = runs + n_empty if keep_empty else runs
    if keyword == "":
        n_hit = n_all
    elif not re.fullmatch(r"[a-z0-9_]+", keyword):
        n_hit = F.lit(0)
    elif match == "substring":
        n_hit = F.size(F.regexp_extract_all(lowered, F.lit(f"[A-Za-z0-9_]*{keyword}[A-Za-z0-9_]*"), 0))
    else:
        n_hit = F.size(F.regexp_extract_all(lowered, F.lit(f"(?<![A-Za-z0-9_]){keyword}(?![A-Za-z0-9_])"), 0))
    n_all = F.coalesce(n_all, F.lit(0))
    n_hit = F.coalesce(n_hit, F.lit(0))
    return records.select(
        "partition",
        "offset",
        "ts",
        tumbling_start(F.col("ts"), size).alias("window_start"),
        n_hit.cast("long").alias("n_keyword"),
        (n_all - n_hit).cast("long").alias("n_other"),
    )


def collapse_copies(per_record: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``(partition, offset)`` of fixed-width per-record results.

    Copies are equal, so ``max`` of each column picks the record's value; with only numeric
    and timestamp columns this plans as a hash aggregate with a partial stage.
    """
    return per_record.groupBy(*RECORD_ID).agg(*[F.max(c).alias(c) for c in cols])


def label_rows(
    window_totals: DataFrame, keyword: str = KEYWORD, other: str = OTHER_LABEL, size: str = "5 seconds", by: Sequence[str] = ()
) -> DataFrame:
    """Turn ``(*by, window_start, n_keyword, n_other)`` totals into ``(*by, window_start, window_end, label, count)`` rows, dropping zeros."""
    pairs = F.explode(
        F.array(
            F.struct(F.lit(keyword).alias("label"), F.col("n_keyword").alias("count")),
            F.struct(F.lit(other).alias("label"), F.col("n_other").alias("count")),
        )
    )
    return (
        window_totals.select(*by, "window_start", pairs.alias("p"))
        .select(
            *by,
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(duration_micros(size))).alias("window_end"),
            F.col("p.label").alias("label"),
            F.col("p.count").cast("long").alias("count"),
        )
        .where(F.col("count") > 0)
    )


def keyword_window_counts(
    records: DataFrame,
    keyword: str = KEYWORD,
    size: str = "5 seconds",
    match: str = "substring",
    keep_empty: bool = True,
    other: str = OTHER_LABEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Tokens per label and tumbling window of record time, every record counted once.

    Returns ``(*by, window_start, window_end, label, count)``, one row per window and label that
    has at least one token.  ``by`` may name parts of the record id: ``partition`` shows how
    evenly the partitions advance.
    """
    per_record = record_keyword_counts(records, keyword, size, match, keep_empty)
    once = collapse_copies(per_record, ["window_start", "n_keyword", "n_other"])
    totals = once.groupBy(*by, "window_start").agg(
        F.sum("n_keyword").alias("n_keyword"), F.sum("n_other").alias("n_other")
    )
    return label_rows(totals, keyword, other, size, by)


def with_stream_time(records: DataFrame, block_offsets: int = 1_000_000) -> DataFrame:
    """Add ``stream_time``: the largest ``ts`` among records of the same partition with a lower offset.

    This is the per-partition stream time a record meets when the partition is read in
    offset order.  Offsets are cut into blocks so that a huge partition is scanned by many
    tasks.  Null for the first record of a partition.
    """
    blocked = records.withColumn("_block", F.floor(F.col("offset") / F.lit(block_offsets)))
    scanned = blocked_scan(
        blocked,
        keys=["partition"],
        block="_block",
        order=["offset"],
        value="ts",
        out="stream_time",
        how="max",
        include_current=False,
    )
    return scanned.drop("_block")


def late_records(records: DataFrame, size: str = "5 seconds", grace: str | int = 0, block_offsets: int = 1_000_000) -> DataFrame:
    """Records whose window had closed in their partition before they arrived.

    A record is late when its window end plus ``grace`` is at or before its stream time
    (see ``with_stream_time``).  Returns ``(partition, offset, ts, window_start, stream_time)``.
    """
    grace_us = duration_micros(grace) if grace else 0
    once = distinct_records(records.select("partition", "offset", "ts"))
    timed = with_stream_time(once, block_offsets).withColumn("window_start", tumbling_start(F.col("ts"), size))
    end_us = F.unix_micros("window_start") + F.lit(duration_micros(size) + grace_us)
    return timed.where(end_us <= F.unix_micros("stream_time")).select(
        "partition", "offset", "ts", "window_start", "stream_time"
    )


def final_keyword_window_counts(
    records: DataFrame,
    keyword: str = KEYWORD,
    size: str = "5 seconds",
    match: str = "substring",
    other: str = OTHER_LABEL,
    block_offsets: int = 1_000_000,
) -> DataFrame:
    """Keyword counts as a final-results monitor emits them, replayed in batch.

    Late records (see ``late_records``, zero grace) are ignored, and windows that end after
    the largest ``ts`` of the input are still open, so they have no row.
    """
    per_record = record_keyword_counts(records, keyword, size, match)
    once = collapse_copies(per_record, ["ts", "window_start", "n_keyword", "n_other"])
    # The stream-time scan reads its input twice; writing the small per-record counts
    # keeps tokenizing to one pass.
    once = RunFolder(records.sparkSession, "keyword-counts").write(once, "records")
    timed = with_stream_time(once, block_offsets)
    end_us = F.unix_micros("window_start") + F.lit(duration_micros(size))
    on_time = timed.where(F.col("stream_time").isNull() | (end_us > F.unix_micros("stream_time")))
    max_us = records.agg(F.max(F.unix_micros("ts"))).first()[0]
    closed = on_time.where(end_us <= F.lit(max_us if max_us is not None else -(2**62)))
    totals = closed.groupBy("window_start").agg(F.sum("n_keyword").alias("n_keyword"), F.sum("n_other").alias("n_other"))
    return label_rows(totals, keyword, other, size)


def keyword_series(window_counts: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """``(window_start, hits)``: the keyword's count per window, 0 where only other labels occur."""
    return window_counts.groupBy("window_start").agg(
        F.sum(F.when(F.col("label") == F.lit(keyword), F.col("count")).otherwise(F.lit(0))).cast("long").alias("hits")
    )


def count_keyword_per_line(records: DataFrame, keyword: str = "Harry") -> DataFrame:
    """``(partition, offset, n)``: words of each line equal to ``keyword``, case-sensitive."""
    n = F.coalesce(F.size(F.filter(word_tokens(F.col("value")), lambda t: t == F.lit(keyword))), F.lit(0))
    per_record = records.select("partition", "offset", n.cast("long").alias("n"))
    return collapse_copies(per_record, ["n"])


def word_count(records: DataFrame, size: str | None = None, drop_empty: bool = False) -> DataFrame:
    """Nonword token counts: ``(term, count)``, or ``(window_start, term, count)`` per tumbling window."""
    keep = ["partition", "offset", "ts"]
    toks = tokenize(records, "nonword", keep=keep)
    if drop_empty:
        toks = toks.where(F.col("term") != F.lit(""))
    if size is None:
        return toks.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    return toks.groupBy(tumbling_start(F.col("ts"), size).alias("window_start"), "term").agg(
        F.count(F.lit(1)).alias("count")
    )
