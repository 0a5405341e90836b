"""Ordered scans that stay parallel when one key holds most of the rows.

Several jobs need a value carried along an order within a key: the page a book line belongs
to (last footer seen), the stream time of a topic partition (largest earlier timestamp), the
region a user had at the moment of a view (last profile change).  A window partitioned by the
key alone would put every row of a hot key into one task.  ``blocked_scan`` instead cuts each
key into blocks (by offset range, line range or time bucket), scans every block in its own
window, and carries the result of all earlier blocks in through a small table of per-block
totals.  Only that table, one row per (key, block), is ever ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.sources.runs import RunFolder

_HOW = ("last", "max", "sum")


def blocked_scan(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str | Column],
    value: str,
    out: str,
    how: str = "last",
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: ``value`` accumulated over the rows before each row of its key.

    Rows are ordered by ``block`` and then ``order`` within ``keys``; ``block`` must rise with
    that order.  ``how`` is ``last`` (latest non-null value), ``max`` or ``sum``.  With
    ``include_current`` the row's own value counts, otherwise only strictly earlier rows do.
    The order must be total within a key for the result to be deterministic.

    ``df`` is read twice (the block scan and the per-block totals); pass a checkpointed or
    cheaply recomputed frame when producing it is expensive.
    """
    if how not in _HOW:
        raise ValueError(f"how must be one of {_HOW}")
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    end = Window.currentRow if include_current else -1
    in_block_w = (
        Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    )
    v = F.col(value)
    if how == "last":
        in_block = F.last(v, ignorenulls=True).over(in_block_w)
        total = F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))
    elif how == "max":
        in_block = F.max(v).over(in_block_w)
        total = F.max(v)
    else:
        in_block = F.sum(v).over(in_block_w)
        total = F.sum(v)

    scanned = df.withColumn("_in_block", in_block)
    totals = df.groupBy(*keys, block).agg(total.alias("_block_total"))
    before_w = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    if how == "last":
        carried = F.last("_block_total", ignorenulls=True).over(before_w)
    elif how == "max":
        carried = F.max("_block_total").over(before_w)
    else:
        carried = F.sum("_block_total").over(before_w)
    carry = totals.select(*keys, block, carried.alias("_carry"))

    joined = scanned.join(carry, on=[*keys, block], how="left")
    if how == "last":
        result = F.coalesce(F.col("_in_block"), F.col("_carry"))
    elif how == "max":
        result = F.greatest(F.col("_in_block"), F.col("_carry"))
    else:
        result = F.coalesce(F.col("_in_block"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(out, result).drop("_in_block", "_carry")


def top_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in a total ``order``, with their rank from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) every task first
    reduces each group to its own best ``k`` rows, so only those of a hot group meet in one task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
    return df.withColumn(out, rank).where(F.col(out) <= k)


def global_row_number(df: DataFrame, order: Sequence[str | Column], out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row in a total ``order``, without one task.

    Rows are range-partitioned and sorted on the order.  Each partition's rows are numbered
    locally through ``monotonically_increasing_id`` (partition index in the upper bits, row
    index below), and a table of per-partition row counts, one row per partition, turns the
    local numbers into global ones.  The order must be total so that ties cannot reorder.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    ordered = (
        df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
    )
    # Range boundaries come from a sample, so a second evaluation may cut elsewhere: write once.
    ordered = RunFolder(spark, "row-numbers").save(ordered, "ordered")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (
        ordered.join(F.broadcast(starts), "_pid")
        .withColumn(out, (F.col("_start") + local + 1).cast("long"))
        .drop("_mid", "_pid", "_start")
    )
