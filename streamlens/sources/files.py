"""Text files, whole or as the numbered lines that the book jobs take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_text_files(lines: DataFrame, path: str) -> str:
    """Write ``(source_id, line_no, line)`` under ``path``, one UTF-8 file for each source in a folder of its name.

    Lines are in order, each followed by a line feed.  ``read_source_lines`` restores the sources' names.
    """
    ordered = lines.repartition("source_id").sortWithinPartitions("source_id", "line_no")
    ordered.select("source_id", "line").write.partitionBy("source_id").option("lineSep", "\n").text(path)
    return path


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``(source_id, text)``: each file at ``path`` as it is stored, named by its full path."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("source_id"), F.col("value").alias("text"))


def _numbered(files: DataFrame, *keep: str) -> DataFrame:
    """Lines with their number in their file, from a scan that may read a file in several splits.

    Rows of a split come one after the other, so a line's place in it follows from
    ``monotonically_increasing_id``.  Only a table with a row for each split is ever ordered; it
    says how many lines the earlier splits of the file have.
    """
    split = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    placed = files.select(*split, *keep, F.regexp_replace("value", r"\r\z", "").alias("line")).withColumn("at", F.monotonically_increasing_id())
    splits = placed.groupBy("file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("file", "split", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, ["file", "split"]).withColumn("line_no", F.col("at") + F.col("shift"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(source_id, line_no, line)``: the lines of each file at ``path``, numbered from 0 and named by full path.

    Lines end with a line feed, with or without a carriage return before it.  Blank lines
    count; the end of the last line starts no further one, and an empty file has no lines.  A
    large file is read in splits by many tasks.  A byte-order mark at its start is left out.
    """
    lines = _numbered(spark.read.text(path, lineSep="\n"))
    return lines.select(F.col("file").alias("source_id"), "line_no", "line")


def read_source_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of files that ``write_text_files`` wrote, under the names of their sources."""
    files = spark.read.schema("value string, source_id string").text(path, lineSep="\n")
    return _numbered(files, "source_id").select("source_id", "line_no", "line")
