"""Tables, intermediate files and bounded samples shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.runs import RunFolder
from ..sources.tables import table_path


__all__ = ["RunFolder", "columns_of", "fold", "labelled_sample", "map_texts", "read_table", "text_slices", "with_texts"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def columns_of(df: DataFrame) -> list[Column]:
    """All columns, whatever dots or quotes their names have."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def labelled_sample(labels: DataFrame, label: str, rows: int, keep=None) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``rows`` documents, the same ones on every run.

    Documents come in the order of a hash of their id.  Labels other than 0 and 1 are left
    out, and so are documents with contradictory labels.  ``keep`` is a condition on
    ``doc_id`` that limits which labels may be learned from.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if keep is not None:
        known = known.where(keep)
    return (
        known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other"))
        .where("label = other").select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )


def with_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id, label, text`` of the sampled documents; the sample is bounded, so it is broadcast."""
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def fold(doc_id, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        edges = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [batch.num_rows]))
        for start, end in zip(edges[:-1], edges[1:]):
            yield batch.slice(start, end - start)


def map_texts(documents: DataFrame, make: Callable[[], Callable[[list], list]], columns: str, carry: bool = False, max_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id`` and what a function of the texts returns, a row for each document.

    Every task calls ``make`` once; its function takes a list of texts and returns an array for
    each of ``columns``.  ``carry`` adds the whole input row as the column ``document``.
    """
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *T.StructType.fromDDL(columns)])
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.struct(*columns_of(documents)).alias("document"))
    if carry:
        schema = schema.add("document", rows.schema["document"].dataType)
    kept = ["doc_id", *["document"] * carry]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = make()
        if carry:  # the text is part of the row, so it isn't sent a second time
            batches = (batch.append_column("text", batch.column("document").field("text")) for batch in batches)
        for batch in text_slices(batches, "text", max_bytes):
            first, *rest = map(batch.column, kept)
            yield pa.RecordBatch.from_arrays([first, *of_texts(batch.column("text").to_pylist()), *rest], schema.names)

    return rows.select(*kept, *["text"] * (not carry)).mapInArrow(run, schema)
