"""Near-equal embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points.  The inverted lists hold the vectors
that have the same three pivots among their nearest seven, so vectors that meet in a list share
at least three; their cosine is then computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, spanning_links
from .storage import RunFolder, read_table

#: Reference points, how many of them describe a vector, and how many must be shared.
PIVOTS, NEAREST, SHARED = 256, 7, 3
#: Vectors of one list that are compared at a time, and rows that one task group takes on average.
BLOCK, GROUP_ROWS = 512, 20_000
CHOICES = np.array(list(combinations(range(NEAREST), SHARED)))


def reference_points(dimensions: int) -> np.ndarray:
    """Fixed random directions: every run and every task makes the same ones."""
    points = np.random.default_rng(dimensions).normal(size=(PIVOTS, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def nearest_pivots(units: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest reference points, in rising order."""
    near = np.argpartition(-(units @ reference_points(units.shape[1]).T), NEAREST, axis=1)[:, :NEAREST]
    return np.sort(near, axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as packed doubles, and the keys of their pivot lists; null where a vector links with nothing."""
    for batch in batches:
        units, lists = [None] * batch.num_rows, [None] * batch.num_rows
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for row, (label, value) in enumerate(zip(batch.column("label").to_pylist(), batch.column("embedding"))):
            if label is None or not value.is_valid or not len(value) or value.values.null_count:
                continue
            vector = value.values.to_numpy(zero_copy_only=False).astype(float)
            if np.isfinite(vector).all() and vector.any():
                vector = vector / np.abs(vector).max()
                by_size.setdefault(len(vector), []).append((row, vector / np.linalg.norm(vector)))
        for found in by_size.values():
            near = nearest_pivots(np.array([unit for _, unit in found]))
            keys = near[:, CHOICES] @ PIVOTS ** np.arange(SHARED)
            for (row, unit), own in zip(found, keys):
                units[row], lists[row] = unit.tobytes(), own
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
            ["vec_id", "label", "unit", "lists"],
        )


def _links(least: float):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        """Links found in one group of pivot lists.

        For each vector of a list: how many other vectors it is linked with, and the least one
        that links lead to.  A pair that shares more pivots meets in several lists and counts
        in the one of its three lowest shared pivots.
        """
        frame = frame.sort_values(["list_id", "i", "j", "class_id"])
        units = [np.frombuffer(u) for u in frame.unit]
        ids, copies, own, list_key = (frame[c].to_numpy() for c in ("class_id", "copies", "own", "list_key"))
        first, second = frame.i.to_numpy(), frame.j.to_numpy()
        new = (frame[["list_id", "i", "j"]].diff() != 0).any(axis=1).to_numpy()
        starts = np.append(np.flatnonzero(new), len(frame))
        out = []
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start < 2:
                continue
            block = np.array(units[start:end])
            a, b = np.nonzero(np.triu(block @ block.T >= least, 1))
            if first[start] != second[start]:  # pairs within one block are left to the task that has it alone
                crossing = own[start:end][a] != own[start:end][b]
                a, b = a[crossing], b[crossing]
            if not len(a):
                continue
            near = nearest_pivots(block)
            counted = np.empty(len(a), bool)
            for at in range(0, len(a), 50_000):
                x, y = near[a[at : at + 50_000]], near[b[at : at + 50_000]]
                both = (x[:, :, None] == y[:, None, :]).any(2)
                lowest = np.argsort(~both, axis=1, kind="stable")[:, :SHARED]
                counted[at : at + 50_000] = np.take_along_axis(x, lowest, 1) @ PIVOTS ** np.arange(SHARED) == list_key[start]
            a, b = a[counted], b[counted]
            size = end - start
            number = np.bincount(a, copies[start:end][b], size) + np.bincount(b, copies[start:end][a], size)
            linked = np.flatnonzero(number)
            out.append(pd.DataFrame({"class_id": ids[start:end][linked], "links": number[linked].astype(int), "least": ids[start:end][spanning_links(a, b, size)[linked]]}))
        return pd.concat(out) if out else pd.DataFrame({"class_id": [], "links": [], "least": []}, dtype="int64")

    return links


def near_equal_groups(spark: SparkSession, embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Vectors with the same ``label`` and length are linked from a cosine of ``least`` on.  Null
    and zero vectors, those with null or non-finite components, and rows without a label or an
    id are linked with nothing and kept.  ``n_links`` counts every other row that is linked,
    copies included.
    """
    folder = RunFolder(spark, "embeddings")
    columns = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
    described = folder.save(columns.mapInArrow(_describe, "vec_id long, label long, unit binary, lists array<long>"), "described")
    known = described.where("unit is not null and vec_id is not null")
    classes = folder.save(known.groupBy("label", "unit").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "classes")

    single = known.join(classes.select("class_id", "copies"), known.vec_id == F.col("class_id")).dropDuplicates(["class_id"]).select("label", "class_id", "copies", "unit", "lists")
    listed = single.select("class_id", "label", F.length("unit").alias("bytes"), F.explode("lists").alias("list_key")).withColumn("list_id", F.xxhash64("label", "bytes", "list_key"))
    shared = listed.groupBy("list_id").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = listed.join(shared, "list_id").select("list_id", "list_key", "class_id", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    placed = folder.save(
        met.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("list_id", "list_key", "class_id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), "lists",
    )
    groups = placed.count() // GROUP_ROWS + 1
    found = folder.save(
        placed.join(single.select("class_id", "copies", "unit"), "class_id")
        .groupBy(F.pmod(F.xxhash64("list_id", "i", "j"), F.lit(groups))).applyInPandas(_links(least), "class_id long, links long, least long"), "links",
    )
    reached = connected_components(found.select(F.col("class_id").alias("a"), F.col("least").alias("b")), folder, "components")
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    result = (
        classes.join(counts, "class_id", "left").join(reached.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    component = F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("component_id")), F.col("vec_id"))
    return described.join(result, ["label", "unit"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal embeddings that every vector belongs to."""
    return near_equal_groups(spark, read_table(spark, tables_dir, "embeddings"))
