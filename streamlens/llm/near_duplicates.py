"""Near-duplicate documents: circulant MinHash finds candidates, full shingle sets decide.

Documents with equal sets fold into one class first.  Classes that share a signature band
form families, and inside a family every two classes are compared on their whole sets, in
blocks, so that a large family is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, spanning_links
from .shingles import CirculantMinHash, WordHashes, mix, shingle_set
from .storage import RunFolder, read_table, text_slices

#: 32 bands of 5 coordinates miss a pair of similarity 0.8 three times in a million.
BANDS, BAND_ROWS = 32, 5
#: 64-bit words of the table that tells which texts are needed again (8 MB).
ID_WORDS = 1 << 20
#: Documents and shingles in a block of a family.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 1 << 20


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands``: set size, a 128-bit key of the set, and band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, minhash = WordHashes(), CirculantMinHash(BANDS * BAND_ROWS)
        number = np.arange(BANDS, dtype=np.uint64)
        for batch in text_slices(batches, "text"):
            sizes, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, hashes, words)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    bands.append(None)
                    continue
                keys.append(np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)).sum()]).tobytes())
                total = number
                for row in minhash.signature(shingles).astype(np.uint64).reshape(BANDS, BAND_ROWS).T:
                    total = mix(total + row)
                bands.append(total.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(documents: DataFrame, words: int) -> DataFrame:
    """``shingles``, the packed sorted set, in place of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches, "text"):
            sets = [shingle_set(text, hashes, words).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("doc_id"), pa.array(sets, pa.binary())], ["family", "doc_id", "shingles"])

    return documents.select("family", "doc_id", "text").mapInArrow(run, "family long, doc_id long, shingles binary")


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every two sets, as products of blocks of an incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1
    place = np.cumsum(often) - 1
    used = often[column]
    owner, column = owner[used], place[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        total += part @ part.T
    total[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return total.astype(np.int64)


def _links_in_blocks(percent: int):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        """Links between the documents of two blocks, reduced to one link each to the least reachable document."""
        frame = frame.sort_values("doc_id")
        sets = [np.frombuffer(s, np.uint64) for s in frame.shingles]
        sizes = np.array([len(s) for s in sets])
        both = shared_counts(sets)
        a, b = np.nonzero(100 * both >= percent * (sizes[:, None] + sizes - both))
        root = spanning_links(a, b, len(sets))
        ids = frame.doc_id.to_numpy()
        return pd.DataFrame({"a": ids[root], "b": ids}).query("a != b")

    return links


def likely_rows(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows whose ``doc_id`` is in ``ids``, and some others.

    Each id sets one bit of a table with at most ``ID_WORDS`` rows, which every task holds, so
    that texts which aren't needed stay out of the exchange of a join.  Past some ten million
    ids more and more other rows pass too, and the join after it does all the work.
    """
    place = F.xxhash64("doc_id")
    word, bit = F.pmod(F.shiftright(place, 6), F.lit(ID_WORDS)), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")
    table = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = documents.withColumns({"word": word, "bit": bit})
    return marked.join(F.broadcast(table), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when their sets of distinct shingles share at least ``percent``
    per cent of their union.  ``component_id`` is the least id that links lead to, and that
    document is the one kept.  Texts without words, and rows without an id, are linked with
    nothing and kept.
    """
    folder = RunFolder(spark, "near-duplicates")
    signed = folder.save(signatures(documents, words), "signatures")
    known = signed.where("set_key is not null and doc_id is not null")
    classes = folder.save(known.groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "classes")
    member = known.select("doc_id", "set_key", "n_shingles", "bands").join(classes, "set_key")
    banded = member.where("doc_id = class_id").select("class_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class_id").alias("a"), F.max("class_id").alias("last")).where("a < last")
    met = banded.join(hubs, "band").select("a", F.col("class_id").alias("b"))
    families = folder.save(connected_components(met, folder, "families").select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "families")

    texts = likely_rows(documents.select(F.col("doc_id").cast("long"), "text"), families).join(families, "doc_id")
    sets = folder.save(_full_sets(texts, words).dropDuplicates(["doc_id", "shingles"]), "sets")
    blocks = sets.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum(F.length("shingles") / 8) / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.explode(F.expr("sequence(0, blocks - 1)"))
    paired = sets.join(blocks, "family").withColumn("own", own).withColumn("other", other).select(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles"
    )
    links = folder.save(paired.groupBy("family", "i", "j").applyInPandas(_links_in_blocks(percent), "a long, b long"), "links")
    reached = connected_components(links, folder, "components").select(F.col("node").alias("class_id"), "component")

    folder.free_shuffles()
    of_class = classes.join(reached, "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id"))
    return signed.drop("bands").join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"), words=4)
