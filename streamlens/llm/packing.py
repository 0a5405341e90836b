"""Packing tokenized documents into training sequences of a fixed length.

Each task fits its own pieces best-fit; sequences that come out nearly full are done, and
the others travel on as items of their own, to fewer tasks each time, until one task is left or
they no longer fit together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import RunFolder, read_table, text_slices
from .tokens import RankEncoder, tokenizer_from_json

SEPARATOR_ID = 2
#: A sequence with at most this share of free room is done.
FREE_SHARE = 0.004
#: Open sequences that a task takes in, and pieces fitted at a time.
TAKEN_IN, BLOCK = 80_000, 500_000
#: Another round is worth it if the last one left at most this share of the sequences.
LEAST_GAIN = 0.99

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_FIELDS = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
SEQUENCE_FIELDS = [("filled", pa.int32()), ("open", pa.bool_()), ("pieces", pa.list_(pa.struct(PIECE_FIELDS)))]
SEQUENCE = f"filled int, open boolean, pieces array<struct<{PIECE.replace(' ', ':')}>>".replace(",:", ",")


def token_pieces(definition: str, length: int = 1024, separator: int = SEPARATOR_ID) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of ``doc_id, text`` to batches of pieces of ``length`` tokens.

    They hold every document's ids and a separator.  Only documents longer than ``length``
    are cut, and then the first piece takes what the full ones leave over.  A null text is
    empty: its document is the separator alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankEncoder(definition)
        end = np.array([separator], "<u4")
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids = np.concatenate([ids, end])
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), PIECE_FIELDS)], schema=pa.schema(PIECE_FIELDS))

    return run


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Groups of item numbers, each at most ``length`` in all.

    The largest items go first, each into the open group with the least room that holds it.
    ``rooms`` has a bit for each amount of room that some group has.
    """
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        fitting = rooms >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            group = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, group = length, []
        group.append(item)
        room -= sizes[item]
        by_room.setdefault(room, []).append(group)
        rooms |= 1 << room
    return [group for groups in by_room.values() for group in groups]


def _fit(length: int):
    """Fit items (sequences so far, with their pieces) and say which results stay open."""

    def fit(filled: list[int], pieces: list[list]) -> pd.DataFrame:
        groups = best_fit(filled, length)
        totals = [sum(filled[i] for i in group) for group in groups]
        return pd.DataFrame({
            "filled": totals,
            "open": [length - total > FREE_SHARE * length for total in totals],
            "pieces": [[piece for i in group for piece in pieces[i]] for group in groups],
        })

    return fit


def pack(rows: DataFrame, folder: RunFolder, length: int = 1024, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Place every piece: its columns, ``sequence_id`` and the ``offset`` in that sequence.

    ``rows`` are pieces, or what ``cut`` makes pieces of.  That happens in the Python process
    that fits them, as a second one for each task would stay in memory after it.

    A task takes in about ``TAKEN_IN`` open sequences, whatever the input; more of them go to
    more tasks, and meet others in the next round.
    """
    fit = _fit(length)

    def fit_pieces(waiting: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(fit([p[3] for p in waiting], [[p] for p in waiting]), pa.schema(SEQUENCE_FIELDS), preserve_index=False)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in cut(batches):
            waiting += zip(*(column.to_pylist() for column in batch.columns))
            if len(waiting) >= BLOCK:
                yield fit_pieces(waiting)
                waiting = []
        if waiting:
            yield fit_pieces(waiting)

    def again(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = [(row.filled, [tuple(p.values()) if isinstance(p, dict) else tuple(p) for p in row.pieces]) for frame in frames for row in frame.itertuples()]
        if taken:
            yield fit(*map(list, zip(*taken)))

    levels = [folder.save(rows.mapInArrow(first, SEQUENCE), "sequences-0")]
    left = levels[0].where("open").count()
    while left:
        tasks = -(-left // TAKEN_IN)
        merged = levels[-1].where("open").repartition(tasks).mapInPandas(again, SEQUENCE)
        levels.append(folder.save(merged, f"sequences-{len(levels)}"))
        before, (after, left) = left, levels[-1].agg(F.count("*"), F.count_if("open")).first()
        if tasks == 1 or after > LEAST_GAIN * before:
            break
    done = levels[-1]
    for level in levels[:-1]:
        done = done.unionByName(level.where("not open"))
    places = "transform(sequence(0, size(pieces) - 1), i -> aggregate(slice(pieces, 1, i), 0L, (a, p) -> a + p.length))"
    return (
        done.withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("place", F.explode(F.arrays_zip("pieces", F.expr(places).alias("offset"))))
        .select("place.pieces.*", "sequence_id", F.col("place.offset").alias("offset"))
    )


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None, length: int = 1024) -> DataFrame:
    definition = tokenizer_from_json(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return pack(texts, RunFolder(spark, "packing"), length, token_pieces(definition, length))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 1024 tokens."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"))
