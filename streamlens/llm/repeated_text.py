"""Exact removal of passages that an earlier document already has, byte for byte.

A suffix array would put all suffixes in order; here they are ordered only as far as the
threshold length, by radix passes from the most significant digit on, and a pass takes on only
suffixes whose group is not settled.  Equal groups are then exactly the repeated windows.

The first digit of a window is its least 24-byte substring (by hash).  Neighbouring windows
mostly share it, so a whole run of them is one item, and equal runs hold equal windows.  Only
where runs with the same first digit differ are their windows told apart one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import mix
from .storage import RunFolder, columns_of, read_table, text_slices

LENGTH, DIGIT = 50, 24
#: Text per group of the first radix digit.
PART_BYTES = 16 << 20
#: Text that a task asks about at a time, and text whose runs it finds at a time, or one longer text.
#: Finding runs takes some 80 times as much memory as the text.
ASKED_BYTES, SLICE_BYTES = 2 << 20, 1 << 19
#: Items (document, first digit, key) packed by group; what is found out about them, by group of documents.
GROUPS = "part int, docs binary, counts binary, digits binary, keys binary"
FINDINGS = "part int, docs binary, counts binary, keys binary, settled boolean"
FOUND = [column.split()[0] for column in FINDINGS.split(", ")]


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on as one number; ``data`` has 8 spare bytes at its end."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def window_keys(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """64-bit keys of the windows of ``LENGTH`` bytes that start at ``at``."""
    total = np.full(len(at), LENGTH, np.uint64)
    for shift in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        total = mix(total + words[at + shift])
    return total


@dataclass
class Runs:
    """Runs of neighbouring windows with the same least substring, in text order."""

    words: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    digit: np.ndarray
    key: np.ndarray


def find_runs(texts: list[bytes]) -> tuple[Runs, np.ndarray]:
    """The runs of all texts, whose bytes lie end to end, and where each text starts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH + 8), np.uint8)
    words = _words(data)
    total = int(sizes.sum())
    value = words[:total] * np.uint64(0x9E3779B97F4A7C15) + words[8 : total + 8] * np.uint64(0xC2B2AE3D27D4EB4F) + words[16 : total + 16] * np.uint64(0x165667B19E3779F9)
    value = mix(value)
    least = (value & np.uint64(0xFFFFFFFF00000000)) | np.arange(total, dtype=np.uint64)
    span, width = LENGTH - DIGIT + 1, 1
    while 2 * width <= span:
        least[: total - width] = np.minimum(least[: total - width], least[width:])
        width *= 2
    rest = span - width
    least[: total - rest] = np.minimum(least[: total - rest], least[rest:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(total) <= (starts + sizes)[text] - LENGTH
    window = np.flatnonzero(inside)
    if not len(window):
        none = np.array([], np.int64)
        return Runs(words, none, none, none, none.astype(np.uint64), none.astype(np.uint64)), starts
    new = np.append(True, (np.diff(place[window]) != 0) | (np.diff(text[window]) != 0))
    first = window[new]
    last = window[np.append(np.flatnonzero(new)[1:] - 1, len(window) - 1)]
    key = mix(window_keys(words, first) + mix(window_keys(words, last) + (last - first).astype(np.uint64)))
    return Runs(words, text[first], first, last, value[place[first]], key), starts


def _bundles(group: np.ndarray, docs: np.ndarray, keys: np.ndarray, digits: np.ndarray | None = None) -> Iterator[tuple]:
    """One row for each group number, with its items packed in the order of their documents."""
    order = np.lexsort((docs, group))
    edges = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if len(order) else []
    for start, end in zip(edges, [*edges[1:], len(order)]):
        own = order[start:end]
        names, counts = np.unique(docs[own], return_counts=True)
        yield (
            int(group[own[0]]), names.astype("<i8").tobytes(), counts.astype("<u4").tobytes(),
            None if digits is None else digits[own].astype("<u4").tobytes(), keys[own].tobytes(),
        )


def _ask(docs: np.ndarray, digits: np.ndarray, keys: np.ndarray, parts: int) -> Iterator[tuple]:
    """Rows of ``GROUPS``: the least document of each key for the digit's group, and what is settled already.

    A key that several of these documents have is repeated in all but the least one, so only
    that one goes on.  A passage in very many documents is thus thinned out before any shuffle.
    What is settled goes to negative group numbers.
    """
    order = np.lexsort((docs, keys))
    docs, digits, keys = docs[order], digits[order], keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    later = docs > docs[new][np.cumsum(new) - 1]
    yield from _bundles(-1 - docs[later] % parts, docs[later], keys[later])
    yield from _bundles((digits[new] >> np.uint64(32)).astype(np.int64) % parts, docs[new], keys[new], digits[new])


def _items(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The documents and keys of packed rows."""
    return np.repeat(_joined(frame.docs, "<i8"), _joined(frame.counts, "<u4")), _joined(frame["keys"], "<u8")


def _joined(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _settle(parts: int):
    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        """For one group of first digits: the keys that each document repeats, and those left unsettled.

        A key is unsettled when another document has the same digit with a different key.
        """
        if frame.part.iloc[0] < 0:
            return frame.assign(part=-1 - frame.part, settled=True)[FOUND]
        (docs, keys), digits = _items(frame), _joined(frame.digits, "<u4")
        order = np.lexsort((docs, keys))
        docs, digits, keys = docs[order], digits[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        later = docs > docs[new][np.cumsum(new) - 1]
        rows = [(*row, True) for row in _bundles(docs[later] % parts, docs[later], keys[later])]
        docs, digits, keys = docs[new], digits[new], keys[new]
        order = np.argsort(digits, kind="stable")
        docs, digits, keys = docs[order], digits[order], keys[order]
        start = np.flatnonzero(np.append(True, digits[1:] != digits[:-1]))
        many = np.minimum.reduceat(docs, start) < np.maximum.reduceat(docs, start)
        shared = np.repeat(many, np.diff(np.append(start, len(docs))))
        rows += [(*row, False) for row in _bundles(docs[shared] % parts, docs[shared], keys[shared])]
        return pd.DataFrame(rows, columns=["part", "docs", "counts", "digits", "keys", "settled"])[FOUND]

    return settle


def _by_document(frame: pd.DataFrame) -> pd.DataFrame:
    """One row per document with all its repeated and unsettled keys."""
    columns = {}
    for name, chosen in (("repeated", frame[frame.settled]), ("unsettled", frame[~frame.settled])):
        docs, keys = _items(chosen)
        order = np.argsort(docs, kind="stable")
        names, first = np.unique(docs[order], return_index=True)
        keys = keys[order]
        columns[name] = pd.Series([keys[a:b].tobytes() for a, b in zip(first, [*first[1:], len(keys)])], names, dtype=object)
    out = pd.DataFrame(columns)
    return out.where(out.notna(), None).rename_axis("doc_id").reset_index()


def _answers(asked: DataFrame, parts: int) -> DataFrame:
    found = asked.groupBy("part").applyInPandas(_settle(parts), FINDINGS)
    return found.groupBy("part").applyInPandas(_by_document, "doc_id long, repeated binary, unsettled binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in GROUPS.split(", ")])


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [(text or "").encode() for text in batch.column("text").to_pylist()]


def _keys(value: bytes | None) -> np.ndarray:
    return np.frombuffer(value or b"", "<u8")


def _marked(runs: Runs, chosen: np.ndarray) -> np.ndarray:
    """Every window start in the chosen runs."""
    first, length = runs.first[chosen], (runs.last - runs.first + 1)[chosen]
    return np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())


def _of_own(runs: Runs, keys: list[np.ndarray]) -> np.ndarray:
    """Which runs have their key among those listed for their own text."""
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys]).astype(np.uint64)
    listed = mix(np.concatenate([*keys, np.array([], np.uint64)]) + owner)
    return np.isin(mix(runs.key + runs.text.astype(np.uint64)), listed)


def _all_runs(batch: pa.RecordBatch, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return batch.column("doc_id").to_numpy()[runs.text], runs.digit, runs.key


def _unsettled_windows(batch: pa.RecordBatch, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chosen = _of_own(runs, [_keys(v) for v in batch.column("unsettled").to_pylist()])
    text = np.repeat(runs.text[chosen], (runs.last - runs.first + 1)[chosen])
    keys = window_keys(runs.words, _marked(runs, chosen))
    return batch.column("doc_id").to_numpy()[text], keys, keys


def _questions(batches: Iterator[pa.RecordBatch], items: Callable, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``GROUPS`` for what ``items`` takes from the runs: documents, digits and keys.

    Runs are found in small slices, as that takes the most memory, and asked about together.
    """
    for batch in text_slices(batches, "text", ASKED_BYTES):
        found = [items(part, find_runs(_texts(part))[0]) for part in text_slices([batch], "text", SLICE_BYTES)]
        yield _batch(list(_ask(*map(np.concatenate, zip(*found)), parts)))


def remove_repeats(spark: SparkSession, documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``row`` (the input row), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A byte goes when a string of 50 bytes around it also starts in a document with a smaller
    ``doc_id``, judged on the input.  A null text is empty.  Rows without an id lose nothing and
    take nothing from others.  ``whole_characters`` also drops what a cut leaves of a character.
    """
    folder = RunFolder(spark, "repeated-text")
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and octet_length(text) >= 50")
    parts = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _questions(batches, _all_runs, parts)

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _questions(batches, _unsettled_windows, parts)

    by_run = folder.save(_answers(texts.mapInArrow(first_pass, GROUPS), parts), "runs")
    unsettled = by_run.where("unsettled is not null").select("doc_id", "unsettled")
    by_window = folder.save(_answers(texts.join(unsettled, "doc_id").mapInArrow(second_pass, GROUPS), parts), "windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            data = _texts(batch)
            repeated, unsettled, windows = ([_keys(v) for v in batch.column(c).to_pylist()] for c in ("repeated", "unsettled", "windows"))
            touched = [i for i in range(len(data)) if len(repeated[i]) or len(windows[i])]
            removed, spans, kept = [0] * len(data), [0] * len(data), list(data)
            if touched:
                pick = lambda column: [column[i] for i in touched]
                runs, starts = find_runs(pick(data))
                whole, opened = _of_own(runs, pick(repeated)), _of_own(runs, pick(unsettled))
                at = _marked(runs, opened & ~whole)
                text = np.repeat(runs.text, (runs.last - runs.first + 1) * (opened & ~whole))
                single = Runs(runs.words, text, at, at, at, window_keys(runs.words, at))
                hit = at[_of_own(single, pick(windows))]
                edge = np.zeros(sum(map(len, pick(data))) + 1, np.int32)
                np.add.at(edge, np.concatenate([runs.first[whole], hit]), 1)
                np.add.at(edge, np.concatenate([runs.last[whole], hit]) + LENGTH, -1)
                gone = np.cumsum(edge[:-1]) > 0
                for i, start in zip(touched, starts):
                    own = gone[start : start + len(data[i])]
                    removed[i] = int(own.sum())
                    spans[i] = int((own & ~np.append(False, own[:-1])).sum())
                    kept[i] = np.frombuffer(data[i], np.uint8)[~own].tobytes()
                    if whole_characters:
                        kept[i] = kept[i].decode(errors="ignore").encode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([len(d) for d in data], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    folder.free_shuffles()
    found = by_run.join(by_window.select("doc_id", F.col("repeated").alias("windows")), "doc_id", "left")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*columns_of(documents.drop("text"))).alias("row"))
    result = T.StructType([T.StructField("row", rows.schema["row"].dataType)])
    for name in ("n_bytes", "n_removed", "n_spans"):
        result = result.add(name, "long")
    return rows.join(found, "doc_id", "left").drop("doc_id").mapInArrow(cut, result.add("kept", "binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of what is left."""
    cut = remove_repeats(spark, read_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
