"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own features and its neighbours'.  A
document's score is the share of its length in good lines, each line counted by its
forward-backward marginal, and calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .linear import fit_sigmoid, sigmoid
from .storage import RunFolder, fold, labelled_sample, map_texts, read_table, text_slices, with_texts

#: Labelled documents to learn from at most, and lines of them all; a quarter of the documents calibrates.
#: A document whose lines would exceed what is left of the limit is passed over.
TRAINING_ROWS, TRAINING_LINES = 4000, 400_000
CLEARING_ROUNDS = 2
GOOD_FROM = 0.7
#: Byte classes whose share of a line is a feature: capitals, digits, symbols, marks, stops, letters.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=_~^\\/@+", b"!?", b".,;:'\"()-", b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))]
OWN_FEATURES = len(CLASSES) + 6


@dataclass
class LineField:
    weights: np.ndarray  # of a line's features, its predecessor's and its successor's
    change: np.ndarray  # 2 x 2: how likely each label is to follow each
    slope: float = 1.0
    shift: float = 0.0


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, byte length and text number of every line that has a word."""
    texts = [text or "" for text in texts]
    lines = [text.split("\n") for text in texts]
    data = np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    table = np.full(256, len(CLASSES) + 1, np.uint8)
    for number, members in enumerate(CLASSES):
        table[list(members)] = number
    table[[9, 10, 11, 12, 13, 32]] = len(CLASSES)
    kind = table[data]
    white = kind == len(CLASSES)
    begins = ~white & np.append(True, white[:-1])
    words = np.add.reduceat(begins, starts, dtype=np.int64)
    length = ends - starts
    size = np.maximum(length, 1)
    again = np.zeros((len(starts), 3))  # equals an earlier line; words equal to the one before; repeated words
    at = 0
    for own in lines:
        seen: set[str] = set()
        for at, line in enumerate(own, at):
            own_words = line.split()
            count = len(own_words) or 1
            again[at] = line in seen, sum(map(eq, own_words, own_words[1:])) / count, 1 - len(set(own_words)) / count
            seen.add(line)
        at += 1
    columns = [np.add.reduceat(kind == number, starts, dtype=np.int64) / size for number in range(len(CLASSES))]
    features = np.stack([*columns, np.log1p(words) / 5, size / np.maximum(words, 1) / 10, *again.T, np.ones(len(starts))], 1)
    text_of = np.repeat(np.arange(len(texts)), [len(own) for own in lines])
    used = words > 0
    return features[used], length[used], text_of[used]


def with_neighbours(features: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the lines before and after it in the same text (zeros at the ends)."""
    same = (text_of[1:] == text_of[:-1])[:, None]
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:] = features[:-1] * same
    after[:-1] = features[1:] * same
    return np.hstack([features, before, after])


def marginals(odds: np.ndarray, text_of: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for all texts at once: P(good) of every line, and expected label pairs (2 x 2).

    ``odds`` are the lines' own log-odds of good.  Texts run side by side, longest first.
    """
    if not len(odds):
        return odds, np.zeros((2, 2))
    starts = np.flatnonzero(np.append(True, np.diff(text_of) != 0))
    lengths = np.diff(np.append(starts, len(odds)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each place
    good = sigmoid(odds)
    own = np.stack([1 - good, good], 1)
    step = np.exp(change)
    forward, backward = own.copy(), np.ones_like(own)
    for place in range(1, lengths[0]):
        at = starts[: running[place]] + place
        reached = (forward[at - 1] @ step) * own[at]
        forward[at] = reached / reached.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for place in range(lengths[0] - 1, 0, -1):
        at = starts[: running[place]] + place
        ahead = own[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        back = ahead @ step.T
        backward[at - 1] = back / back.sum(1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(1), pairs


def _fit(features: np.ndarray, text_of: np.ndarray, labels: np.ndarray, steps: int = 80, rate: float = 0.2) -> LineField:
    """Maximum likelihood by Adam, with both labels weighing the same in the lines' weights."""
    width = features.shape[1]
    at = np.zeros(width + 4)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    follows = text_of[1:] == text_of[:-1]
    seen = np.bincount((2 * labels[:-1] + labels[1:])[follows].astype(int), minlength=4).reshape(2, 2)
    for step in range(1, steps + 1):
        good, pairs = marginals(features @ at[:width], text_of, at[width:].reshape(2, 2))
        slope = np.append(features.T @ (share * (good - labels)), ((pairs - seen) / max(seen.sum(), 1)).ravel()) + 1e-4 * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(at[:width], at[width:].reshape(2, 2))


def good_share(field: LineField, features: np.ndarray, length: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Length-weighted mean of the lines' marginals; 0 for a text without a word."""
    good, _ = marginals(with_neighbours(features, text_of) @ field.weights, text_of, field.change)
    return np.bincount(text_of, good * length, texts) / np.maximum(np.bincount(text_of, length, texts), 1)


def train(documents: DataFrame, sample: DataFrame) -> LineField:
    """Learn line labels from document labels.

    Every line starts with its document's label.  Each round then clears those lines of bad
    documents that look more like lines of good ones than like their document's worst line.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            features, length, text_of = line_features(batch.column("text").to_pylist())
            edges = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
            cut = lambda array: pa.array([array[a:b].tobytes() for a, b in zip(edges, edges[1:])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), cut(features.astype(np.float32)), cut(length.astype(np.int64))],
                ["doc_id", "label", "features", "lengths"],
            )

    extracted = with_texts(documents, sample).select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        extract, "doc_id long, label int, features binary, lengths binary"
    ).withColumn("lines", F.length("lengths") / 8).where("lines > 0").withColumn("calibrates", F.xxhash64("doc_id") % 4 == 0)
    extracted = RunFolder(documents.sparkSession, "line-quality").save(extracted, "examples")
    in_order = extracted.groupBy("doc_id").agg(F.sum("lines").alias("lines")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    chosen, left = [], TRAINING_LINES
    for row in in_order:
        if row.lines <= left:
            chosen.append(row.doc_id)
            left -= row.lines
    rows = extracted.where(F.col("doc_id").isin(chosen)).orderBy(F.xxhash64("doc_id"), "features").collect()

    def flat(chosen: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        features = np.concatenate([np.frombuffer(r.features, np.float32).reshape(-1, OWN_FEATURES) for r in chosen]).astype(float)
        length = np.concatenate([np.frombuffer(r.lengths, np.int64) for r in chosen])
        return features, length, np.repeat(np.arange(len(chosen)), [int(r.lines) for r in chosen]), np.array([r.label for r in chosen])

    learn, check = [r for r in rows if not r.calibrates], [r for r in rows if r.calibrates]
    if {r.label for r in learn} != {0, 1} or not check:
        # Nothing to tell apart: every document is as good as the labelled ones, or good if there are none.
        good = (sum(r.label for r in rows) + 1) / (len(rows) + 1)
        return LineField(np.zeros(3 * OWN_FEATURES), np.zeros((2, 2)), 0.0, float(np.log(good / (1 - good + 1e-9))))
    features, length, text_of, label = flat(learn)
    wide, lines = with_neighbours(features, text_of), label[text_of]
    field = _fit(wide, text_of, lines)
    for _ in range(CLEARING_ROUNDS):
        good, _ = marginals(wide @ field.weights, text_of, field.change)
        worst = np.minimum.reduceat(good, np.flatnonzero(np.append(True, np.diff(text_of) != 0)))[text_of]
        typical = good[lines == 1].mean()
        field = _fit(wide, text_of, np.where(good > (worst + typical) / 2, 1, lines))
    features, length, text_of, label = flat(check)
    field.slope, field.shift = fit_sigmoid(good_share(field, features, length, text_of, len(check)), label)
    return field


def score(documents: DataFrame, field: LineField, carry: bool = False) -> DataFrame:
    """``doc_id, score``: probability that a document is good; 0 for a text without a word.

    ``carry`` adds the input row as ``document``.
    """

    def of_texts(texts: list[str | None]) -> list[pa.Array]:
        features, length, text_of = line_features(texts)
        share = good_share(field, features, length, text_of, len(texts))
        worded = np.bincount(text_of, minlength=len(texts)) > 0
        return [pa.array(np.where(worded, sigmoid(field.slope * share + field.shift), 0.0))]

    return map_texts(documents, lambda: of_texts, "score double", carry, 1 << 20)


def line_quality_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, examples: DataFrame | None = None, carry: bool = False) -> DataFrame:
    """Train on ``labels`` (``doc_id, quality``, limited by ``learn_from``) and score every document.

    ``examples`` holds the labelled texts where ``documents`` no longer has them all.
    """
    return score(documents, train(examples or documents, labelled_sample(labels, "quality", TRAINING_ROWS, learn_from)), carry)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality probability of every document; a quarter of the ids is never learned from."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scores = line_quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
