"""Quality rules: word counts and repetition limits, then an n-gram classifier's verdict.

The classifier is a logistic regression over hashed words, pairs of neighbouring words and
character trigrams, trained on a bounded sample of labelled documents and calibrated on others
of that sample.  A document's score is the mean over its words of what their features weigh,
which a task works out once for each distinct word, and of what the pairs weigh.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .linear import SparseRows, fit_logistic, fit_sigmoid, sigmoid
from .storage import fold, labelled_sample, map_texts, read_table, text_slices, with_texts

#: Labelled documents to train on at most; a quarter of them calibrates.
TRAINING_ROWS = 3000
#: Hashed features: the first half for words and trigrams, the second for word pairs.
WIDTH = 1 << 16
HALF = WIDTH // 2
#: Verdict and rule limits.
LEAST_PROBABILITY, LEAST_WORDS, MOST_REPEATED_PERCENT = 0.5, 50, 50

SYMBOLS = b"#*$%&|<>"
WHITE = re.compile(r"[\x20\x09-\x0D]")
NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(SYMBOLS)))
REMEMBERED_WORDS = 500_000


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: itself, and the character trigrams of ``<word>``."""
    chars = f"<{word.decode(errors='replace')}>"
    grams = [chars[i : i + 3] for i in range(len(chars) - 2)]
    return [zlib.crc32(b"w" + word) % HALF, *(zlib.crc32(g.encode()) % HALF for g in grams)]


def pair_features(words: list[bytes]) -> np.ndarray:
    """The hashed feature of each pair of neighbouring words, in which their order counts."""
    prints = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = (prints[:-1] * np.uint64(0x9E3779B1) + prints[1:]) * np.uint64(0x9E3779B97F4A7C15)
    return HALF + (mixed >> np.uint64(40)).astype(np.int64) % HALF


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float
    slope: float
    shift: float


class WordWeights(dict):
    """What the features of a word weigh in all, worked out when first asked for."""

    def __init__(self, model: QualityModel):
        self.of_feature = model.weights.tolist()

    def __missing__(self, word: bytes) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        features = word_features(word)
        self[word] = weight = sum(map(self.of_feature.__getitem__, features)) / len(features)
        return weight


def train(documents: DataFrame, sample: DataFrame) -> QualityModel:
    """Fit on the sampled documents' whole texts; the sample bounds what reaches the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, weights = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().split()
                counts = Counter(words)
                total = np.bincount(pair_features(words), minlength=WIDTH).astype(np.float32)
                for word, n in counts.items():
                    hashed = word_features(word)
                    np.add.at(total, hashed, n / len(hashed))
                found.append(np.flatnonzero(total).astype(np.int32))
                weights.append(total[found[-1]] / max(counts.total(), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([f.tobytes() for f in found]), pa.array([w.tobytes() for w in weights])],
                ["doc_id", "label", "features", "weights"],
            )

    rows = with_texts(documents, sample).select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        features, "doc_id long, label int, features binary, weights binary"
    ).withColumn("calibrates", fold(F.col("doc_id"), 4) == 0).orderBy("doc_id", "features").collect()
    labels = np.array([r.label for r in rows])
    apart = np.array([r.calibrates for r in rows], bool)
    if min(Counter(labels[~apart].tolist()).get(x, 0) for x in (0, 1)) == 0 or not apart.any():
        return QualityModel(np.zeros(WIDTH), 0.0, 0.0, 40.0)  # nothing to tell apart: all pass
    part = lambda chosen: SparseRows(
        [np.frombuffer(r.features, np.int32) for r, c in zip(rows, chosen) if c],
        [np.frombuffer(r.weights, np.float32) for r, c in zip(rows, chosen) if c], WIDTH,
    )
    weights, intercept = fit_logistic(part(~apart), labels[~apart])
    slope, shift = fit_sigmoid(part(apart).times(weights) + intercept, labels[apart])
    return QualityModel(weights.astype(np.float32), intercept, slope, shift)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = Counter(text.split("\n"))
    return sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(" \t\n\r\x0b\x0c"))


def assess(documents: DataFrame, model: QualityModel, carry: bool = False) -> DataFrame:
    """Counts, rule results, probability and verdict for each row of ``documents``.

    Words are runs of anything but ASCII white space.  Null and empty texts have no words,
    so they fail the rule on length.  ``carry`` adds the input row as ``document``.
    """

    def make():
        weigh = WordWeights(model)

        def judge(text: str | None) -> tuple:
            text = text or ""
            data = text.encode()
            words = data.split()
            n = len(words)
            repeated = repeated_words(words)
            failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
            score = (sum(map(weigh.__getitem__, words)) + float(model.weights[pair_features(words)].sum())) / max(n, 1) + model.intercept
            probability = float(sigmoid(np.float64(model.slope * score + model.shift)))
            return (
                n, len(text) - len(WHITE.findall(text)), len(data.translate(None, NOT_SYMBOLS)), duplicate_lines(text),
                repeated, failed, not failed and probability >= LEAST_PROBABILITY, probability,
            )

        return lambda texts: list(map(pa.array, zip(*map(judge, texts))))

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(documents, make, f"{counts}, base_failed boolean, kept boolean, probability double", carry)


def quality_verdicts(documents: DataFrame, labels: DataFrame, examples: DataFrame | None = None, carry: bool = False) -> DataFrame:
    """Train on ``labels`` (``doc_id, quality``) and assess every document.

    ``examples`` holds the labelled texts where ``documents`` no longer has them all.
    """
    return assess(documents, train(examples or documents, labelled_sample(labels, "quality", TRAINING_ROWS)), carry)


def assessed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and a keep-or-reject verdict for every document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")).drop("probability")
