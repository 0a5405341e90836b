"""Toxicity scores from boosted trees over dense text features, with isotonic calibration.

The features are densities: words of an insult lexicon, their nearness to a second-person
pronoun, capitals, punctuation, and words whose letters are replaced or split up by signs.
The lexicon joins a fixed list with words learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import fold, labelled_sample, map_texts, read_table, text_slices, with_texts
from .trees import BoostedTrees, fit_isotonic

#: Labelled documents to learn from at most: a third each for lexicon, trees and calibration.
TRAINING_ROWS = 9000
TOXIC_FROM = 0.7
#: A learned insult is in so many toxic documents, and this share of them, and so many times likelier there than elsewhere.
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_ODDS, LARGEST_LEXICON = 3, 0.03, 8.0, 300
REMEMBERED_WORDS = 500_000
NEAR, STEM = 4, 5

#: Common insults in English, German, French and Spanish.
INSULTS = """
bastard bitch clown coward creep cretin dumb dumbass fool freak garbage hate idiot idiots imbecile jerk loser losers
moron morons pathetic pig scum shut stupid trash ugly vermin worthless
arschloch depp dummkopf idioten trottel versager
abruti connard cretine imbecile salaud
cabron estupido gilipollas idiota imbecil tonto
""".split()
#: Second-person pronouns in the same languages.
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
#: Signs and digits written in place of letters.
STAND_INS = str.maketrans("013457@$!|", "oieastasil")

INSULT, ADDRESSED, CAPITALS, DISGUISED, MARKED, LEARNED = 1, 2, 4, 8, 16, 32
LETTERS = re.compile(r"[^\W\d_]+")


def plain(word: str) -> str:
    """A word in lower case, with stand-ins turned back into letters and other signs taken out."""
    word = word.strip(".,;:!?\"'()[]-*").lower()
    return word if word.isalpha() else "".join(LETTERS.findall(word.translate(STAND_INS)))


def stem(name: str) -> str:
    """What inflected forms of a word share: its first letters, marked with a star."""
    return name[:STEM] + "*"


class WordKinds(dict):
    """Bit set of what a word is, worked out when first asked for."""

    def __init__(self, learned: frozenset[str]):
        self.learned = learned
        self.insults, self.second_person = frozenset(INSULTS), frozenset(SECOND_PERSON)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        inner = word.strip(".,;:!?\"'()[]-*")
        name = plain(word)
        kind = INSULT * (name in self.insults) | LEARNED * (name in self.learned or stem(name) in self.learned) | ADDRESSED * (name in self.second_person)
        kind |= CAPITALS * (len(inner) > 1 and inner.isupper()) | MARKED * (word.endswith(("!", "?")))
        kind |= DISGUISED * (bool(inner) and not inner.isalpha() and any(map(str.isalpha, inner)))
        self[word] = kind
        return kind


def text_features(text: str | None, kinds: WordKinds) -> list[float]:
    """Shares of the words of each kind, insults near a second-person word, and the number of words."""
    words = (text or "").split()
    kind = np.fromiter(map(kinds.__getitem__, words), np.int64, len(words))
    counts = np.bincount(kind, minlength=64)
    of = lambda bit: float(counts[(np.arange(64) & bit) > 0].sum())
    insults = np.flatnonzero(kind & (INSULT | LEARNED))
    addressed = np.flatnonzero(kind & ADDRESSED)
    near = 0
    if len(insults) and len(addressed):
        after = np.searchsorted(addressed, insults)
        gap = np.minimum(np.abs(addressed[np.minimum(after, len(addressed) - 1)] - insults), np.abs(addressed[np.maximum(after - 1, 0)] - insults))
        near = int((gap <= NEAR).sum())
    disguised = float((kind & DISGUISED > 0)[insults].sum())
    n = max(len(words), 1)
    return [
        of(INSULT) / n, of(LEARNED) / n, float(len(insults)), near / n, disguised / n,
        of(ADDRESSED) / n, of(CAPITALS) / n, of(DISGUISED) / n, of(MARKED) / n, float(np.log1p(len(words))),
    ]


@dataclass
class ToxicityModel:
    learned: frozenset[str]
    trees: BoostedTrees
    points: np.ndarray
    heights: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margin(rows), self.points, self.heights)


def learn_lexicon(texts: DataFrame) -> frozenset[str]:
    """Words and stems that are much likelier in toxic documents of ``texts`` (``doc_id, label, text``).

    Copies would pass off a document's ordinary words as insults, so of the documents that
    share their least word pair only one counts.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            names = [{w for w in map(plain, set((text or "").split())) if len(w) > 2} for text in batch.column("text").to_pylist()]
            found = [[*own, *{stem(w) for w in own if len(w) >= STEM}] for own in names]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.string()))], ["label", "words"])

    pair = "array_min(transform(sequence(0, size(w) - 2), i -> xxhash64(w[i], w[i + 1])))"
    one_each = (
        texts.withColumn("w", F.split(F.coalesce("text", F.lit("")), r"\s+")).withColumn("least", F.when(F.size("w") > 1, F.expr(pair)).otherwise(F.xxhash64("text")))
        .drop("w").groupBy("least").agg(F.min(F.struct("doc_id", "label", "text")).alias("d")).select("d.*")
    )
    label = F.col("label")
    # One row more counts the documents: the empty word is in each.
    counted = (
        one_each.select("label", "text").mapInArrow(words, "label int, words array<string>")
        .select("label", F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
        .groupBy("word").agg(F.sum(label).alias("toxic"), F.sum(1 - label).alias("clean"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
    )
    total = counted.where("word = ''").first()
    if total is None:
        return frozenset()
    odds = (F.col("toxic") + 0.5) / (total.toxic + 1) / ((F.col("clean") + 0.5) / (total.clean + 1))
    found = counted.where((F.col("word") != "") & (F.col("toxic") >= LEAST_SHARE * total.toxic) & (odds >= LEAST_ODDS))
    return frozenset(r.word for r in found.orderBy(F.desc("toxic"), "word").limit(LARGEST_LEXICON).collect())


def features(texts: DataFrame, learned: frozenset[str], label: bool = False) -> DataFrame:
    names = ["doc_id", *["label"] * label]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = WordKinds(learned)
        for batch in text_slices(batches, "text"):
            rows = [text_features(text, kinds) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(rows, pa.list_(pa.float64()))], [*names, "features"])

    return texts.select(*names, "text").mapInArrow(run, "doc_id long, " + "label int, " * label + "features array<double>")


def train(documents: DataFrame, sample: DataFrame) -> ToxicityModel:
    """Fit lexicon, trees and calibration on three separate parts of the sampled documents."""
    texts = with_texts(documents, sample).select(F.col("doc_id").cast("long"), "label", "text").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3)))
    learned = learn_lexicon(texts.where("part = 0").drop("part"))
    rows = features(texts.where("part > 0"), learned, True).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3))).orderBy("doc_id", "features").collect()
    pick = lambda part: (np.array([r.features for r in rows if r.part == part]), np.array([r.label for r in rows if r.part == part], float))
    (x, y), (check_x, check_y) = pick(1), pick(2)
    if len(set(y)) < 2 or not len(check_y):
        return ToxicityModel(learned, BoostedTrees(), np.array([0.0]), np.array([float(y.mean()) if len(y) else 0.0]))
    trees = BoostedTrees().fit(x, y)
    return ToxicityModel(learned, trees, *fit_isotonic(trees.margin(check_x), check_y))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: probability that a document is toxic; null and empty texts count as texts without words."""

    def make():
        kinds = WordKinds(model.learned)
        return lambda texts: [pa.array(model.probability(np.array([text_features(text, kinds) for text in texts])))]

    return map_texts(documents, make, "score double")


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Train on ``labels`` (``doc_id, toxic``, limited by ``learn_from``) and score every document."""
    return score(documents, train(documents, labelled_sample(labels, "toxic", TRAINING_ROWS, learn_from)))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity probability of every document; a third of the ids is never learned from."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
