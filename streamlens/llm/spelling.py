"""Group a corpus' rare spellings under the frequent words they are one edit away from.

All words that one edit makes of a word are too many to look up in a table, and nearly none of
them exists.  Each is first tried against Bloom filters of the vocabulary, one for each word
length, which every task holds; only what they let through is joined with the vocabulary.
A filter is an array of 64-bit blocks, and a word sets a few bits of a single one, so the
filters are built by an aggregation.  Their total size has a fixed limit: a larger vocabulary
lets more false candidates through to the join, which removes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import mix
from .storage import RunFolder

#: Runs of letters that count as words, of at least ``SHORTEST`` characters.
LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 6
#: Occurrences that a word needs, and how many times as frequent its form must be.
LEAST_COUNT, RATIO = 5, 5
#: 64-bit blocks of all filters together (32 MB), and blocks for each word below that limit.
MOST_BLOCKS, BLOCKS_A_WORD = 1 << 22, 0.5
#: Words of this length and longer share a filter.
LONGEST_SHARD = 64
#: Words whose neighbourhoods one task generates.
WORDS_A_TASK = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that no character's place is lost


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words of each length, and their code points plus one as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) * int(length) // 1_000_000)):
            text = "".join(words[i] for i in part).encode("utf-32-le", "surrogatepass")
            yield part, np.frombuffer(text, "<u4").reshape(len(part), length).astype(np.uint64) + np.uint64(1)


def _keys(points: np.ndarray) -> np.ndarray:
    return (points * _powers(points.shape[1])).sum(axis=1, dtype=np.uint64)


class Filters:
    """Blocked Bloom filters of a vocabulary, sharded by word length."""

    def __init__(self, words_of_length: dict[int, int]):
        wanted = {length: 1 << int(np.ceil(np.log2(max(n * BLOCKS_A_WORD, 1)))) for length, n in words_of_length.items()}
        while sum(wanted.values()) > MOST_BLOCKS:
            wanted = {length: max(blocks // 2, 1) for length, blocks in wanted.items()}
        starts = np.cumsum([0, *wanted.values()]).tolist()
        self.shards = {length: (start, blocks - 1) for (length, blocks), start in zip(wanted.items(), starts)}
        self.blocks = np.zeros(starts[-1], np.uint64)

    def place(self, length: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key, and the bits it sets there."""
        start, last = self.shards[min(length, LONGEST_SHARD)]
        mixed, one, six = mix(keys), np.uint64(1), np.uint64(63)
        bits = one << (mixed & six)
        for shift in (6, 12, 18):
            bits |= one << ((mixed >> np.uint64(shift)) & six)
        return start + ((mixed >> np.uint64(32)) & np.uint64(last)).astype(np.int64), bits

    def may_hold(self, length: int, keys: np.ndarray) -> np.ndarray:
        if min(length, LONGEST_SHARD) not in self.shards:
            return np.zeros(keys.shape, bool)
        block, bits = self.place(length, keys)
        return self.blocks[block] & bits == bits


def _edits(points: np.ndarray, own: np.ndarray, letters: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of words and of their neighbours that the filters let through, each pair from one side only.

    The neighbours are those with one character less, and those with one replaced by a later
    letter.  A character equal to the one before it isn't deleted: that gives the same word.
    """
    length = points.shape[1]
    powers = _powers(length)
    after = np.zeros(len(points), np.uint64)  # the characters behind the place, one place further to the left
    before = own.copy()
    for i in range(length - 1, -1, -1):
        now = points[:, i]
        before = before - now * powers[i]
        shorter = before + after
        gone = filters.may_hold(length - 1, shorter)
        if i:
            after = after + now * powers[i - 1]
            gone &= now != points[:, i - 1]
        yield own[gone], shorter[gone]
        replaced = own[:, None] + (letters[None, :] - now[:, None]) * powers[i]
        row, letter = np.nonzero((letters[None, :] > now[:, None]) & filters.may_hold(length, replaced))
        yield own[row], replaced[row, letter]


def keyed_words(counts: DataFrame) -> DataFrame:
    """Add ``key``, a 64-bit hash by which a neighbour's key follows from a word's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for rows, points in _by_length(batch.column("word").to_pylist()):
                keys[rows] = _keys(points)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], [*batch.schema.names, "key"])

    return counts.mapInArrow(run, "word string, n long, key long")


def build_filters(vocabulary: DataFrame) -> Filters:
    """Filters of all words; at most ``MOST_BLOCKS`` blocks reach the driver."""
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")
    filters = Filters({row["shard"]: row["count"] for row in vocabulary.groupBy(shard).count().orderBy("shard").collect()})
    empty = Filters({})
    empty.shards = filters.shards

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            for rows, points in _by_length(batch.column("word").to_pylist()):
                block, bits = empty.place(points.shape[1], keys[rows])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = vocabulary.mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame, filters: Filters, letters: list[str]) -> DataFrame:
    """``a, b``: keys of words that may be one edit apart, each pair once."""
    spark = vocabulary.sparkSession
    shared = spark.sparkContext.broadcast(filters)
    points = np.array(sorted(map(ord, letters)), np.uint64) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _by_length(batch.column("word").to_pylist()):
                for own, other in _edits(words, _keys(words), points, shared.value):
                    if len(own):
                        yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(other.view(np.int64))], ["a", "b"])

    return vocabulary.select("word").mapInArrow(run, "a long, b long")


def spelling_forms(spark: SparkSession, counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``counts`` (``word``, ``n``; words are unique).

    Words are near if one inserted, deleted or replaced character makes one of the other.  The
    form of a word is its most frequent near word (ties: the first in code-point order), if that
    is ``ratio`` times as frequent.  ``root`` is where following forms ends, the word itself
    without one.  Null and empty words are left out; words of any length are compared whole.
    """
    folder = RunFolder(spark, "spelling")
    vocabulary = folder.save(keyed_words(counts.select("word", F.col("n").cast("long").alias("n")).where("word <> ''")), "vocabulary")
    size, top = vocabulary.agg(F.count("*"), F.max("n")).first()
    letters = [row[0] for row in vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().where("letter <> ''").collect()]
    tasks = -(-size // WORDS_A_TASK) or 1
    pairs = near_words(vocabulary.repartition(tasks, "key"), build_filters(vocabulary), letters)
    pairs = folder.save(pairs, "pairs")

    side = lambda name: vocabulary.select(F.col("key").alias(name), F.struct("word", "n").alias(f"of_{name}"))
    certain = pairs.join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("of_a.word", "of_b.word", 1) == 1)
    both = certain.select(F.explode(F.array(F.struct(F.col("of_a").alias("own"), F.col("of_b").alias("near")), F.struct(F.col("of_b").alias("own"), F.col("of_a").alias("near")))).alias("pair"))
    best = both.groupBy(F.col("pair.own.word").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("pair.near.n")).alias("less"), F.col("pair.near.word").alias("word"))).alias("best")
    )
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    forms = folder.save(forms, "forms")

    ends = forms.where("form is not null").select("word", F.col("form").alias("end"))
    reach = 1
    while ratio**reach <= (top or 0):  # a form is ``ratio`` times as frequent, so chains are short; each pass doubles the steps
        further = ends.select(F.col("word").alias("end"), F.col("end").alias("last"))
        ends = folder.save(ends.join(further, "end", "left").select("word", F.coalesce("last", "end").alias("end")), f"ends-{reach}")
        reach *= 2
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")


def frequent_words(words: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of all words that are long and frequent enough; ``words`` has a row for each occurrence."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def text_words(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, word``: a row for each run of letters with at least ``shortest``, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    word = F.col("word")
    lowered = F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.when(word.rlike("[A-Z]"), lowered).otherwise(word).alias("word"))
