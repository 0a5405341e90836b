"""Mix the sources of a corpus in given proportions, by words.

Each source has a budget of words, at most a few times what it holds.  Whole repeats of a
source need no choice.  For the rest every document has a fixed random key, and a source takes
the documents below a threshold, so that a larger budget takes all that a smaller one does.
Thresholds come from histograms: words are summed by source and leading bits of the key, and
only the bucket in which the budget runs out is looked at again, by further bits.  Nothing is
sorted, and a source with most of the rows is summed by all tasks alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.scan import global_row_number
from .storage import RunFolder, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a document's key, and how many more of them each histogram looks at.
KEY_BITS, STEP = 60, 12
#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken at most.
REPEATS = 3


def source_targets(spark: SparkSession, sizes: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words to take, all of them together as many as there are.

    Sources in code-point order, null last, share the words by weight.  One that would exceed
    ``repeats`` times its size stays there, and the others share what it leaves.
    """
    folder = RunFolder(spark, "targets")
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = folder.save(ranked.select("source", "source_size", weight.alias("weight"), (repeats * F.col("source_size")).alias("most")), "weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, before = 0.0, None
    while share != before:  # grows until no further source is full
        full = F.col("most") <= F.lit(share) * F.col("weight")
        held, open_weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, share = share, (total - (held or 0)) / open_weight if open_weight else share
    target = F.least(F.col("most").cast("double"), F.lit(share) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _leading(bits: int) -> Column:
    return F.shiftright("key", KEY_BITS - bits)


def take_words(spark: SparkSession, sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``source_size, target, taken`` to ``doc_id, source, size``: how many words of each document the mix takes.

    ``taken`` is ``size`` for each whole repeat; the document at a source's threshold gives as
    many words of a further one as the budget still needs.  Rows with one ``doc_id`` have one
    key; when the threshold falls on it, they share what is needed in proportion to their size.
    """
    folder = RunFolder(spark, "mix")
    keyed = folder.save(sized.select("*", (F.xxhash64("doc_id").bitwiseAND((1 << KEY_BITS) - 1)).alias("key")), "keys")
    words = F.round("target").cast("long")
    cuts = targets.select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).alias("repeats"),
        F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0).alias("wanted"),
        F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("below"), F.lit(0).cast("long").alias("inside"),
    )
    cuts = folder.save(cuts, "cuts-0")
    same = F.col("source").eqNullSafe(F.col("of"))
    for bits in range(STEP, KEY_BITS + 1, STEP):
        near = keyed.join(cuts.where("wanted > 0"), same & (_leading(bits - STEP) == F.col("bucket")))
        summed = near.groupBy("of", _leading(bits).alias("next")).agg(
            F.sum("size").alias("words"), F.first("below").alias("start"), F.first("wanted").alias("needed"),
            (F.min("key") < F.max("key")).alias("several"),
        )
        up_to = F.col("start") + F.sum("words").over(Window.partitionBy("of").orderBy("next"))  # at most 2**STEP rows each
        edge = summed.withColumn("end", up_to).where("end >= needed and end - words < needed")
        edge = edge.select(F.col("of").alias("at"), "next", (F.col("end") - F.col("words")).alias("start"), "words", "several")
        cuts = cuts.drop("bucket", "below", "inside", "several").join(edge, F.col("of").eqNullSafe(F.col("at")), "left").drop("at")
        cuts = folder.save(cuts.withColumnsRenamed({"next": "bucket", "start": "below", "words": "inside"}), f"cuts-{bits}")
        if cuts.where("several").isEmpty():
            break
    place = _leading(bits)
    part = (
        F.when((F.col("wanted") == 0) | (place > F.col("bucket")), 0)
        .when(place < F.col("bucket"), F.col("size"))
        .otherwise(F.expr("size * (wanted - below) div inside"))
    )
    taken = (F.col("repeats") * F.col("size") + part).cast("long").alias("taken")
    return keyed.join(cuts, same).select(*(F.col(f"`{name}`") for name in sized.columns), "source_size", "target", taken)


def mix_sources(spark: SparkSession, documents: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken``, a row for each document.

    ``size`` is the number of words in the whole text, 0 for a null one.  Documents without a
    source are a source of their own.  Other columns are ignored, whatever their names.  An
    empty table gives an empty result, and a table without words takes none.
    """
    folder = RunFolder(spark, "sizes")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = folder.save(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")), "words")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return take_words(spark, sized, source_targets(spark, sizes, weights, repeats))


def mixed_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``doc_id, copy, text``: the texts of the mix, a row for each repeat; the last may end after some words.

    Ids must be unique here, as they tell which text a row of the mix means.
    """
    whole = F.col("taken").cast("double") / F.col("size")
    rows = mix.where("taken > 0").select("doc_id", "size", "taken", F.explode(F.sequence(F.lit(0), (F.ceil(whole) - 1).cast("int"))).alias("copy"))
    left = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, left), "")
    texts = documents.select("doc_id", "text")
    return rows.join(texts, "doc_id").select("doc_id", "copy", F.when(left == F.col("size"), F.col("text")).otherwise(start).alias("text"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(spark, read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
