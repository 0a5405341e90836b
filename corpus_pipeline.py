"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with the same
columns; the last returns the pieces of packed sequences.  Every result is written as Parquet
and read back, so a stage starts from a table, not from the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import line_quality, near_duplicates, packing, quality_rules, repeated_text
from streamlens.llm.storage import RunFolder, columns_of, read_table


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the word-count and repetition rules and the n-gram classifier."""
    examples = read_table(spark, tables_dir, "documents")
    verdicts = quality_rules.quality_verdicts(docs, read_table(spark, tables_dir, "labels"), examples, carry=True)
    return verdicts.where("kept").select("document.*")


def keep_good_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text lies mostly in good lines."""
    examples = read_table(spark, tables_dir, "documents")  # the rejected ones teach what bad lines are
    scores = line_quality.line_quality_scores(docs, read_table(spark, tables_dir, "labels"), examples=examples, carry=True)
    return scores.where(F.col("score") >= line_quality.GOOD_FROM).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group; rows that share an id stay or go together."""
    groups = near_duplicates.near_duplicate_groups(spark, docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*columns_of(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; some may be left empty."""
    cut = repeated_text.remove_repeats(spark, docs, whole_characters=True)
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return cut.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_good_lines),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents``."""
    folder = RunFolder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = folder.save(stage(spark, docs, tables_dir), f"stage-{number}")
        if number:
            folder.drop(f"stage-{number - 1}")
    return docs
