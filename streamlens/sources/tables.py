"""Reading the record tables and finding a shared working folder.

A topic table holds records as a consumer receives them: ``partition``, ``offset``, ``ts`` and
the payload.  The same ``(partition, offset)`` is always the same record, but a record may be
delivered more than once, so every job that counts must keep one copy per record.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECORD_ID = ["partition", "offset"]


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, spread_narrow: bool = True) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``, spread over the cluster when its scan is narrow.

    Pass ``spread_narrow=False`` when the job repartitions the rows by its own key next.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df) if spread_narrow else df


def spread(df: DataFrame) -> DataFrame:
    """Hash-partition a table whose scan has fewer splits than the cluster has cores.

    A large input already arrives in many splits and is left alone.  A small file with a
    single row group would otherwise put all per-row work (tokenizing, JSON parsing) in
    one task.  Topic tables are spread on their record id, the key on which copies are
    collapsed, so the de-duplication that follows needs no second exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    if set(RECORD_ID) <= set(df.columns):
        return df.repartition(cores, *RECORD_ID)
    return df.repartition(cores)


def distinct_records(records: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record id (``partition, offset`` by default).

    Copies of a record are equal in every column, so any copy may stand for it.  Project the
    columns a job needs before calling this: the de-duplication shuffles whole rows, and
    narrower rows make a cheaper exchange.
    """
    return records.dropDuplicates(id_cols or RECORD_ID)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), shared by every executor on a cluster.

    Only a local session without one gets a new temporary folder as its checkpoint folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs and checkpoints of one run of job ``name``, under ``checkpoint_root``."""
    return _join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name
