"""Intermediate tables of a run, in the folder that all executors share."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from .tables import work_dir


class RunFolder:
    """Intermediate Parquet tables of one run, under the folder that all executors share.

    A written table cuts the lineage and survives a lost executor.  ``drop`` removes one as
    soon as later tables replace it; the rest goes when the session's JVM ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = work_dir(spark, name)
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_of(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path_of(self.path))
        self._fs.deleteOnExit(self._path_of(self.path))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """``write`` for jobs of many large steps: the shuffle files of earlier steps go first."""
        self.free_shuffles()
        return self.write(df, name)

    def free_shuffles(self) -> None:
        """Let Spark remove the shuffle files of finished steps.

        It does so when the JVM collects the objects that refer to them.  Asking for that
        between steps keeps the disk to about one step's worth.  The first collection frees
        the plans, the second what they held.
        """
        for _ in range(2):
            gc.collect()
            self.spark._jvm.System.gc()
            time.sleep(0.2)

    def drop(self, name: str) -> None:
        self._fs.delete(self._path_of(f"{self.path}/{name}"), True)
