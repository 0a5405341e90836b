"""Publishing rows as records: to a folder of Parquet files, or to a Kafka topic.

A record sink takes ``key`` and ``value`` columns (binary or string) plus any identifying
columns.  Folder sinks overwrite their target, so a retried write leaves one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamlens.streaming.sources import run_available


def write_records(df: DataFrame, path: str, order: Sequence[str] = ()) -> str:
    """Write records to ``path`` as Parquet and return the path.

    With ``order``, rows are range-partitioned and sorted on it, so files hold consecutive
    runs of that order (file names follow partition order) without sending any one source
    to a single task.
    """
    out = df
    if order:
        out = df.repartitionByRange(*order).sortWithinPartitions(*order)
    out.write.mode("overwrite").parquet(path)
    return path


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records written by ``write_records``."""
    return spark.read.parquet(path)


def publish_records(records: DataFrame, topic: str, name: str) -> str:
    """Add records to the folder ``topic``, which streams can follow, and return its path.

    Spark's file sink lists the files of each finished write in the folder, and a stream that
    reads the folder takes listed files only, so it never sees an unfinished one.  Publishing
    under a ``name`` that is already listed adds nothing, so a job can simply be run again.
    """
    spark, staged = records.sparkSession, f"{topic}-staged"
    ready, unfinished = (spark._jvm.org.apache.hadoop.fs.Path(f"{staged}/{prefix}{name}") for prefix in ("", "_"))
    files = ready.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(ready):
        write_records(records, unfinished.toString())
        files.rename(unfinished, ready)
    stream = spark.readStream.schema(records.schema).parquet(f"{staged}/[!_]*")
    run_available(stream.writeStream.format("parquet").option("path", topic).option("checkpointLocation", f"{topic}-published"))
    return topic


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key`` and ``value`` columns to a Kafka topic (needs the Spark Kafka connector)."""
    (
        df.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
