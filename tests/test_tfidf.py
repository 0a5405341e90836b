"""TF-IDF scores, best terms, rankings and the distributed row number."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F
from streamlens.operators.scan import global_row_number

# A repeated term, a tie (sea, sand), and a term in every document (sky).
CORPUS = [(1, "red red blue sky"), (2, "blue sky sea sand"), (3, "sky sun sun sun")]


def _docs(spark, rows=CORPUS):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_global_row_number_is_consecutive(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"), F.col("id")).repartition(7)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id")], "rank").collect()
    assert sorted(r.rank for r in ranked) == list(range(1, 5001))
    assert all(r.rank == 5000 - r.v for r in ranked)
