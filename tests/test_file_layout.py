"""Results must not depend on how a table is split into files, and ranks must be whole on larger data."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamlens.operators.scan import global_row_number

TABLES = ["line_records", "sensor_records", "view_records", "profile_records"]


@pytest.fixture(scope="module", params=["spread", "sorted"])
def folders(request, spark, data_root):
    """The tables as folders of four part files: records spread evenly, or in log order."""
    out = tempfile.mkdtemp(prefix="streamlens-layout-")
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        split = table.repartition(4, "offset") if request.param == "spread" else table.repartitionByRange(4, "partition", "offset")
        split.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_ranks_are_whole_on_larger_data(spark):
    """Enough rows that range boundaries are sampled, with a text column beside the order."""
    n = 400_000
    scored = spark.range(n).select((F.col("id") * 7919 % n).alias("score"), F.sha2(F.col("id").cast("string"), 256).alias("word"))
    ranked = global_row_number(scored, ["score"])
    wrong = ranked.where((F.col("rank") != F.col("score") + 1) | F.col("word").isNull()).count()
    assert (ranked.count(), ranked.select("rank").distinct().count(), wrong) == (n, n, 0)
