"""Most frequent terms with bounded memory, from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_COUNTERS = 5_000


def frequent_terms(terms: DataFrame, k: int = 100, counters: int = DEFAULT_COUNTERS, column: str = "term") -> DataFrame:
    """``(term, count)``: the ``k`` terms with the largest estimated counts.

    Estimates are within ``T / (counters + 1)`` of the true count for T terms in total.  Every task
    sends on one sketch of fixed size, so neither memory nor the shuffle grows with the vocabulary.
    """
    if counters < k:
        raise ValueError("counters must be at least k")
    # A sketch of m slots, three quarters of them in use, is off by at most 3.5 / m of all terms.
    tracked = math.ceil(0.75 * 3.5 * (counters + 1))
    top = terms.where(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top").alias("term", "count"))
