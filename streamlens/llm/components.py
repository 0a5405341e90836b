"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import RunFolder


def connected_components(edges: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component is its least node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the least node
    among them, until each component is a star around its least node.  Nodes with very many
    edges are never gathered: only minima per node are, and those are joined back.
    """
    state, seen, passes = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), None, 0
    while True:
        if passes:
            both = state.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(state.select(F.col("b").alias("u"), F.col("a").alias("v")))
            least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
            larger = both.join(least, "u").where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
            nearest = larger.groupBy("b").agg(F.min("a").alias("m"))
            smaller = larger.join(nearest, "b")
            state = smaller.select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b").distinct()
        state = folder.save(state, f"{name}-{passes}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if passes > 1:
            folder.drop(f"{name}-{passes - 1}")
        if now[0] == 0 or now == seen:
            break
        seen, passes = now, passes + 1
    stars = state.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(state.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def spanning_links(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes 0 to ``nodes`` - 1 joined by the links ``a``-``b``: the least node each can reach."""
    root = np.arange(nodes)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = np.minimum(least, least[least])
        if np.array_equal(least, root):
            return root
        root = least
