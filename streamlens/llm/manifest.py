"""A Merkle manifest of a table: one digest for the whole, and a short proof for every row.

Rows are leaves of one tree for each value of a column; the trees' roots are the leaves of a
last tree.  Every eight neighbouring nodes have a parent, the digest of theirs.  A task builds
one aligned subtree of some thousand leaves at a time and stores its nodes in van Emde Boas
order: a tree is cut at half its height, its upper part comes first, then each lower part, all
laid out alike.  A path from a leaf upwards so stays within few neighbouring places whatever
the size of a page or cache line.  The subtrees' roots are the leaves of the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import global_row_number
from .storage import RunFolder

FANOUT = 8
#: Levels of edges in a stored subtree: 8**4 leaves, about 150 KB of nodes.
HEIGHT = 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCKS = "tree long, block long, size long, ids array<long>, copies array<binary>, leaves long, nodes binary, root binary"
ABOVE = "tree long, block long, above array<string>, subroot string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@lru_cache(maxsize=16)
def node_places(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of each level lie, from the root down, in a tree of ``levels`` levels."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = node_places(levels // 2), node_places(levels - levels // 2)
    starts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FANOUT ** len(upper))
    return (*upper, *((starts[:, None] + level).ravel() for level in lower))


def height_of(size: int, most: int) -> int:
    """Levels of edges in a subtree of a tree with ``size`` leaves: ``most``, or fewer if those reach the root."""
    return next((height for height in range(most) if FANOUT**height >= size), most)


def build_nodes(leaves: list[bytes], height: int) -> bytes:
    """All digests of a subtree in their places; places without a node hold zeros."""
    places = node_places(height + 1)
    nodes = np.zeros((sum(map(len, places)), 32), np.uint8)
    row = leaves
    for level in reversed(places):
        nodes[level[: len(row)]] = np.frombuffer(b"".join(row), np.uint8).reshape(-1, 32)
        row = [sha256(b"".join(row[i : i + FANOUT]).hex().encode()).digest() for i in range(0, len(row), FANOUT)]
    return nodes.tobytes()


def paths_up(nodes: bytes, leaves: int, height: int, above: list[str]) -> list[tuple]:
    """For each leaf: the siblings left and right of it, the same for its parent, and so on.

    A path is ``(left, right, parent's path, text of all siblings)``; leaves share their
    parents' paths.  ``above`` holds what follows from the subtree's root on.
    """
    path: tuple | None = None
    for left, right in reversed(list(zip(above[::2], above[1::2]))):
        path = (left, right, path, left + right + (path[3] if path else ""))
    paths = [path]
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    for depth, level in enumerate(node_places(height + 1)[1:], 1):
        count = -(-leaves // FANOUT ** (height - depth))
        text = stored[level[:count]].tobytes().hex()
        parents, paths = paths, []
        for i in range(count):
            start, end = 64 * (i - i % FANOUT), 64 * min(i - i % FANOUT + FANOUT, count)
            left, right, parent = text[start : 64 * i], text[64 * i + 64 : end], parents[i // FANOUT]
            paths.append((left, right, parent, left + right + (parent[3] if parent else "")))
    return paths


def fold(digest: str, path: tuple | None) -> str:
    """The root that follows from a leaf's digest and the siblings on its path."""
    while path:
        left, right, path, _ = path
        digest = sha256((left + digest + right).encode()).hexdigest()
    return digest


def _subtrees(leaves: DataFrame, height: int) -> DataFrame:
    """Group ``tree, size, place, leaf, id, copy`` by subtree and build its nodes; at most 8**height leaves each."""
    span = FANOUT**height

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1) for i in range(whole.num_rows)):
                tree, block, size, members = batch.columns
                own = members.flatten()
                digests = own.field("leaf").to_pylist()
                nodes = build_nodes(digests, height_of(size[0].as_py(), height))
                ends = pa.array([0, len(own)], pa.int32())
                lists = (pa.ListArray.from_arrays(ends, own.field(name)) for name in ("id", "copy"))
                yield pa.RecordBatch.from_arrays(
                    [tree, block, size, *lists, pa.array([len(own)]), pa.array([nodes], pa.binary()), pa.array([nodes[:32]], pa.binary())],
                    ["tree", "block", "size", "ids", "copies", "leaves", "nodes", "root"],
                )

    members = F.array_sort(F.collect_list(F.struct("place", "leaf", "id", "copy"))).alias("members")
    grouped = leaves.groupBy("tree", F.expr(f"place div {span}").alias("block"), "size").agg(members)
    return grouped.mapInArrow(build, BLOCKS)


def _build(leaves: DataFrame, largest: int, folder: RunFolder, name: str, height: int) -> list[DataFrame]:
    """Tables of stored subtrees, each over the roots of the one before; the last has one subtree a tree."""
    tables, span = [], FANOUT**height
    while not tables or largest > 1:
        tables.append(folder.save(_subtrees(leaves, height), f"{name}-{len(tables)}"))
        no_copy = [F.lit(None).cast("long").alias("id"), F.lit(None).cast("binary").alias("copy")]
        leaves = tables[-1].select("tree", F.expr(f"(size + {span - 1}) div {span}").alias("size"), F.col("block").alias("place"), F.col("root").alias("leaf"), *no_copy)
        largest = -(-largest // span)
    return tables


def _pass_down(subtrees: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``above`` for every leaf of the subtrees: the siblings met from that leaf up to the last root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                paths = paths_up(row["nodes"], row["leaves"], height_of(row["size"], height), row["above"])
                lists = []
                for path in paths:
                    lists.append([])
                    while path:
                        lists[-1] += path[:2]
                        path = path[2]
                count = len(lists)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * count, pa.int64()), pa.array(range(count), pa.int64()), pa.array(lists, pa.list_(pa.string())), pa.array([row["subroot"]] * count, pa.string()), pa.array([row["block"]] * count, pa.int64())],
                    ["tree", "block", "above", "subroot", "parent"],
                )

    down = subtrees.select("tree", "block", "size", "leaves", "nodes").join(above, ["tree", "block"]).mapInArrow(run, f"{ABOVE}, parent long")
    return down.select("tree", (F.col("parent") * FANOUT**height + F.col("block")).alias("block"), "above", "subroot")


def _prove(subtrees: DataFrame, above: DataFrame, root: str, height: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = height_of(row["size"], height)
                paths = paths_up(row["nodes"], row["leaves"], levels, row["above"])
                stored = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
                text = stored[node_places(levels + 1)[-1][: len(paths)]].tobytes().hex()
                leaves = [text[i : i + 64] for i in range(0, len(text), 64)]
                proofs = [sha256(path[3].encode() if path else b"").hexdigest() for path in paths]
                folded = [fold(copy.hex(), path) for copy, path in zip(row["copies"], paths)]
                count = len(paths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(leaves), pa.array([row["subroot"]] * count, pa.string()), pa.array([root] * count, pa.string()),
                     pa.array(proofs), pa.array(folded), pa.array([own == root for own in folded])],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
                )

    columns = subtrees.select("tree", "block", "size", "leaves", "nodes", "ids", "copies")
    return columns.join(above, ["tree", "block"]).mapInArrow(run, PROOFS)


def check_documents(spark: SparkSession, documents: DataFrame, received: str = "text", height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``documents`` and check a received copy of each text against it.

    There is a tree for each ``lang`` (null first, then by UTF-8 bytes), with leaves by
    ``doc_id``.  A leaf digests the columns ``COLUMNS``; others are ignored, whatever their
    names.  ``received`` names the column with the text to check.  Returns ``doc_id, leaf,
    subroot, root, proof_sha256`` (digest of all siblings on the way up), ``folded_root`` (what
    the received copy and those siblings lead to) and ``verified``, a row for each document.

    Nulls in any column are values of their own.  Rows with equal ids lie in the order of their
    digests, so equal rows are separate leaves.  A text of any length becomes 32 bytes before
    rows are exchanged.  An empty table gives an empty result.
    """
    folder = RunFolder(spark, "manifest")
    columns = [F.col(f"`{name}`") for name in COLUMNS]
    copy = [F.col(f"`{received}`") if name == "text" else column for name, column in zip(COLUMNS, columns)]
    digests = folder.save(
        documents.select(
            F.col("lang"), F.col("doc_id").cast("long").alias("id"),
            F.unhex(row_digest(columns)).alias("leaf"), F.unhex(row_digest(copy)).alias("copy"),
        ),
        "digests",
    )
    ordered = global_row_number(digests, ["lang", "id", "leaf", "copy"])
    sizes = ordered.groupBy(F.col("lang").alias("key")).agg(F.count("*").alias("size"), F.min("rank").alias("first"))
    trees = folder.save(global_row_number(sizes, ["key"], "tree"), "trees")
    n_trees, largest = trees.agg(F.count("*"), F.max("size")).first()
    if not n_trees:
        return spark.createDataFrame([], PROOFS)
    leaves = ordered.join(trees, F.col("lang").eqNullSafe(F.col("key"))).select("tree", "size", (F.col("rank") - F.col("first")).alias("place"), "leaf", "id", "copy")
    levels = _build(leaves, largest, folder, "subtrees", height)

    no_copy = [F.lit(None).cast("long").alias("id"), F.lit(None).cast("binary").alias("copy")]
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("size"), (F.col("tree") - 1).alias("place"), F.col("root").alias("leaf"), *no_copy)
    top = _build(subroots, n_trees, folder, "top", height)
    root = bytes(top[-1].first()["root"]).hex()
    above = spark.createDataFrame([(0, 0, [], None)], ABOVE)
    for table in reversed(top):
        above = _pass_down(table, above, height)
    own = levels[-1].select("tree", F.lower(F.hex("root")).alias("subroot"))
    above = above.select((F.col("block") + 1).alias("tree"), F.lit(0).cast("long").alias("block"), "above").join(own, "tree")
    for table in reversed(levels[1:]):
        above = _pass_down(table, above, height)
    above = folder.save(above, "above")
    return _prove(levels[0], above, root, height)
