"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

FLOAT_DIGITS = 6


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``tables_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal_column(col: pa.ChunkedArray) -> list:
    t = col.type
    if pa.types.is_timestamp(t):
        col = pc.cast(col, pa.timestamp("us", tz="UTC") if t.tz is None else pa.timestamp("us", tz=t.tz))
        col = pc.cast(col, pa.int64())
        return col.to_pylist()
    if pa.types.is_floating(t):
        return [None if v is None or math.isnan(v) else round(v, FLOAT_DIGITS) + 0.0 for v in col.to_pylist()]
    if pa.types.is_integer(t):
        return col.to_pylist()
    if pa.types.is_large_binary(t) or pa.types.is_binary(t):
        return [None if v is None else bytes(v) for v in col.to_pylist()]
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return [None if v is None else tuple(v) for v in col.to_pylist()]
    return col.to_pylist()


def normal_rows(table: pa.Table) -> list[tuple]:
    """Rows as tuples in a canonical order, with comparable types."""
    cols = [_normal_column(table.column(i)) for i in range(table.num_columns)]
    rows = list(zip(*cols)) if cols else []
    return sorted(rows, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in r))


def differences(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark DataFrame and the SQL result; empty when equal."""
    ours = spark_df.toArrow()
    theirs = con.sql(sql).arrow()
    if hasattr(theirs, "read_all"):
        theirs = theirs.read_all()
    problems = []
    if ours.column_names != theirs.column_names:
        problems.append(f"columns {ours.column_names} != {theirs.column_names}")
        return problems
    a, b = normal_rows(ours), normal_rows(theirs)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    if only_a:
        problems.append(f"only in Spark: {only_a}")
    if only_b:
        problems.append(f"only in SQL: {only_b}")
    if not problems and a != b:
        problems.append("same rows with different repeats")
    return problems
