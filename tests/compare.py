"""Compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame, skip: set[str]) -> tuple[list[str], Counter]:
    cols = [c for c in df.columns if c not in skip]
    rows = df.select(*cols).collect()
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def duck_rows(con, sql: str, cols: list[str]) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return names, Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(df: DataFrame, con, sql: str, skip: set[str]) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, left = spark_rows(df, skip)
    names, right = duck_rows(con, sql, cols)
    expected = [n for n in names if n not in skip]
    if expected != cols:
        return f"columns differ: spark {cols} vs reference {expected}"
    if left == right:
        return None
    only_spark = list((left - right).elements())[:3]
    only_ref = list((right - left).elements())[:3]
    return (
        f"rows differ: spark {sum(left.values())} vs reference {sum(right.values())}; "
        f"only in spark {only_spark}; only in reference {only_ref}"
    )
