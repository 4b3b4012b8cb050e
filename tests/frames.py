"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("fundamentals", "pull_log", "source_columns", "model_specs", "hypotheses",
          "variable_labels")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the input tables as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def normalized(rows, digits: int = 10) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df, drop=()) -> tuple[list, list]:
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def sql_rows(con, sql: str, drop=()) -> tuple[list, list]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    return [names[i] for i in keep], [tuple(r[i] for i in keep) for r in cur.fetchall()]


def mismatch(df, con, sql: str, drop=(), digits: int = 10) -> str | None:
    """None when the frame holds the same columns and the same multiset of rows as the SQL
    (doubles compared to ``digits`` significant digits); otherwise a short description."""
    c1, r1 = spark_rows(df, drop)
    c2, r2 = sql_rows(con, sql, drop)
    if c1 != c2:
        return f"columns differ: {c1} vs {c2}"
    a, b = normalized(r1, digits), normalized(r2, digits)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row:\n  spark {x}\n  sql   {y}"
    return None
