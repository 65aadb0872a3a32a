"""Run reference SQL in DuckDB over a folder of tables and compare results
with Spark DataFrames, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, str, dt.date)):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(df, con, sql: str, ignore: tuple[str, ...] = ()) -> str | None:
    """None when ``df`` and the SQL give the same columns and the same bag of
    rows (floats to 9 significant digits); otherwise a short description."""
    scols, srows = rows_of_df(df)
    dcols, drows = rows_of_sql(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    keep = [i for i, c in enumerate(scols) if c not in ignore]
    srows = sorted((tuple(r[i] for i in keep) for r in srows), key=_key)
    drows = sorted((tuple(r[i] for i in keep) for r in drows), key=_key)
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    for a, b in zip(srows, drows):
        if a != b:
            return f"first differing row: spark {a} vs sql {b}"
    return None
