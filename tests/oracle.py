"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("plays", "tracks", "albums", "artists", "play_responses")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def compare(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal as multisets (or as sequences when ``ordered``);
    otherwise a short description of the difference."""
    cols, want = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if not ordered:
        want = sorted(want, key=_key)
        got = sorted(got, key=_key)
    if want == got:
        return None
    if len(want) != len(got):
        msg = f"row counts differ: spark {len(got)} vs sql {len(want)}"
    else:
        msg = "values differ"
    ws, gs = set(want), set(got)
    only_w = [r for r in want if r not in gs][:3]
    only_g = [r for r in got if r not in ws][:3]
    return f"{msg}; sql-only {only_w}; spark-only {only_g}"
