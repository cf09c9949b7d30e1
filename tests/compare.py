"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are matched as multisets: both sides are sorted on their values (floats
coarsely rounded for ordering only), then compared pairwise with floats equal
within a small tolerance, since the two engines may sum in different orders.
"""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["feed_actions", "message_actions", "user_day_loaded", "metric_series", "export_lines",
          "sent_messages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, int):
        return int(v)
    if hasattr(v, "to_pydatetime"):
        return None if pd.isna(v) else v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _order_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), (round(x, 4) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_order_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows_of([dict(zip(names, row)) for row in res.fetchall()], columns)


def _coarse(row: tuple) -> tuple:
    return tuple(round(x, 4) if isinstance(x, float) else x for x in row)


def assert_same(df, con, sql: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if len(got) == len(want) and all(all(_same(a, b) for a, b in zip(g, w)) for g, w in zip(got, want)):
        return
    extra = list((Counter(map(_coarse, got)) - Counter(map(_coarse, want))).elements())[:5]
    missing = list((Counter(map(_coarse, want)) - Counter(map(_coarse, got))).elements())[:5]
    pairs = [(g, w) for g, w in zip(got, want) if not all(_same(a, b) for a, b in zip(g, w))][:3]
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}; "
                         f"first differing pairs {pairs}")
