"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def data_root() -> str:
    """The folder that holds the test tables."""
    return os.environ["TEST_DATA_DIR"]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols, digits: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i], digits) for i in idx) for r in got]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, con, sql: str, digits: int = 6):
    cols, a = rows_of_spark(df, digits)
    b = rows_of_duck(con, sql, cols, digits)
    a_sorted = sorted(a, key=_key)
    b_sorted = sorted(b, key=_key)
    assert len(a_sorted) == len(b_sorted), f"row counts differ: spark {len(a_sorted)} vs sql {len(b_sorted)}"
    for x, y in zip(a_sorted, b_sorted):
        assert x == y, f"first differing row:\n spark {x}\n sql   {y}"


def duck_views(folder: str):
    import duckdb

    from orderlens.sources.schemas import TABLE_SCHEMAS

    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
