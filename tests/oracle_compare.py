"""Helpers comparing a Spark result with DuckDB reference SQL over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sf_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    if v is None:
        return (0, "")
    if isinstance(v, tuple) and v and v[0] == "f":
        return (1, round(v[1], 6))
    return (1, str(v))


def _close(a, b):
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
        x, y = a[1], b[1]
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple(_key_atom(x) for x in row)


def _key_atom(v):
    if v is None:
        return (0, "")
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        return (1, f"{v[1]:.6e}")
    if isinstance(v, tuple):
        return (2, str([_key_atom(x) for x in v]))
    return (1, str(v))


def assert_same(spark_df, sf_dir, sql, ordered_by=None):
    cols, want = duck_rows(sf_dir, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
