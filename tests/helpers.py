"""Small helpers shared by the tests."""

import math

import duckdb

from parcelscope.sources.schema import SOURCE_TABLES


def duck(folder):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_from_frames(frames):
    """DuckDB with each pandas frame registered under its table name."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 4))
    return ("v", "" if v is None else str(v))


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, exp, ordered=False):
    a = [tuple(r) for r in got]
    b = [tuple(r) for r in exp]
    if not ordered:
        a = sorted(a, key=lambda r: [_norm(v) for v in r])
        b = sorted(b, key=lambda r: [_norm(v) for v in r])
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)
