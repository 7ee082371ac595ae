"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("txn_batch_rows", "batch_objects", "rate_quotes", "mart_prior", "staging_prior")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>" if not math.isnan(v) else "nan")
            floats.append(v)
        else:
            exact.append(_norm(v))
    return tuple(exact), tuple(floats)


def normalise(rows) -> Counter:
    return Counter(_split(r)[0] for r in rows)


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    got = [tuple(r) for r in spark_df.collect()]
    want = duckdb_rows(tables_dir, sql)
    g, w = normalise(got), normalise(want)
    if g != w:
        missing = list((w - g).elements())[:10]
        extra = list((g - w).elements())[:10]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nunexpected: {extra}"
        )
    groups = {}
    for r in got:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[0].append(f)
    for r in want:
        e, f = _split(r)
        groups[e][1].append(f)
    for e, (a, b) in groups.items():
        for x, y in zip(sorted(a), sorted(b)):
            assert _close(x, y), f"row {e}: {x} vs {y}"
