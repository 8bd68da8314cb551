"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["movements", "balances", "companies", "parties", "accounts", "withholding_rules", "payables", "year_openings", "payee_register", "journal_lines"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _split(row):
    """Exact part of a row (floats masked) and its floats."""
    exact = tuple("<float>" if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(got_rows, want_rows):
    """Multiset equality; floats compared with a relative tolerance of 1e-9."""
    got, want = {}, {}
    for rows, into in ((got_rows, got), (want_rows, want)):
        for r in rows:
            exact, floats = _split(r)
            into.setdefault(exact, []).append(floats)
    problems = []
    for key in set(got) | set(want):
        g = sorted(got.get(key, []))
        w = sorted(want.get(key, []))
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            problems.append((key, g[:3], w[:3]))
    return problems


def assert_same(spark_df, folder: str, sql: str):
    names, expected = duck(folder, sql)
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    want = [tuple(norm(x) for x in r) for r in expected]
    problems = same_rows(rows_of(spark_df), want)
    assert not problems, f"{len(problems)} differing keys, e.g. {problems[:3]}"
    return len(want)
