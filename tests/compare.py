"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-4)
    return a == b


def assert_same(spark_df, duck_rel_rows, duck_cols, label=""):
    s_cols = spark_df.columns
    assert [c.lower() for c in s_cols] == [c.lower() for c in duck_cols], (label, s_cols, duck_cols)
    s_rows = normalise(tuple(r) for r in spark_df.collect())
    d_rows = normalise(duck_rel_rows)
    assert len(s_rows) == len(d_rows), (label, len(s_rows), len(d_rows))
    bad = [(x, y) for x, y in zip(s_rows, d_rows) if not all(close(p, q) for p, q in zip(x, y))]
    assert not bad, (label, bad[:5])


def run_duck(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return rel.fetchall(), cols
