"""Comparison helpers: results as multisets of normalised rows."""

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(left: Counter, right: Counter, limit: int = 5):
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:limit]}; "
        f"{sum(only_right.values())} rows only in SQL, e.g. {list(only_right)[:limit]}")
