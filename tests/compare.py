"""Row-set comparison that treats decimals, floats, NaN and NULL consistently."""

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", float(f"{v:.10g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if v is None:
        return ("null",)
    return ("v", v)


def row_set(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected, label=""):
    g, e = row_set(got), row_set(expected)
    if g != e:
        only_g = [r for r in g if r not in e][:5]
        only_e = [r for r in e if r not in g][:5]
        raise AssertionError(f"{label}: {len(g)} vs {len(e)} rows\nonly in Spark: {only_g}\nonly in SQL: {only_e}")
