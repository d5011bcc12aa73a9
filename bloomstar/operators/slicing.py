"""Dashboard filters over the fact or the star.

An omitted filter keeps every row; an empty list keeps none; ``None`` in a
list selects rows whose attribute is NULL; values compare exactly.  Date
bounds are inclusive and a NULL date fails any present bound.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value: "dt.date | str") -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def values_condition(col: "Column | str", values: Iterable | None) -> Column | None:
    """Membership test with the filter rules above; None means no condition."""
    if values is None:
        return None
    c = F.col(col) if isinstance(col, str) else col
    vals = list(values)
    present = [v for v in vals if v is not None]
    cond = F.coalesce(c.isin(present), F.lit(False)) if present else F.lit(False)
    if len(present) < len(vals):
        cond = cond | c.isNull()
    return cond


def date_condition(df: DataFrame, start=None, end=None, column: str = "order_date") -> Column | None:
    conds = []
    if start is not None:
        s = _as_date(start)
        conds.append(F.col(column) >= F.lit(s))
        if "order_month" in df.columns:
            # Stored facts are partitioned by month; a bound on the partition
            # column lets the scan skip whole months.
            conds.append(F.col("order_month") >= F.lit(s.replace(day=1)))
    if end is not None:
        e = _as_date(end)
        conds.append(F.col(column) <= F.lit(e))
        if "order_month" in df.columns:
            conds.append(F.col("order_month") <= F.lit(e.replace(day=1)))
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _apply(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


def filter_dates(df: DataFrame, start=None, end=None) -> DataFrame:
    return _apply(df, date_condition(df, start, end))


def filter_channels(df: DataFrame, values: Iterable | None = None) -> DataFrame:
    return _apply(df, values_condition("channel", values))


def filter_categories(star: DataFrame, values: Iterable | None = None) -> DataFrame:
    return _apply(star, values_condition("category", values))


def filter_countries(star: DataFrame, values: Iterable | None = None) -> DataFrame:
    return _apply(star, values_condition("country", values))


def slice_sales(star: DataFrame, start=None, end=None, channels=None, categories=None,
                countries=None, customer_ids=None, skus=None) -> DataFrame:
    """AND of every present filter."""
    out = filter_dates(star, start, end)
    for column, values in (("channel", channels), ("category", categories), ("country", countries),
                           ("customer_id", customer_ids), ("sku", skus)):
        out = _apply(out, values_condition(column, values))
    return out
