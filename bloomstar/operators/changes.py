"""What differs between two deliveries of the same table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_differ(columns: list[str], side: str) -> Column:
    """An aggregate: whether the rows with 1 in ``side`` differ from those with -1, in any order.

    Compares how many rows there are and the sums of their 128-bit hashes,
    added up in parts that do not overflow.  NULL equals NULL.
    """
    values = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    different = F.sum(side) != 0
    for seed in (1, 2):
        digest = F.xxhash64(F.lit(seed), *values)
        for half in (F.shiftright(digest, 32), F.shiftright(F.shiftleft(digest, 32), 32)):
            different = different | (F.sum(half * F.col(side)) != 0)
    return different


def record_changes(before: DataFrame, after: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, record_key, change, rows_before, rows_after) for each key whose rows differ.

    A key differs when some exact row, over all columns of ``after``, occurs a
    different number of times; see ``rows_differ``.  Only the key, two counts
    and the hash sums are shuffled, and a key that holds a large part of a
    table is reduced before its rows meet.  Rows without a key are one record.
    """
    columns = after.columns
    both = before.select(*columns, F.lit(-1).cast("bigint").alias("_side")).unionByName(
        after.select(*columns, F.lit(1).cast("bigint").alias("_side")))
    records = both.groupBy(F.col(key).alias("record_key")).agg(
        F.count_if(F.col("_side") < 0).alias("rows_before"), F.count_if(F.col("_side") > 0).alias("rows_after"),
        rows_differ(columns, "_side").alias("_differs"))
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .otherwise("changed"))
    return records.where("_differs").select(F.lit(table_name).alias("table_name"), "record_key",
                                            change.alias("change"), "rows_before", "rows_after")


EXPORT_KEYS = {"order_lines": "order_id", "customer_master": "customer_id", "product_master": "sku"}


def export_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Orders, customers and products that were added, removed or changed between two sets of exports."""
    orders, customers, products = (record_changes(before[n], after[n], key, n) for n, key in EXPORT_KEYS.items())
    return orders.unionByName(customers).unionByName(products)
