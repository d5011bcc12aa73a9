"""Top-k rankings.  Ties are broken by ascending key in binary string order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.operators.kpis import SUM_TYPE


def customer_revenue(fact: DataFrame) -> DataFrame:
    """(customer_id, total_sales) per non-NULL customer id, summed before any join."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_sales").cast(SUM_TYPE).alias("total_sales"))
    )


def top_customers(fact: DataFrame, dim_cust: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the most revenue, with their name (NULL when unknown).

    Revenue is summed per customer id first (partial aggregation absorbs a
    hot customer), the top n are taken with a per-task heap, and only those
    n rows are joined to the customer dimension for the name.
    """
    top = customer_revenue(fact).orderBy(F.desc("total_sales"), F.asc("customer_id")).limit(n)
    # Only the n winners' names are needed: the dimension is first reduced to
    # them through a broadcast of at most n ids, so it is never shuffled whole.
    names = dim_cust.select("customer_id", "name").join(
        F.broadcast(top.select("customer_id")), "customer_id", "left_semi")
    named = top.join(names, "customer_id", "left")
    return named.select("customer_id", "name", "total_sales").orderBy(
        F.desc("total_sales"), F.asc("customer_id"))


def product_sales(fact_with_category: DataFrame) -> DataFrame:
    """(sku, category, units, total_sales) per non-NULL sku."""
    return (
        fact_with_category.where(F.col("sku").isNotNull())
        .groupBy("sku", "category")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_sales").cast(SUM_TYPE).alias("total_sales"),
        )
    )


def top_products(fact_with_category: DataFrame, n: int = 10, by: str = "units") -> DataFrame:
    """The n best-selling products by ``units`` (default) or by ``revenue``."""
    measure = {"units": "units", "revenue": "total_sales"}[by]
    return (
        product_sales(fact_with_category)
        .orderBy(F.desc(measure), F.asc("sku"))
        .limit(n)
        .select("sku", "category", "units", "total_sales")
    )


def top_n_per_group(df: DataFrame, group: str, order: list, n: int, salt_buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """The first n rows of each ``group`` under the total order ``order``, ranked 1..n.

    Two rounds so that no task sorts a whole group (one country may hold a
    third of all customers): rows are first ranked inside (group, salt)
    sub-groups, where the salt is a hash of the row, keeping n per
    sub-group; the final ranking runs on at most n * salt_buckets rows per
    group.  Exact, because every row of the true top n is also in the top n
    of its own sub-group.  ``order`` must be a total order (ties broken).
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)


def top_customers_by_country(fact: DataFrame, dim_cust: DataFrame, n: int = 10) -> DataFrame:
    """Per customer country, the n customers with the most revenue within it.

    Sales are summed per customer before the customer dimension is joined
    (country depends on the customer only), so the join sees one row per
    customer instead of one per order line; unknown customers get a NULL
    country, which is a group of its own.
    """
    per_customer = customer_revenue(fact).join(
        dim_cust.select("customer_id", "country", "name"), "customer_id", "left")
    ranked = top_n_per_group(per_customer, "country", [F.desc("total_sales"), F.asc("customer_id")], n,
                             rank_col="rank_in_country")
    return ranked.select(
        "country", F.col("rank_in_country").cast("int").alias("rank_in_country"),
        "customer_id", "name", "total_sales",
    )


def companion_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """For each sku the n others that share the most orders with it, ties by sku.

    Each pair of an order is formed once, in one direction, and counted before
    it moves on.  An order's pairs grow with the square of its different skus,
    not of its lines.  ``share`` is the part of the sku's orders that hold both.
    """
    held = fact.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull()).select("order_id", "sku").distinct()
    other = held.withColumnRenamed("sku", "companion_sku")
    pairs = (held.join(other, "order_id").where(F.col("sku") < F.col("companion_sku"))
             .groupBy("sku", "companion_sku").agg(F.count("*").alias("n_orders")))
    both_ways = pairs.select(F.inline(F.array(
        F.struct("sku", "companion_sku", "n_orders"),
        F.struct(F.col("companion_sku").alias("sku"), F.col("sku").alias("companion_sku"), "n_orders"))))
    best = top_n_per_group(both_ways, "sku", [F.desc("n_orders"), F.asc("companion_sku")], n, rank_col="position")
    totals = held.groupBy("sku").agg(F.count("*").alias("_all_orders"))
    return best.join(totals, "sku").select(
        "sku", "companion_sku", F.col("position").cast("int").alias("position"), "n_orders",
        (F.col("n_orders") / F.col("_all_orders")).alias("share"))
