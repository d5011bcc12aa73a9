"""Cheap estimates over the order fact, each within a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.functions import order_month

# HyperLogLog++ relative standard deviations.  0.005 keeps a 2% bound at four
# standard deviations; 0.01 keeps a 5% bound at five.
ORDER_COUNT_RSD = 0.005
MONTHLY_ORDERS_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_order_count(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids, estimated with HyperLogLog++ (one sketch per task, merged)."""
    return fact.agg(
        F.approx_count_distinct("order_id", ORDER_COUNT_RSD).cast("double").alias("approx_order_count"))


def approx_orders_by_month(fact: DataFrame) -> DataFrame:
    """Estimated distinct orders per month; the set of months is exact."""
    return fact.groupBy(order_month("order_date").alias("order_month")).agg(
        F.approx_count_distinct("order_id", MONTHLY_ORDERS_RSD).cast("double").alias("approx_orders"))


def order_tickets(fact: DataFrame) -> DataFrame:
    """(order_id, ticket): sales per distinct non-NULL order id."""
    return (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("total_sales").alias("ticket"))
    )


def approx_ticket_quantiles(fact: DataFrame) -> DataFrame:
    """p50, p90, p99 of order tickets from a mergeable quantile sketch.

    Each value is an actual ticket whose rank is within N/accuracy of the
    exact quantile's rank.  NULL for all three when there are no orders.
    """
    q = F.percentile_approx(F.col("ticket").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return order_tickets(fact).agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Skus with at least ``min_share`` of all units, with their units.

    Units per sku are summed with map-side combining, which already reduces
    the data to one row per sku per task, so the answer here is exact (an
    exact answer meets every error bound).  The total is a scalar subquery.
    """
    per_sku = fact.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.sum("quantity").alias("units"))
    total_units = fact.agg(F.sum("quantity")).scalar()
    return per_sku.where(F.col("units") >= F.lit(min_share) * total_units).select(
        "sku", F.col("units").cast("double").alias("approx_units"))
