"""Dashboard cells whose order counts can be combined.

A distinct count cannot be added up: an order in two cells counts once. Each
cell therefore holds a HyperLogLog sketch of its order ids. Sketches of any set
of cells merge into the sketch of all their orders, so the stored cells answer
every dashboard filter without the order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomstar.functions import order_month
from bloomstar.operators.kpis import SUM_TYPE, ticket

#: 2^14 registers: counts have a relative standard error of 0.8%, whatever number of cells is merged.
SKETCH_BITS = 14


def sketch_cells(star: DataFrame) -> DataFrame:
    """Cells of (order_month, channel, category, country) with lines, units, sales, margin and an order sketch."""
    return star.groupBy(order_month("order_date").alias("order_month"), "channel", "category", "country").agg(
        F.count("*").alias("n_lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_sales").cast(SUM_TYPE).alias("total_sales"), F.sum("margin").cast(SUM_TYPE).alias("total_margin"),
        F.hll_sketch_agg("order_id", F.lit(SKETCH_BITS)).alias("order_sketch"))


def kpis_from_cells(cells: DataFrame, *keys: Column | str) -> DataFrame:
    """Sales, margin, estimated orders and average ticket of ``cells`` for each combination of ``keys``.

    Filter the cells first to answer a filtered dashboard. Without keys the
    result is one row.
    """
    merged = cells.groupBy(*keys).agg(
        F.sum("total_sales").cast(SUM_TYPE).alias("total_sales"), F.sum("total_margin").cast(SUM_TYPE).alias("total_margin"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("order_sketch")), F.lit(0)).cast("double").alias("order_count"))
    return merged.withColumn("average_ticket", ticket(F.col("total_sales"), F.col("order_count")))
