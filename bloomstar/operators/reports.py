"""The dashboard as one long table, and reconciliation against a published copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.functions import month_label, order_month
from bloomstar.operators.kpis import order_count, sums_and_orders

VALUE_TYPE = "decimal(38,6)"
PANELS = [
    "total_sales", "total_margin", "order_count", "average_ticket", "sales_by_month",
    "sales_by_channel", "margin_by_category", "top_customers", "top_products",
]


def _figure(panel: Column, label: Column, value: Column) -> Column:
    return F.struct(panel.alias("panel"), label.cast("string").alias("label"), value.cast(VALUE_TYPE).alias("value"))


def dashboard_tables(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """(panel, label, value) for the nine panels over ``fact`` (already sliced), reading it twice.

    ``fact`` needs the fact columns plus ``category``; customer attributes are
    not used.  One pass counts orders, the other adds up lines.  Months,
    channels and categories are few, so a line counts once for all of them, in
    the cell of its combination, and panels add up cells; besides, it counts
    for its customer and its product.

    The four KPI panels have a NULL label; an empty slice gives NULL sums and
    ticket and a count of 0.  The average ticket is the exact decimal quotient
    rounded half up to six places.
    """
    none, sum_type = F.lit(None), "decimal(38,2)"

    def group(kind: str, label: str, value: str, month: Column = none, category: Column = none, margin: Column = none) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(label).alias("label"), month.cast("date").alias("month"),
                        category.cast("string").alias("category"), F.col(value).cast("decimal(30,2)").alias("value"),
                        margin.cast("decimal(30,2)").alias("margin"))

    groups = fact.select(F.inline(F.array(
        group("cells", "channel", "total_sales", order_month("order_date"), F.col("category"), F.col("margin")),
        group("top_customers", "customer_id", "total_sales"),
        group("top_products", "sku", "quantity")))).groupBy("kind", "label", "month", "category").agg(
        F.sum("value").alias("value"), F.sum("margin").alias("margin"))

    def part(panel: Column, label: Column, value: Column, margin: Column = none) -> Column:
        return F.struct(panel.alias("panel"), label.cast("string").alias("label"), value.cast(sum_type).alias("value"),
                        margin.cast(sum_type).alias("margin"))

    of_cell = F.array(
        part(F.lit("kpis"), none, F.col("value"), F.col("margin")),
        part(F.lit("sales_by_month"), month_label("month"), F.col("value")),
        part(F.lit("sales_by_channel"), F.col("label"), F.col("value")),
        part(F.lit("margin_by_category"), F.col("category"), F.col("margin")))
    of_key = F.array(part(F.col("kind"), F.col("label"), F.col("value")))
    parts = groups.select(F.inline(F.when(F.col("kind") == "cells", of_cell).otherwise(of_key))).unionByName(
        order_count(fact).select(F.lit("kpis").alias("panel"), F.col("order_count").alias("n")), allowMissingColumns=True)

    # Only customers and products are ranked; any other label is a ranking of
    # its own, so every task can drop what is not in a top before rows move.
    ranked = F.col("panel").isin("top_customers", "top_products")
    sums = parts.where(~ranked | F.col("label").isNotNull()).groupBy("panel", "label").agg(
        F.sum("value").alias("value"), F.sum("margin").alias("margin"), F.sum("n").alias("n"))
    order = Window.partitionBy("panel", F.when(~ranked, F.col("label"))).orderBy(F.desc("value"), F.asc("label"))
    best = sums.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= top_n)

    ticket = F.when(F.col("n") > 0, F.col("value") / F.col("n").cast("decimal(20,0)"))
    kpis = F.array(_figure(F.lit("total_sales"), none, F.col("value")), _figure(F.lit("total_margin"), none, F.col("margin")),
                   _figure(F.lit("order_count"), none, F.col("n")), _figure(F.lit("average_ticket"), none, ticket))
    return best.select(F.inline(F.when(F.col("panel") == "kpis", kpis).otherwise(
        F.array(_figure(F.col("panel"), F.col("label"), F.col("value"))))))


def reconcile_kpis(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Match figures on (panel, label), NULL labels matching each other.

    Every figure on either side gets a row; ``matches`` is true only when both
    values are present and equal.
    """
    e = expected.select(F.col("panel").alias("e_panel"), F.col("label").alias("e_label"),
                        F.col("value").alias("expected"))
    p = published.select(F.col("panel").alias("p_panel"), F.col("label").alias("p_label"),
                         F.col("value").alias("published"))
    cond = F.col("e_panel").eqNullSafe(F.col("p_panel")) & F.col("e_label").eqNullSafe(F.col("p_label"))
    joined = e.join(p, cond, "full_outer")
    return joined.select(
        F.coalesce("e_panel", "p_panel").alias("panel"),
        F.when(F.col("e_panel").isNotNull(), F.col("e_label")).otherwise(F.col("p_label")).alias("label"),
        F.col("expected").cast(VALUE_TYPE).alias("expected"),
        F.col("published").cast(VALUE_TYPE).alias("published"),
        F.coalesce(F.col("expected") == F.col("published"), F.lit(False)).alias("matches"),
    )


def web_orders_vs_fact(fact: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Sales and distinct orders per (month, channel) of the order fact and of the web orders.

    The two sources are never merged: each is aggregated on its own and the
    small results are set side by side (full outer join, NULL keys matching
    NULL), so a month or channel present on one side only still shows up.
    Web-order months come from order_date, like the fact's.
    """
    def per_cell(df: DataFrame, prefix: str) -> DataFrame:
        month, channel = order_month("order_date").alias(f"{prefix}_month"), F.col("channel").alias(f"{prefix}_channel")
        cells = sums_and_orders(df, [month, channel], sales=F.col("quantity") * F.col("unit_price"))
        return cells.select(f"{prefix}_month", f"{prefix}_channel", F.col("sales").cast("decimal(38,2)").alias(f"{prefix}_sales"),
                            F.col("order_count").alias(f"{prefix}_orders"))

    f, w = per_cell(fact, "fact"), per_cell(web_orders, "web")
    cond = F.col("fact_month").eqNullSafe(F.col("web_month")) & F.col("fact_channel").eqNullSafe(F.col("web_channel"))
    joined = f.join(w, cond, "full_outer")
    on_fact = F.col("fact_sales").isNotNull()
    return joined.select(
        F.when(on_fact, F.col("fact_month")).otherwise(F.col("web_month")).alias("order_month"),
        F.when(on_fact, F.col("fact_channel")).otherwise(F.col("web_channel")).alias("channel"),
        "fact_sales", F.coalesce("fact_orders", F.lit(0)).alias("fact_orders"),
        "web_sales", F.coalesce("web_orders", F.lit(0)).alias("web_orders"),
    )
