"""Prices and sales compared over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.functions import order_month
from bloomstar.operators.kpis import SUM_TYPE


def price_as_of(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Each of ``orders`` next to the average price of its sku on the last earlier day with a sale.

    ``orders`` has seq, sku, order_date and unit_price. Both sides are reduced
    to one row for each sku and day before they are put in order, so however
    often a product is sold or ordered, its window holds no more rows than there
    are days.
    """
    paid = fact.where(F.col("order_date").isNotNull()).groupBy("sku", "order_date").agg(
        (F.sum("total_sales").cast("double") / F.sum("quantity")).alias("price"))
    asked = orders.select("sku", "order_date").distinct()
    days = paid.select("sku", "order_date", F.struct("order_date", "price").alias("sale")).unionByName(asked.withColumn("sale", F.lit(None)))
    earlier = Window.partitionBy("sku").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    last = (days.withColumn("day", F.unix_date("order_date")).withColumn("last", F.max("sale").over(earlier)).where(F.col("sale").isNull())
            .select("sku", "order_date", F.col("last.order_date").alias("last_date"), F.col("last.price").alias("last_price")))
    return orders.select("seq", "sku", "order_date", "unit_price").join(last, ["sku", "order_date"], "left").select(
        "seq", "sku", "order_date", "unit_price", "last_date", "last_price",
        (F.col("unit_price").cast("double") / F.col("last_price")).alias("price_ratio"))


def sales_change_drivers(fact_with_category: DataFrame) -> DataFrame:
    """Why each category's sales of a month differ from those of the same month a year earlier.

    The difference is split by sku into a change of units, a change of price,
    and the sales of products that came or went. Each month of a sku is added up
    once and counts twice: for its own month, and as the past of the month a
    year later.
    """
    months = fact_with_category.where(F.col("order_date").isNotNull()).groupBy(
        "category", "sku", order_month("order_date").alias("order_month")).agg(
        F.sum("total_sales").cast(SUM_TYPE).alias("sales"), F.sum("quantity").alias("units"))
    none = [F.lit(0).cast(SUM_TYPE), F.lit(0).cast("bigint")]
    now, past = [F.col("sales"), F.col("units")], [F.col("sales").alias("sales_before"), F.col("units").alias("units_before")]
    both = months.select("category", "sku", F.inline(F.array(
        F.struct(F.col("order_month"), *now, none[0].alias("sales_before"), none[1].alias("units_before")),
        F.struct(F.add_months("order_month", 12).alias("order_month"), none[0].alias("sales"), none[1].alias("units"), *past))))
    skus = both.groupBy("order_month", "category", "sku").agg(
        *[F.sum(c).cast(t).alias(c) for c, t in (("sales", SUM_TYPE), ("units", "bigint"), ("sales_before", SUM_TYPE), ("units_before", "bigint"))])
    s, u, s0, u0 = (F.col(c) for c in ("sales", "units", "sales_before", "units_before"))
    price, price_before = F.try_divide(s.cast("double"), u), F.try_divide(s0.cast("double"), u0)
    stayed = (u > 0) & (u0 > 0)
    return skus.groupBy("order_month", "category").agg(
        F.sum(s).cast(SUM_TYPE).alias("total_sales"), F.sum(s0).cast(SUM_TYPE).alias("sales_before"),
        F.sum(F.when(stayed, (u - u0) * price_before).otherwise(0.0)).alias("volume_effect"),
        F.sum(F.when(stayed, (price - price_before) * u).otherwise(0.0)).alias("price_effect"),
        F.sum(F.when(~stayed, s - s0).otherwise(0)).cast(SUM_TYPE).alias("range_effect"),
        F.sum(u).alias("_units")).where(F.col("_units") > 0).drop("_units")
