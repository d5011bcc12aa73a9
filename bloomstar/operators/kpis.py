"""Headline figures and breakdowns over the order fact (or a slice of it)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomstar.functions import UNICODE_WHITESPACE, order_month

SUM_TYPE = "decimal(38,2)"


def _sales_sum() -> Column:
    return F.sum("total_sales").cast(SUM_TYPE)


def _margin_sum() -> Column:
    return F.sum("margin").cast(SUM_TYPE)


def sums_and_orders(fact: DataFrame, keys: "list[Column | str]", **sums: Column) -> DataFrame:
    """``sums`` and the exact number of distinct orders, ``order_count``, per combination of ``keys``.

    Lines move to the task of their order before any are counted: a task that
    reads a large file would otherwise hold all orders of that file at once.
    Lines without an order id are spread over many tasks.
    """
    lines = fact.select(*keys, "order_id", *[value.alias(name) for name, value in sums.items()])
    names = [c for c in lines.columns if c not in sums and c != "order_id"]
    spread = F.when(F.col("order_id").isNull(), F.pmod(F.xxhash64(*lines.columns), F.lit(1024)))
    orders = (lines.withColumn("_spread", spread).repartition("order_id", "_spread")
              .groupBy(*names, "order_id", "_spread").agg(F.count("*").alias("_lines"), *[F.sum(c).alias(c) for c in sums]))
    return orders.groupBy(*names).agg(
        F.sum("_lines").alias("n_lines"), *[F.sum(c).alias(c) for c in sums], F.count("order_id").alias("order_count"))


def ticket(sales: Column, orders: Column) -> Column:
    """Average ticket as a double: sales / distinct orders, NULL when there are none."""
    return F.when(orders > 0, sales.cast("double") / orders)


def total_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(_sales_sum().alias("total_sales"))


def total_margin(fact: DataFrame) -> DataFrame:
    return fact.agg(_margin_sum().alias("total_margin"))


def order_count(fact: DataFrame) -> DataFrame:
    orders = fact.where(F.col("order_id").isNotNull()).select("order_id").repartition("order_id").distinct()
    return orders.agg(F.count("*").alias("order_count"))


def average_ticket(fact: DataFrame) -> DataFrame:
    return kpi_summary(fact).select("average_ticket")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """total_sales, total_margin, order_count, average_ticket in exactly one row.

    A plain global aggregate (not grouping sets), so an empty fact still
    gives one row: NULL sums and ticket, count 0.
    """
    return kpis_by(fact)


def kpis_by(fact: DataFrame, *keys: "Column | str") -> DataFrame:
    """The four headline figures per group; NULL keys form their own group."""
    agg = sums_and_orders(fact, list(keys), total_sales=F.col("total_sales"), total_margin=F.col("margin"))
    names = [c for c in agg.columns if c not in ("n_lines", "total_sales", "total_margin", "order_count")]
    return agg.select(
        *names, F.col("total_sales").cast(SUM_TYPE).alias("total_sales"), F.col("total_margin").cast(SUM_TYPE).alias("total_margin"),
        "order_count", ticket(F.col("total_sales").cast(SUM_TYPE), F.col("order_count")).alias("average_ticket"))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """(order_month, total_sales), ascending month, unknown dates last.

    The aggregate runs in parallel; its result has one row per calendar
    month present, so it is then moved into one partition and sorted there,
    without a range-partitioning (sampling) pass.
    """
    return (
        fact.groupBy(order_month("order_date").alias("order_month"))
        .agg(_sales_sum().alias("total_sales"))
        .repartition(1)
        .sortWithinPartitions(F.col("order_month").asc_nulls_last())
    )


def sales_by_channel(fact: DataFrame) -> DataFrame:
    """(channel, total_sales); channel text compared exactly."""
    return fact.groupBy("channel").agg(_sales_sum().alias("total_sales"))


def channel_mapping(fact: DataFrame) -> DataFrame:
    """(channel, canonical_channel, channel_sales, canonical_sales): exact spellings and what they fold to.

    The canonical channel is the text in lower case without white space.
    """
    from pyspark.sql import Window

    per_channel = sales_by_channel(fact).withColumn(
        "canonical_channel", F.translate(F.lower("channel"), UNICODE_WHITESPACE, ""))
    # One row per spelling by now.
    together = F.sum("total_sales").over(Window.partitionBy("canonical_channel"))
    return per_channel.select("channel", "canonical_channel", F.col("total_sales").alias("channel_sales"),
                              together.cast("decimal(38,2)").alias("canonical_sales"))


def margin_by_category(fact_with_category: DataFrame) -> DataFrame:
    """(category, total_margin); a NULL category forms its own group."""
    return fact_with_category.groupBy("category").agg(_margin_sum().alias("total_margin"))


def kpi_by_month_channel(fact: DataFrame) -> DataFrame:
    """Headline figures per (order_month, channel) cell."""
    return kpis_by(fact, order_month("order_date").alias("order_month"), F.col("channel"))


def _with_country(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    return fact.join(dim_cust.select("customer_id", "country"), "customer_id", "left")


def kpi_by_country(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Headline figures per customer country (NULL covers unknown customers)."""
    return kpis_by(_with_country(fact, dim_cust), "country")


def kpi_cells(fact_with_category: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Additive cells of (order_month, channel, category, country).

    Lines, units, sales and margin sum over any set of cells to the figure
    for that filter combination; order_count is per cell.
    """
    keys = [order_month("order_date").alias("order_month"), "channel", "category", "country"]
    cells = sums_and_orders(_with_country(fact_with_category, dim_cust), keys,
                            units=F.col("quantity"), total_sales=F.col("total_sales"), total_margin=F.col("margin"))
    return cells.select(
        "order_month", "channel", "category", "country", "n_lines", F.col("units").cast("bigint").alias("units"),
        F.col("total_sales").cast(SUM_TYPE).alias("total_sales"), F.col("total_margin").cast(SUM_TYPE).alias("total_margin"),
        "order_count")
