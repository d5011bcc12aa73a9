"""Versions of customers and products over time, and order lines with the version of their day.

A version is the attributes that a key had from one day on. The history keeps a
row for each version; a key's versions follow one another without gaps, so the
day a version ends is the day the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.functions import line_margin
from bloomstar.operators.model import CUSTOMER_ATTRIBUTES, FACT_COLUMNS, PRODUCT_ATTRIBUTES, STAR_COLUMNS
from bloomstar.session import materialize


def new_versions(history: DataFrame, dimension: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Rows of ``dimension`` whose attributes differ from the newest version of their key, or whose key is new.

    ``history`` has the key, the attributes and valid_from. NULL equals NULL.
    Rows without a key have no versions.
    """
    newest = history.groupBy(key).agg(F.max_by(F.struct(*attributes), "valid_from").alias("_last"))
    rows = dimension.where(F.col(key).isNotNull()).select(key, *attributes).join(newest, key, "left")
    return rows.where(F.col("_last").isNull() | ~F.struct(*attributes).eqNullSafe(F.col("_last"))).drop("_last")


def with_end_dates(history: DataFrame, key: str) -> DataFrame:
    """``history`` with valid_to, the first day on which the version no longer holds; NULL for the newest one."""
    return history.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))


def _of_their_day(lines: DataFrame, history: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """``lines`` with the attributes that their ``key`` had on order_date.

    Lines before the first version get the first one, lines without a date the
    newest. Each line meets the versions of its key only and matches one of
    them. The versions are stored before they are joined: straight from their
    window they would keep its partitions, and Spark could not split the lines
    of a hot key over several tasks.
    """
    begins = Window.partitionBy(key).orderBy("valid_from")
    versions = materialize(history.select(
        F.col(key).alias("_key"), *attributes, "valid_to",
        F.when(F.row_number().over(begins) > 1, F.col("valid_from")).alias("_from")), "versions")
    day = F.col("order_date")
    holds = (F.col("_from").isNull() | (day >= F.col("_from"))) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    matches = F.when(day.isNull(), F.col("valid_to").isNull()).otherwise(holds)
    return lines.join(versions, (F.col(key) == F.col("_key")) & matches, "left").drop("_key", "_from", "valid_to")


def lines_of_their_day(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with the customer, the product and the margin as they were on the day of the order.

    ``customers`` and ``products`` are histories with their end dates.
    """
    lines = _of_their_day(fact.select(*FACT_COLUMNS), products, "sku", PRODUCT_ATTRIBUTES)
    lines = lines.withColumn("margin", line_margin("quantity", "unit_price", "cost"))
    return _of_their_day(lines, customers, "customer_id", CUSTOMER_ATTRIBUTES).select(*STAR_COLUMNS)
