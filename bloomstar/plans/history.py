"""The stored history of customers and products.

Each load of the exports adds a folder with the versions that begin on its day::

    <history>/<dimension>/valid_from=<day>

Only keys whose attributes changed get a row. A load that is repeated compares
the export with the days before it and replaces its own folder, so repeating it
changes nothing. Loads come in the order of their days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomstar.operators import history as h
from bloomstar.operators import model as m
from bloomstar.sources.storage import path_exists, read_text, replace_table, write_text_atomically

DIMENSIONS = {
    "customers": ("customer_id", m.CUSTOMER_ATTRIBUTES, "customer_id string, name string, country string, segment string, valid_from date"),
    "products": ("sku", m.PRODUCT_ATTRIBUTES, "sku string, category string, cost decimal(18,2), valid_from date"),
}


def read_history(spark: SparkSession, history: str, dimension: str) -> DataFrame:
    """Every version of ``dimension`` (customers or products) with valid_from and valid_to."""
    key, _, schema = DIMENSIONS[dimension]
    path = f"{history}/{dimension}"
    stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return h.with_end_dates(stored, key)


def load_history(spark: SparkSession, model: m.StarModel, history: str, day: datetime.date) -> None:
    """Add the versions that begin with the exports of ``day``."""
    last = read_text(spark, f"{history}/last_day")
    if last and last > day.isoformat():
        raise ValueError(f"the history already holds the exports of {last}")
    for name, rows in (("customers", model.join_customers), ("products", model.join_products)):
        key, attributes, _ = DIMENSIONS[name]
        before = read_history(spark, history, name).where(F.col("valid_from") < F.lit(day))
        replace_table(h.new_versions(before, rows, key, attributes), f"{history}/{name}/valid_from={day.isoformat()}")
    write_text_atomically(spark, f"{history}/last_day", day.isoformat())


def lines_of_their_day(spark: SparkSession, model: m.StarModel, history: str) -> DataFrame:
    """The order lines with customer, product and margin as they were on the day of the order."""
    return h.lines_of_their_day(model.fact, read_history(spark, history, "customers"), read_history(spark, history, "products"))
