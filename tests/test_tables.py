"""Tables by path and by catalog name: reset, append, reload modes."""

import os

from pyspark.sql import functions as F

from bloomstar.plans import batch
from bloomstar.plans import intake as jobs
from bloomstar.sources.exports import read_export
from bloomstar.sources.schemas import WEB_ORDERS
from tests.conftest import data_dir


def test_reset_catalog_table_then_append_from_one(spark, scratch_dir):
    folder = data_dir("sf0.001")
    spark.sql("DROP TABLE IF EXISTS web_orders_test")
    empty = jobs.reset_intake(spark, "web_orders_test")
    assert empty.count() == 0
    assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in WEB_ORDERS]
    subs = read_export(spark, folder, "order_submissions")
    cust = read_export(spark, folder, "customer_master")
    prod = read_export(spark, folder, "product_master")
    first = jobs.intake_batch_load(spark, subs.where("seq <= 700"), cust, prod, "web_orders_test",
                                   "web_rejects_test", scratch_dir).count()
    jobs.intake_batch_load(spark, subs.where("seq > 700"), cust, prod, "web_orders_test",
                           "web_rejects_test", scratch_dir)
    table = spark.table("web_orders_test")
    ids = sorted(r.id for r in table.select("id").collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > first > 0
    assert spark.table("web_rejects_test").count() + len(ids) == subs.count()
    spark.sql("DROP TABLE web_orders_test")
    spark.sql("DROP TABLE web_rejects_test")


def test_reload_modes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw_products")
    products = read_export(spark, data_dir("sf0.001"), "product_master")
    batch.reload_raw(products, path)
    # Truncate keeps the stored definition: columns are matched by name and
    # cast to the stored types, whatever order the new rows come in.
    shuffled = products.select("active", "cost", "sku", "category").limit(5)
    batch.reload_raw(shuffled, path, mode="truncate")
    stored = spark.read.parquet(path)
    assert stored.columns == ["sku", "category", "cost", "active"]
    assert stored.count() == 5
    batch.reload_raw(products.select("sku", F.lit(1).alias("n")), path, mode="recreate")
    assert spark.read.parquet(path).columns == ["sku", "n"]


def test_reload_catalog_table_truncate(spark):
    spark.sql("DROP TABLE IF EXISTS raw_customers_test")
    customers = read_export(spark, data_dir("sf0.001"), "customer_master")
    batch.reload_raw(customers, "raw_customers_test")
    batch.reload_raw(customers.limit(3), "raw_customers_test", mode="truncate")
    assert spark.table("raw_customers_test").count() == 3
    spark.sql("DROP TABLE raw_customers_test")
