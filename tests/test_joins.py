"""Salted joins equal plain joins, with a customer holding a third of the lines."""

from pyspark.sql import functions as F

from bloomstar.operators import joins
from bloomstar.operators import model as m
from bloomstar.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_hot_keys_are_bounded(spark):
    rows = [("hot",)] * 400 + [(f"k{i}",) for i in range(600)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k string")
    assert [r.k for r in joins.hot_keys(df, "k", max_keys=10).collect()] == ["hot"]
    assert joins.hot_keys(df, "k", max_keys=1000).count() <= 1000


def test_salted_join_equals_plain_join(spark):
    # Made-up lines: one customer holds a third of them, some customers are unknown.
    lines = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("C7")).otherwise(F.concat(F.lit("C"), (F.col("id") % 50).cast("string")))
        .alias("customer_id"), F.col("id").alias("line"), (F.col("id") % 5).alias("q"))
    lines = lines.unionByName(spark.createDataFrame([(None, 5000, 1), ("C999", 5001, 2)], lines.schema))
    dim = spark.range(40).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"),
                                 (F.col("id") * 10).alias("attr"))
    hot = joins.hot_keys(lines, "customer_id", max_keys=10)
    assert [r[0] for r in hot.collect()] == ["C7"]
    for how in ("left", "inner"):
        plain = lines.join(dim, "customer_id", how)
        salted = joins.salted_join(lines, dim, "customer_id", how, hot, salt_buckets=8)
        assert sorted(salted.columns) == sorted(plain.columns)
        assert_same_rows(salted.select(*plain.columns).collect(), plain.collect(), how)


def test_star_with_salted_customers(spark):
    mdl = jobs.exports_model(spark, data_dir("sf0.001"))
    hot = joins.hot_keys(mdl.order_lines, "customer_id", max_keys=50)
    assert hot.count() >= 1
    salted = m.star_orders(mdl.stg_orders, mdl.join_products, mdl.join_customers, hot)
    assert_same_rows(salted.collect(), mdl.star.collect(), "star")


def test_star_model_option(spark):
    from bloomstar.sources.exports import read_export

    d = data_dir("sf0.001")
    read = [read_export(spark, d, n) for n in ("order_lines", "customer_master", "product_master")]
    salted = m.StarModel(*read, hot_customer_keys=20).star
    assert_same_rows(salted.collect(), m.StarModel(*read).star.collect(), "option")
