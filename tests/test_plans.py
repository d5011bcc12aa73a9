"""Physical plans: pushdown, pruning, no Python UDFs, no Cartesian products, and
skew splitting of a join on a customer that holds a third of all lines."""

import pytest
from pyspark.sql import functions as F

from bloomstar.operators import kpis, quality
from bloomstar.operators import model as m
from bloomstar.operators.reports import dashboard_tables
from bloomstar.plans import jobs
from bloomstar.sources.schemas import ORDER_LINES
from tests.conftest import data_dir

PLANNED = ["kpi_summary", "sales_by_month", "top_customers", "top_products", "kpi_by_country",
           "kpi_cells", "top_customers_by_country", "data_quality_review", "validate_submissions",
           "assign_intake_ids", "star_orders", "slice_sales", "dq_orphan_customers",
           "dq_lines_lost_from_fact", "repeated_submissions"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan, (name, node)


def test_filters_and_columns_reach_the_scan(spark):
    plan = executed_plan(jobs.kpi_summary(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(unit_price), GreaterThan(quantity,0)" in plan
    scan = [line for line in plan.splitlines() if "order_lines.parquet" in line][0]
    # The headline figures never read the date, channel or customer columns.
    assert "order_date" not in scan and "channel" not in scan and "customer_id" not in scan


def test_dashboard_reads_order_lines_twice(spark):
    plan = jobs.kpi_dashboard(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("order_lines.parquet") == 2
    assert "WindowGroupLimit" in plan  # tasks drop what cannot be in a top ten before rows move


def test_dashboard_counts_a_line_once_for_month_channel_and_category(spark):
    fact = spark.createDataFrame([("O1", "C1", "S1", 2, "web"), ("O1", None, "S2", 1, "store")],
                                 "order_id string, customer_id string, sku string, quantity int, channel string").select(
        "*", F.lit("Gift Set").alias("category"), F.lit("2024-03-07").cast("date").alias("order_date"),
        F.col("quantity").cast("decimal(29,2)").alias("total_sales"), F.lit(1).cast("decimal(30,2)").alias("margin"))
    def figures(rows):
        return {(r.panel, r.label): r.value and float(r.value) for r in dashboard_tables(rows).collect()}

    kpis_of_none = {("total_sales", None): None, ("total_margin", None): None, ("order_count", None): 0, ("average_ticket", None): None}
    assert figures(fact.where("quantity > 5")) == kpis_of_none
    assert figures(fact) == {
        ("total_sales", None): 3, ("total_margin", None): 2, ("order_count", None): 1, ("average_ticket", None): 3,
        ("sales_by_month", "2024-03"): 3, ("sales_by_channel", "web"): 2, ("sales_by_channel", "store"): 1,
        ("margin_by_category", "Gift Set"): 2, ("top_customers", "C1"): 2, ("top_products", "S1"): 2, ("top_products", "S2"): 1}
    plan = dashboard_tables(fact)._jdf.queryExecution().optimizedPlan().toString()
    per_line = [line for line in plan.splitlines() if "Generate inline" in line][-1]
    assert per_line.count("kind,") == 3  # cell, customer and product


def small_exports(spark):
    lines = spark.createDataFrame([("O1", "C1", "S1", 1, None, "2024-03-07", "web")], ORDER_LINES)
    return lines, spark.createDataFrame([("C1",)], "customer_id string"), spark.createDataFrame(
        [("S1", "Gift Set", None)], "sku string, category string, cost decimal(18,2)")


def test_lines_with_unknown_keys_are_counted_without_joining_lines(spark):
    lines, customers, products = small_exports(spark)
    for report in (quality.dq_report(lines, customers, products), quality.dq_near_miss_keys(lines, customers, products),
                   quality.dq_lines_lost_from_fact(lines, products)):
        assert "LeftAnti" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_lines_meet_by_order_before_orders_are_counted(spark):
    fact = spark.createDataFrame(
        [("O1", "C1", 1, "web"), ("O1", "C1", 2, "web"), ("O2", "C2", 3, "web"), (None, "C1", 4, "web"), (None, "C1", 5, None)],
        "order_id string, customer_id string, quantity int, channel string").select(
        "*", F.lit("Gift Set").alias("category"), F.lit("2024-03-07").cast("date").alias("order_date"),
        F.col("quantity").cast("decimal(29,2)").alias("total_sales"), F.lit(1).cast("decimal(30,2)").alias("margin"))
    customers = spark.createDataFrame([("C1", "Peru")], "customer_id string, country string")
    cells = kpis.kpi_cells(fact, customers)
    below = executed_plan(cells).split("REPARTITION_BY_COL")
    assert len(below) == 2 and "Aggregate" not in below[1]
    rows = {(r.channel, r.country): (r.n_lines, r.units, int(r.total_sales), int(r.total_margin), r.order_count) for r in cells.collect()}
    assert rows == {("web", "Peru"): (3, 7, 7, 3, 1), ("web", None): (1, 3, 3, 1, 1), (None, "Peru"): (1, 5, 5, 1, 0)}


def test_hot_customer_join_is_split(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        n = 60_000
        lines = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit("C000000007"))
            .otherwise(F.format_string("C%09d", (F.col("id") % 5000).cast("int"))).alias("customer_id"),
            F.col("id").alias("order_id"), F.lit(1).alias("quantity"))
        dim = spark.range(5000).select(F.format_string("C%09d", F.col("id").cast("int")).alias("customer_id"),
                                       F.lit("n").alias("name"), F.lit("Peru").alias("country"),
                                       F.lit("Retail").alias("segment"))
        joined = m.with_customer(lines, dim)
        assert len(joined.collect()) == n
        plan = executed_plan(joined)  # the final adaptive plan of the run above
        assert "skew=true" in plan
        assert joined.where(F.col("country").isNull()).count() == 0
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
