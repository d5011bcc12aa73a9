"""Warehouse jobs: reloads, refresh, publishing, reruns."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from bloomstar.operators.model import StarModel
from bloomstar.plans import batch, expected_sql
from bloomstar.sources.schemas import CUSTOMER_MASTER, ORDER_LINES, PRODUCT_MASTER
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over


def test_load_twice_leaves_same_tables(spark, scratch_dir):
    folder = data_dir("odd")
    wh = os.path.join(scratch_dir, "wh")
    first = {r.table_name: r.n_rows for r in batch.load_raw_tables(spark, folder, wh).collect()}
    second = {r.table_name: r.n_rows for r in batch.load_raw_tables(spark, folder, wh).collect()}
    assert first == second
    raw = spark.read.parquet(batch.raw_table_path(wh, "order_lines"))
    src = spark.read.parquet(f"{folder}/order_lines.parquet")
    assert raw.exceptAll(src).count() == 0 and src.exceptAll(raw).count() == 0
    assert dict(raw.dtypes)["order_date"] == "string"


def test_refresh_moves_narrow_rows_and_packs_tables(spark, scratch_dir):
    lines = spark.createDataFrame([("O1", "C1", "S1", 3, Decimal("2.50"), "2024-03-07", "web")], ORDER_LINES)
    customers = spark.createDataFrame([("C1", "Ana", "Peru", "Retail", None)], CUSTOMER_MASTER)
    products = spark.createDataFrame([("S1", "Gift Set", Decimal("1.00"), True)], PRODUCT_MASTER)
    version, fact = batch.refresh_star_model(spark, StarModel(lines, customers, products), scratch_dir)
    assert [(r.total_sales, r.margin) for r in fact.collect()] == [(Decimal("7.50"), Decimal("4.50"))]
    files = [f for _, _, names in os.walk(version) for f in names if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    # Customers are joined before product attributes widen the rows.
    plan = batch.stored_star(spark, version)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "sku" in joins[0] and "customer_id" in joins[1]


def test_refresh_publishes_complete_versions(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = os.path.join(scratch_dir, "wh")
    batch.load_raw_tables(spark, folder, wh).collect()
    v1, fact1 = batch.refresh_star_model(spark, batch.read_raw(spark, wh), wh)
    rows1 = fact1.collect()
    assert batch.published_model(spark, wh) == v1
    for table in ["stg_orders", "stg_products", "stg_customers", "dim_customers", "dim_products", "fact_orders"]:
        assert os.path.isdir(os.path.join(v1, table))
    assert any(d.startswith("order_month=") for d in os.listdir(os.path.join(v1, "fact_orders")))
    v2, fact2 = batch.refresh_star_model(spark, batch.read_raw(spark, wh), wh)
    assert v2 != v1 and batch.published_model(spark, wh) == v2
    assert_same_rows(fact2.collect(), rows1, "rerun")
    con = duck_over(folder)
    assert_same_rows(rows1, con.execute(expected_sql.REFRESH_STAR_MODEL).fetchall(), "fact")


def test_month_filter_prunes_stored_partitions(spark, scratch_dir):
    from bloomstar.operators import slicing

    folder = data_dir("sf0.001")
    wh = os.path.join(scratch_dir, "wh")
    batch.load_raw_tables(spark, folder, wh).collect()
    v, _ = batch.refresh_star_model(spark, batch.read_raw(spark, wh), wh)
    stored = spark.read.parquet(f"{v}/fact_orders")
    sliced = slicing.filter_dates(stored, "2024-02-01", "2024-02-29")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert sliced.count() == stored.where(
        (F.col("order_date") >= "2024-02-01") & (F.col("order_date") <= "2024-02-29")).count()


def test_full_refresh_run_publishes_dashboard(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = os.path.join(scratch_dir, "wh")
    first = batch.full_refresh_run(spark, folder, wh).collect()
    second = batch.full_refresh_run(spark, folder, wh).collect()
    assert_same_rows(first, second, "rerun")
    assert_same_rows(first, duck_over(folder).execute(expected_sql.KPI_DASHBOARD).fetchall(), "dashboard")
    assert os.path.isdir(os.path.join(wh, "quality", "dq_report"))


def test_published_dashboard_equals_dashboard_over_exports(spark, scratch_dir):
    from bloomstar.plans import jobs

    folder = data_dir("sf0.001")
    wh = os.path.join(scratch_dir, "wh")
    batch.refresh_star_model(spark, jobs.exports_model(spark, folder), wh)
    params = dict(start="2024-02-01", end="2024-05-31", channels=["web", "store"], countries=["Colombia", None])
    got = batch.published_dashboard(spark, wh, **params).collect()
    assert_same_rows(got, jobs.kpi_dashboard(spark, folder, **params).collect(), "published")
    assert_same_rows(batch.published_dashboard(spark, wh).collect(),
                     jobs.kpi_dashboard(spark, folder).collect(), "unfiltered")


def test_refresh_model_from_exports(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = os.path.join(scratch_dir, "wh")
    fact = batch.refresh_model(spark, folder, wh)
    assert_same_rows(fact.collect(), duck_over(folder).execute(expected_sql.REFRESH_STAR_MODEL).fetchall(), "model")


def test_refresh_from_csv_keeps_every_value(spark, scratch_dir):
    """Made-up exports whose text holds all that CSV has to quote."""
    name = 'Ana  "la flor", \\ de\nLoja '
    files = {
        "order_lines": "order_id,customer_id,sku,quantity,unit_price,order_date,channel\n"
                       'O1,C1,S1,2,10.05,2025-1-5,""\nO1,C1,S1,2,10.05,2025-1-5,\n',
        "customer_master": "customer_id,name,country,segment,created_at\n"
                           'C1,"' + name.replace('"', '""') + '", Peru,,2023-01-10\n',
        "product_master": "sku,category,cost,active\nS1,Bouquet,4.00,True\n",
    }
    for export, text in files.items():
        with open(os.path.join(scratch_dir, f"{export}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = batch.refresh_from_csv(spark, scratch_dir, os.path.join(scratch_dir, "wh")).collect()
    assert sorted((r.channel for r in rows), key=str) == ["", None]
    assert {(r.name, r.country, r.segment, str(r.total_sales), str(r.cost)) for r in rows} == {
        (name, " Peru", None, "20.10", "4.00")}
    assert {str(r.order_date) for r in rows} == {"2025-01-05"}


def test_incremental_refresh_writes_changed_months_only(spark, scratch_dir):
    from bloomstar.operators.model import StarModel
    from bloomstar.plans import jobs

    folder, wh = data_dir("sf0.001"), os.path.join(scratch_dir, "wh")
    now = jobs.exports_model(spark, folder)
    lines = now.order_lines
    may = F.coalesce(lines.order_date.startswith("2023-05"), F.lit(False))
    earlier = lines.where(~F.coalesce(lines.order_date.startswith("2025-12"), F.lit(False))).withColumn(
        "channel", F.when(may, F.lit("web")).otherwise(F.col("channel")))
    first, _ = batch.refresh_star_model(spark, StarModel(earlier, now.customers, now.products), wh)

    report = {str(r.order_month): r for r in batch.incremental_refresh(spark, now, wh).collect()}
    assert {month for month, r in report.items() if r.changed} == {"2023-05-01", "2025-12-01"}
    second = batch.published_model(spark, wh)
    written = {d for d in os.listdir(f"{second}/fact_orders") if d.startswith("order_month")}
    assert second != first and written == {"order_month=2023-05-01", "order_month=2025-12-01"}
    expected = duck_over(folder).execute(expected_sql.REFRESH_STAR_MODEL).fetchall()
    assert_same_rows(batch.read_stored_fact(spark, f"{second}/fact_orders").collect(), expected, "fact")
    assert sum(r.n_lines for r in report.values()) == len(expected)

    assert not any(r.changed for r in batch.incremental_refresh(spark, now, wh).collect())
    third = batch.published_model(spark, wh)
    assert_same_rows(batch.read_stored_fact(spark, f"{third}/fact_orders").collect(), expected, "same exports again")
    assert_same_rows(batch.published_dashboard(spark, wh).collect(), jobs.kpi_dashboard(spark, folder).collect(), "panels")

    # Without any order lines every month is reported as emptied.
    emptied = batch.incremental_refresh(spark, StarModel(lines.limit(0), now.customers, now.products), wh).collect()
    assert all(r.changed and r.n_lines == 0 and r.total_sales == 0 for r in emptied) and len(emptied) == len(report)
    last = batch.published_model(spark, wh)
    assert batch.read_stored_fact(spark, f"{last}/fact_orders").count() == 0
