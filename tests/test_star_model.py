"""The star model, KPIs, breakdowns, rankings and quality checks on the hand-checkable star."""

from decimal import Decimal as D

import datetime as dt
import pytest
from pyspark.sql import functions as F

from bloomstar.operators import kpis, quality, rankings, reports, slicing
from bloomstar.operators import model as m
from tests.fixtures import load_star


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return load_star(spark, str(tmp_path_factory.mktemp("star")))


def ids(df, col="order_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_csv_loads_with_declared_types(star):
    assert star.order_lines.count() == 13
    assert dict(star.order_lines.dtypes)["unit_price"] == "decimal(18,2)"
    assert dict(star.order_lines.dtypes)["order_date"] == "string"
    assert dict(star.products.dtypes)["active"] == "boolean"
    assert star.customers.where(F.col("country").isNull()).count() == 1


def test_quality_checks_find_planted_defects(star):
    dup = {r.order_id: r.n_rows for r in quality.dq_duplicate_orders(star.order_lines).collect()}
    assert dup == {"O1": 2, "O2": 2}
    nulls = {r.column_name: r.n_null for r in quality.dq_null_counts(star.order_lines).collect()}
    assert nulls == {"order_id": 0, "customer_id": 0, "sku": 0, "quantity": 0, "unit_price": 1,
                     "order_date": 0, "channel": 0}
    assert ids(quality.dq_invalid_amounts(star.order_lines)) == ["O10", "O9"]
    assert ids(quality.dq_orphan_customers(star.order_lines, star.customers)) == ["O8"]
    assert ids(quality.dq_orphan_skus(star.order_lines, star.products)) == ["O7"]
    assert ids(quality.dq_invalid_products(star.products), "sku") == ["S3", "S4", "S5"]
    assert ids(quality.dq_invalid_dates(star.order_lines)) == ["O3"]
    assert quality.dq_duplicate_customers(star.customers).count() == 0


def test_quality_report_has_every_check(star):
    rep = {(r.table_name, r.check_name): r.n_violations
           for r in quality.dq_report(star.order_lines, star.customers, star.products).collect()}
    assert len(rep) == 15
    assert rep[("order_lines", "duplicate_order_ids")] == 2
    assert rep[("order_lines", "null_unit_price")] == 1
    assert rep[("order_lines", "invalid_amounts")] == 2
    assert rep[("order_lines", "orphan_customers")] == 1
    assert rep[("order_lines", "orphan_skus")] == 1
    assert rep[("order_lines", "invalid_dates")] == 1
    assert rep[("product_master", "invalid_products")] == 3
    assert rep[("customer_master", "duplicate_keys")] == 0


def test_staging_and_fact(star):
    assert star.stg_orders.count() == 10
    assert star.stg_products.count() == 3
    assert star.stg_customers.count() == 4
    fact = star.fact
    assert fact.count() == 7
    assert ids(fact) == ["O1", "O1", "O2", "O2", "O3", "O4", "O8"]
    o3 = fact.where("order_id = 'O3'").first()
    assert o3.order_date is None and o3.total_sales == D("15.00") and o3.margin == D("15.00")
    assert dict(fact.dtypes)["total_sales"] == "decimal(29,2)"
    assert dict(fact.dtypes)["margin"] == "decimal(30,2)"
    lost = quality.dq_lines_lost_from_fact(star.order_lines, star.products).first()
    assert (lost.n_lines, lost.lost_sales) == (3, D("120.00"))


def test_quarantine_complements_staging(star):
    q = {r.order_id: r.reason for r in m.staging_quarantine(star.order_lines).collect()}
    assert q == {"O9": "quantity_not_positive", "O10": "quantity_not_positive", "O11": "price_missing"}


def test_headline_figures(star):
    row = kpis.kpi_summary(star.fact).first()
    assert row.total_sales == D("130.00")
    assert row.total_margin == D("69.00")
    assert row.order_count == 5
    assert row.average_ticket == pytest.approx(26.0)


def test_breakdowns_sum_to_totals(star):
    months = [(r.order_month, r.total_sales) for r in kpis.sales_by_month(star.fact).collect()]
    assert months == [(dt.date(2025, 1, 1), D("40.00")), (dt.date(2025, 2, 1), D("65.00")),
                      (dt.date(2026, 1, 1), D("10.00")), (None, D("15.00"))]
    channels = {r.channel: r.total_sales for r in kpis.sales_by_channel(star.fact).collect()}
    assert channels == {"store": D("70.00"), "web": D("60.00")}
    cats = {r.category: r.total_margin for r in kpis.margin_by_category(star.fact_with_product).collect()}
    assert cats == {"Standard": D("49.00"), None: D("15.00"), "Luxury": D("5.00")}


def test_rankings(star):
    top = [(r.customer_id, r.name, r.total_sales)
           for r in rankings.top_customers(star.fact, star.dim_customers).collect()]
    assert top == [("C2", "Inés Luna", D("70.00")), ("C1", "Inés Luna", D("40.00")),
                   ("C3", "Noa Peña", D("15.00")), ("C9", None, D("5.00"))]
    units = [(r.sku, r.units) for r in rankings.top_products(star.fact_with_product).collect()]
    assert units == [("S3", 10), ("S1", 9), ("S2", 2)]
    revenue = [r.sku for r in rankings.top_products(star.fact_with_product, by="revenue").collect()]
    assert revenue[0] == "S1"


def test_slices(star):
    feb = slicing.slice_sales(star.star, start="2025-02-01", end="2025-02-28")
    assert kpis.total_sales(feb).first()[0] == D("65.00")
    spain = slicing.slice_sales(star.star, start="2025-02-01", end="2025-02-28", countries=["Spain"])
    assert kpis.total_sales(spain).first()[0] == D("60.00")
    assert slicing.filter_channels(star.fact, []).count() == 0
    assert slicing.filter_channels(star.fact, None).count() == 7
    assert ids(slicing.filter_countries(star.star, [None])) == ["O3", "O8"]


def test_star_keeps_every_fact_row(star):
    assert star.star.count() == star.fact.count()
    assert star.star.columns == m.STAR_COLUMNS


def test_empty_fact_gives_one_row(star):
    empty = star.fact.where(F.lit(False))
    row = kpis.kpi_summary(empty).first()
    assert (row.total_sales, row.total_margin, row.order_count, row.average_ticket) == (None, None, 0, None)


def test_dashboard_panels(star):
    rows = reports.dashboard_tables(star.star).collect()
    panels = {(r.panel, r.label): r.value for r in rows}
    assert panels[("average_ticket", None)] == D("26.000000")
    assert panels[("sales_by_month", None)] == D("15.000000")
    assert panels[("top_products", "S3")] == D("10.000000")
    assert {r.panel for r in rows} == set(reports.PANELS)


def test_reconcile_flags_tampered_figure(star):
    expected = reports.dashboard_tables(star.star)
    published = expected.withColumn(
        "value", F.when(F.col("panel") == "total_sales", F.col("value") + 1).otherwise(F.col("value"))
    ).where(~((F.col("panel") == "sales_by_channel") & (F.col("label") == "web")))
    out = {(r.panel, r.label): r.matches for r in reports.reconcile_kpis(expected, published).collect()}
    assert out[("total_sales", None)] is False
    assert out[("sales_by_channel", "web")] is False
    assert out[("total_margin", None)] is True
    assert sum(1 for v in out.values() if not v) == 2


def test_conflicting_dimension_rows_fail(spark):
    stg = spark.createDataFrame(
        [("C1", "A", "X", "R"), ("C1", "A", "X", "R"), ("C2", "B", None, "R"), ("C2", "B", "Y", "R"),
         (None, "N", None, None), (None, "M", None, None)],
        "customer_id string, name string, country string, segment string")
    ok = m.dim_customers(stg.where("customer_id IS NULL OR customer_id = 'C1'"))
    assert ok.count() == 3
    with pytest.raises(Exception, match="conflicting"):
        m.dim_customers(stg).collect()
